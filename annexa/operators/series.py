"""Analysis of indicator series: history of revisions, growth, outliers, trends, seasons, and
series of different frequency side by side.

A series is one (indicator, frequency).  Its *current values* are the latest landing of every
period, where the date lies on the frequency's grid and the value is not missing.  Periods are
counted from year 0 (``period``), so that "one earlier" and "a year earlier" are plain numbers and
gaps are never bridged.

After the merge every series has at most one row per calendar period, which bounds each window
below; the periods of one series are sorted, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annexa.functions.periods import is_month_start, is_quarter_end
from annexa.functions.text import nan_to_null, strip
from annexa.operators.ranking import PART, materialized, range_partitioned
from annexa.operators.tidy import merge_latest

MONTHLY = "mensual"
QUARTERLY = "trimestral"
SERIES = ("indicator", "frequency")
OUTLIER_SPREADS = 1.5
TOLERANCE = 1e-9


def per_year(frequency: Column | str = "frequency") -> Column:
    """Periods in a year: 12 or 4."""
    f = F.col(frequency) if isinstance(frequency, str) else frequency
    return F.when(f == MONTHLY, F.lit(12)).otherwise(F.lit(4))


def period_date(period: Column, frequency: Column | str = "frequency") -> Column:
    """The date of a period number: a month's first day or a quarter's last."""
    n = per_year(frequency)
    year, part = F.floor(period / n).cast("int"), (period % n).cast("int")
    f = F.col(frequency) if isinstance(frequency, str) else frequency
    return F.when(f == MONTHLY, F.make_date(year, part + 1, F.lit(1))).otherwise(
        F.last_day(F.make_date(year, part * 3 + 3, F.lit(1))))


def current_values(observations: DataFrame) -> DataFrame:
    """indicator, frequency (small letters), date, period and value of every current value."""
    f = F.lower("frequency")
    on_grid = F.when(f == MONTHLY, is_month_start("date")).when(f == QUARTERLY, is_quarter_end("date"))
    number = F.year("date") * per_year(f) + F.when(f == MONTHLY, F.month("date") - 1).otherwise(F.quarter("date") - 1)
    return merge_latest(None, observations).where(F.col("value").isNotNull() & F.coalesce(on_grid, F.lit(False))).select(
        "indicator", f.alias("frequency"), "date", number.cast("int").alias("period"), "value")


def observation_history(observations: DataFrame) -> DataFrame:
    """Every value that a (date, indicator) ever had, with the time it was valid.

    Landings are ordered by loaded_at, the largest line_no deciding between equal times.  A
    version begins with the first landing and wherever the value changes (missing counts as a
    value of its own); it ends where the next begins, the last one never.

    Landings are dealt out by range of (indicator, date, loaded_at), so a period that landed
    millions of times spreads over many tasks.  What one range must know of its neighbours is
    a few rows for each range."""
    landed = (observations.where(F.col("date").isNotNull())
              .select("date", strip("indicator").alias("indicator"), "loaded_at", "line_no", nan_to_null("value").alias("value"))
              .groupBy("date", "indicator", "loaded_at").agg(F.max_by(F.struct("value"), "line_no").alias("v"))
              .select("date", "indicator", "loaded_at", "v.value"))
    order = ("indicator", "date", "loaded_at")
    ranged = range_partitioned(landed, [F.col(c) for c in order])

    this = F.struct("indicator", "date", "value")
    last = ranged.groupBy(PART).agg(F.max_by(this, F.struct(*order)).alias("last"))
    carried = last.select(PART, F.lag("last").over(Window.orderBy(PART)).alias("carried"))
    before = F.coalesce(F.lag(this).over(Window.partitionBy(PART).orderBy(*order)), F.col("carried"))
    starts = (ranged.join(F.broadcast(carried), PART).withColumn("before", before)
              .where(~F.col("before").eqNullSafe(this)).drop("before", "carried"))

    # Only the first and last key of a range can go on in another one.
    key = F.struct("indicator", "date")
    edges = ranged.groupBy(PART).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).select(
        PART, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("edge")).select(PART, "edge.*")
    pieces = starts.join(F.broadcast(edges), [PART, "indicator", "date"]).groupBy(PART, "indicator", "date").agg(
        F.count("*").alias("n"), F.min("loaded_at").alias("first"))
    by_range = Window.partitionBy("indicator", "date").orderBy(PART)
    pieces = pieces.select(
        PART, "indicator", "date", F.lead("first").over(by_range).alias("then"),
        F.sum("n").over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    within = Window.partitionBy(PART, "indicator", "date").orderBy("loaded_at")
    number = F.row_number().over(within) + F.coalesce("earlier", F.lit(0))
    return starts.join(F.broadcast(pieces), [PART, "indicator", "date"], "left").select(
        "date", "indicator", number.cast("int").alias("version"), "value", F.col("loaded_at").alias("valid_from"),
        F.coalesce(F.lead("loaded_at").over(within), "then").alias("valid_to"))


def growth_rates(current: DataFrame) -> DataFrame:
    """Change of every current value against the period before and the same period a year before,
    in percent; null where the earlier value is missing or zero.

    Each value is sent to its own period, the next one and the one a year on, and one grouping
    brings them together."""
    roles = F.explode(F.array(F.lit(0), F.lit(1), per_year()))
    sent = current.select("*", roles.alias("ahead"))

    def arriving(ahead: Column | int, column: str = "value") -> Column:
        return F.max(F.when(F.col("ahead") == ahead, F.col(column)))

    met = sent.groupBy(*SERIES, (F.col("period") + F.col("ahead")).alias("period")).agg(
        arriving(0, "date").alias("date"), arriving(0).alias("value"), arriving(1).alias("prev_value"),
        arriving(per_year()).alias("year_ago_value"))

    def change(earlier: str) -> Column:
        return F.when(F.col(earlier) != 0, 100 * (F.col("value") - F.col(earlier)) / F.col(earlier))

    return met.where(F.col("date").isNotNull()).select(
        *SERIES, "date", "value", "prev_value", "year_ago_value",
        change("prev_value").alias("change_pct"), change("year_ago_value").alias("year_change_pct"))


def anomaly_report(growth: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Periods whose change lies more than ``spreads`` times the quartile distance outside the
    series' middle half.

    The quartiles are exact and interpolated.  They come from the changes' ranks within the
    series, so no series is held in memory."""
    series = Window.partitionBy(*SERIES)
    changes = (growth.where(F.col("change_pct").isNotNull())
               .withColumn("rank", F.row_number().over(series.orderBy("change_pct")) - 1)
               .withColumn("n", F.count("*").over(series)))

    def quartile(p: float) -> Column:
        place = (F.col("n") - 1) * p
        below, above = (F.max(F.when(F.col("rank") == r, F.col("change_pct"))).over(series)
                        for r in (F.floor(place), F.ceil(place)))
        return below + (above - below) * (place - F.floor(place))

    limits = changes.withColumn("q25", quartile(0.25)).withColumn("q75", quartile(0.75))
    distance = spreads * (F.col("q75") - F.col("q25"))
    return (limits.withColumn("lower", F.col("q25") - distance).withColumn("upper", F.col("q75") + distance)
            .where((F.col("change_pct") < F.col("lower") - TOLERANCE) | (F.col("change_pct") > F.col("upper") + TOLERANCE))
            .select(*SERIES, "date", "value", "prev_value", "change_pct", "lower", "upper"))


def trend_forecast(current: DataFrame) -> DataFrame:
    """Every series one year ahead along its least-squares line, and how far the same line, fitted
    without the last year, was off in that year.

    Both lines come from one grouping over centred sums, which merge without loss.  The mean
    error is null when fewer than two values are left to fit."""
    last = F.max("period").over(Window.partitionBy(*SERIES))
    rows = current.withColumn("last", last).withColumn("held_out", F.col("period") > F.col("last") - per_year())
    x = F.col("period").cast("double")

    def line(y: Column) -> Column:
        return F.struct(F.regr_slope(y, x).alias("slope"), F.regr_avgx(y, x).alias("x"), F.regr_avgy(y, x).alias("y"),
                        F.regr_count(y, x).alias("n"))

    def on(fitted: str, period: Column) -> Column:
        return F.col(f"{fitted}.y") + F.col(f"{fitted}.slope") * (period - F.col(f"{fitted}.x"))

    value = F.col("value")
    fitted = rows.groupBy(*SERIES).agg(
        line(value).alias("whole"), line(F.when(~F.col("held_out"), value)).alias("short"), F.max("last").alias("last"),
        F.max(F.abs("value")).alias("largest"),
        F.collect_list(F.when(F.col("held_out"), F.struct("period", "value"))).alias("rest"))  # a year at most
    misses = F.transform("rest", lambda r: F.abs(r["value"] - on("short", r["period"])))
    error = F.aggregate(misses, F.lit(0.0), lambda a, b: a + b) / F.size("rest")
    error = F.when(F.col("short.n") >= 2, F.when(error < TOLERANCE * F.col("largest"), 0.0).otherwise(error))
    ahead = (fitted.where("whole.n >= 2").withColumn("holdout_error", error)
             .withColumn("step", F.explode(F.sequence(F.lit(1), per_year()))))
    period = F.col("last") + F.col("step")
    return ahead.select(*SERIES, period_date(period).alias("date"), "step", on("whole", period).alias("forecast"), "holdout_error")


def comparable_panel(current: DataFrame, base_year: int | None = None) -> DataFrame:
    """All series by calendar quarter, and as an index with mean 100 in the base year.

    Months are averaged, and only complete quarters count.  Without ``base_year`` it is the year
    that most series cover whole, the latest of several.  The index is null where the series lacks
    a quarter of that year or averages zero in it."""
    months = F.when(F.col("frequency") == MONTHLY, 3).otherwise(1)
    quarter = F.floor(F.col("period") / months).cast("int")
    panel = materialized(current.groupBy(*SERIES, quarter.alias("quarter"))
                         .agg(F.avg("value").alias("value"), F.count("*").alias("n")).where(F.col("n") == months)
                         .select(*SERIES, "quarter", "value"))
    years = panel.groupBy(*SERIES, F.floor(F.col("quarter") / 4).alias("year")).agg(
        F.avg("value").alias("base"), F.count("*").alias("n")).where("n = 4")
    if base_year is None:
        most = years.groupBy("year").count().orderBy(F.desc("count"), F.desc("year")).first()
        base_year = most["year"] if most else None
    bases = years.where(F.col("year") == F.lit(base_year)).select(*SERIES, "base")
    return panel.join(bases, list(SERIES), "left").select(
        *SERIES, period_date(F.col("quarter"), F.lit(QUARTERLY)).alias("quarter_end"), "value",
        F.when(F.col("base") != 0, 100 * F.col("value") / F.col("base")).alias("index"))


def seasonal_adjustment(current: DataFrame) -> DataFrame:
    """Every current value with its trend, the mean of a year centred on it, and less the usual
    distance of its month or quarter from that trend.

    The trend is null unless all periods around have a value.  Nothing is adjusted in a series
    where some month or quarter never has a trend."""
    n = per_year()
    series = Window.partitionBy(*SERIES)

    def around(half_year: int) -> Column:
        wide = series.orderBy("period").rangeBetween(-half_year, half_year)
        inner = series.orderBy("period").rangeBetween(1 - half_year, half_year - 1)
        # The outermost two periods have half weight.
        return F.when(F.count("*").over(wide) == 2 * half_year + 1,
                      (F.sum("value").over(wide) + F.sum("value").over(inner)) / (4 * half_year))

    trend = F.when(F.col("frequency") == MONTHLY, around(6)).otherwise(around(2))
    rows = current.withColumn("trend", trend).withColumn("season", F.col("period") % n)
    seasons = (rows.groupBy(*SERIES, "season").agg(F.avg(F.col("value") - F.col("trend")).alias("effect"))
               .where(F.col("effect").isNotNull()).groupBy(*SERIES)
               .agg(F.map_from_entries(F.collect_list(F.struct("season", "effect"))).alias("effects"),  # 12 at most
                    F.avg("effect").alias("level")))
    seasons = seasons.where(F.size("effects") == n)
    effect = F.element_at("effects", F.col("season")) - F.col("level")
    return rows.join(seasons, list(SERIES), "left").select(
        *SERIES, "date", "value", "trend", (F.col("value") - effect).alias("adjusted"))
