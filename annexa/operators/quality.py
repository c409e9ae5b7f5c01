"""Quality and duplicate audits of a tidy indicator table.

The tidy key is ``(date, indicator)``.  Every audit first reduces the table to one row
per key with its row count (a map-side combined aggregate, so a key holding a large share
of the rows costs no more than any other), and answers from that much smaller table.
Null dates form one key, as the audit treats a missing date like any other value; a NaN
value counts as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annexa.functions.periods import is_month_start, is_quarter_end
from annexa.functions.text import nan_to_null, strip
from annexa.operators.ranking import with_rank

TIDY_KEY = ("date", "indicator")
RELANDING_KEY = ("date", "value", "indicator", "source", "unit", "frequency")

QUALITY_COLUMNS = (
    "no_null_date",
    "no_null_value",
    "duplicate_date_indicator",
    "n_indicators",
    "min_date",
    "max_date",
    "rows",
)


def with_clean_values(df: DataFrame, column: str = "value") -> DataFrame:
    """The table with NaN values replaced by null."""
    return df.withColumn(column, nan_to_null(column))


def key_counts(df: DataFrame, counted: Column | None = None, *more: Column) -> DataFrame:
    """One row per (indicator, date): its rows, its rows with a null value and the aggregates in
    ``more``.  With ``counted``, only rows that meet it are counted."""
    counted = F.lit(True) if counted is None else counted
    return df.groupBy("indicator", "date").agg(
        F.count_if(counted).alias("n"),
        F.count_if(counted & nan_to_null("value").isNull()).alias("n_null_value"),
        *more,
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def dataset_summary(df: DataFrame) -> DataFrame:
    """Row count, distinct indicators and first and last date of a tidy table."""
    per_indicator = df.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    return per_indicator.agg(
        _zero(F.sum("n")).alias("rows"),
        F.count("indicator").cast("long").alias("n_indicators"),
        F.min("lo").alias("min_date"),
        F.max("hi").alias("max_date"),
    )


def quality_by_indicator(df: DataFrame) -> DataFrame:
    """The seven quality checks per indicator (n_indicators is left out: it is 1)."""
    return key_counts(df).groupBy("indicator").agg(
        _zero(F.sum(F.when(F.col("date").isNull(), F.col("n")))).alias("no_null_date"),
        _zero(F.sum("n_null_value")).alias("no_null_value"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicate_date_indicator"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sum("n").cast("long").alias("rows"),
    )


def quality_report(df: DataFrame) -> DataFrame:
    """One row of quality checks over the whole table.

    no_null_date and no_null_value count null dates and values (the check names are the
    established ones, although they count nulls); duplicate_date_indicator counts rows
    beyond the first of each key; min_date and max_date ignore null dates.
    """
    per_indicator = quality_by_indicator(df)
    return per_indicator.agg(
        _zero(F.sum("no_null_date")).alias("no_null_date"),
        _zero(F.sum("no_null_value")).alias("no_null_value"),
        _zero(F.sum("duplicate_date_indicator")).alias("duplicate_date_indicator"),
        F.count("indicator").cast("long").alias("n_indicators"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        _zero(F.sum("rows")).alias("rows"),
    )


def report_lines(report: DataFrame) -> DataFrame:
    """The one-row report as text lines ``check: value`` in column order.

    Dates are written as ``YYYY-MM-DD 00:00:00`` and a missing date as ``NaT``.
    """
    items = []
    for i, name in enumerate(report.columns):
        dtype = report.schema[name].dataType
        if isinstance(dtype, T.DateType):
            text = F.coalesce(F.date_format(F.col(name), "yyyy-MM-dd 00:00:00"), F.lit("NaT"))
        else:
            text = F.col(name).cast("string")
        items.append(F.struct(F.lit(i + 1).alias("line_no"), F.concat(F.lit(f"{name}: "), text).alias("line")))
    return report.select(F.inline(F.array(*items)))


def _repeated_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(*[F.col(k).alias(f"__key_{k}") for k in keys])
    )


def duplicate_rows(df: DataFrame, keys: tuple[str, ...] = TIDY_KEY) -> DataFrame:
    """Every row whose key occurs more than once, the first occurrence included.

    The repeated keys (one row each) are matched back with a null-safe semi join, so a
    null date matches a null date.  AQE broadcasts the key table when it is small and
    splits a hot key's rows when it is not.
    """
    repeated = _repeated_keys(df, keys)
    cond = [df[k].eqNullSafe(repeated[f"__key_{k}"]) for k in keys]
    return df.join(repeated, cond, "left_semi")


def duplicates_by_indicator(df: DataFrame) -> DataFrame:
    """Member rows of repeated keys per indicator, ranked largest first."""
    per_indicator = (
        key_counts(df)
        .where(F.col("n") > 1)
        .groupBy("indicator")
        .agg(F.sum("n").cast("long").alias("n_rows"))
    )
    return with_rank(per_indicator, [F.col("n_rows").desc(), F.col("indicator").asc()])


def duplicate_conflicts(df: DataFrame) -> DataFrame:
    """Repeated keys with a non-null date whose rows hold at least two distinct values."""
    pairs = (
        df.where(F.col("date").isNotNull())
        .select("date", "indicator", nan_to_null("value").alias("value"))
        .groupBy("date", "indicator")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("n_unique_values"))
        .where((F.col("n") > 1) & (F.col("n_unique_values") >= 2))
        .select("date", "indicator", F.col("n_unique_values").cast("long"))
    )
    return with_rank(pairs, [F.col("date").asc(), F.col("indicator").asc()])


def _unpivot_single_row(row: DataFrame, names: list[str], value_name: str, name_col: str = "column") -> DataFrame:
    items = [F.struct(F.lit(n).alias(name_col), F.col(f"__{i}").alias(value_name)) for i, n in enumerate(names)]
    return row.select(F.inline(F.array(*items)))


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column, NaN counting as null in floating-point columns."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        aggs.append(F.count_if(c.isNull()).cast("long").alias(f"__{i}"))
    return _unpivot_single_row(df.agg(*aggs), df.columns, "n_null")


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's 1-based position, Spark SQL type name and non-null count, with the row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        aggs.append(F.count(c).alias(f"__{i}"))
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"__{i}").cast("long").alias("non_null"),
            F.col("__rows").cast("long").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def surplus_duplicates(df: DataFrame) -> DataFrame:
    """Rows beyond the first per key, for the tidy key and for whole-row relandings.

    Rows are first grouped on all six tidy columns; the tidy-key surplus then comes from
    grouping those groups, so the raw table is shuffled once.
    """
    whole = (
        df.select(*[nan_to_null(c).alias(c) if c == "value" else F.col(c) for c in RELANDING_KEY])
        .groupBy(*RELANDING_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = whole.groupBy(*TIDY_KEY).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    totals = per_key.agg(
        _zero(F.sum("n")).alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        _zero(F.sum("variants")).alias("whole_keys"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(",".join(TIDY_KEY)).alias("key_set"), (F.col("rows") - F.col("keys")).alias("surplus")),
                F.struct(
                    F.lit(",".join(RELANDING_KEY)).alias("key_set"),
                    (F.col("rows") - F.col("whole_keys")).alias("surplus"),
                ),
            )
        )
    )


def indicator_name_variants(df: DataFrame) -> DataFrame:
    """Raw indicator texts that collapse onto the same name once white space is stripped."""
    raw = df.groupBy(F.col("indicator").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
    named = raw.withColumn("name", strip("raw"))
    spread = F.count(F.lit(1)).over(Window.partitionBy("name"))
    return named.withColumn("__raws", spread).where(F.col("__raws") > 1).select("name", "raw", "n_rows")


def indicator_metadata_variants(df: DataFrame) -> DataFrame:
    """Indicators carrying more than one (source, unit, frequency) combination."""
    combos = df.groupBy("indicator", "source", "unit", "frequency").agg(F.count(F.lit(1)).alias("n_rows"))
    n_variants = F.count(F.lit(1)).over(Window.partitionBy("indicator"))
    return combos.withColumn("n_variants", n_variants).where(F.col("n_variants") >= 2)


def date_anchor_check(df: DataFrame) -> DataFrame:
    """Rows whose date misses the anchor of their frequency (quarter end or month start)."""
    f = F.lower("frequency")
    bad = ((f == "trimestral") & ~is_quarter_end("date")) | ((f == "mensual") & ~is_month_start("date"))
    return df.where(F.col("date").isNotNull() & F.coalesce(bad, F.lit(False))).select(
        "line_no", "date", "indicator", "frequency"
    )


def series_gaps(df: DataFrame) -> DataFrame:
    """Missing on-grid periods between each series' first and last present observation."""
    f = F.lower("frequency")
    on_grid = F.when(f == "mensual", is_month_start("date")).when(f == "trimestral", is_quarter_end("date"))
    present = (
        df.where(F.col("date").isNotNull() & nan_to_null("value").isNotNull())
        .select("indicator", f.alias("frequency"), "date", on_grid.alias("__grid"))
        .where(F.coalesce(F.col("__grid"), F.lit(False)))
        .select("indicator", "frequency", "date")
        .distinct()
    )
    spans = present.groupBy("indicator", "frequency").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = F.when(F.col("frequency") == "mensual", F.lit(1)).otherwise(F.lit(3))
    steps = F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.make_interval(F.lit(0), months)
    )
    expected = spans.select(
        "indicator", "frequency", F.explode(steps).alias("month")
    ).select(
        "indicator",
        "frequency",
        F.when(F.col("frequency") == "trimestral", F.last_day("month")).otherwise(F.col("month")).alias("date"),
    )
    return expected.join(present, ["indicator", "frequency", "date"], "left_anti")


def revision_summary(df: DataFrame) -> DataFrame:
    """Per indicator, how much periods moved between their first and latest landing.

    For each (date, indicator) with a non-null date the first landing is the row with the
    smallest (loaded_at, line_no) and the latest the largest; a period is revised when
    both values are non-null and differ.  One row per indicator with at least one period
    landed more than once: periods, periods_relanded, periods_revised, and the mean and
    largest absolute revision (latest minus first) over revised periods.
    """
    order = F.struct("loaded_at", "line_no")
    per_period = (
        df.where(F.col("date").isNotNull())
        .select("date", "indicator", "loaded_at", "line_no", nan_to_null("value").alias("value"))
        .groupBy("indicator", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("value", order).alias("first_value"),
            F.max_by("value", order).alias("latest_value"),
        )
    )
    change = F.abs(F.col("latest_value") - F.col("first_value"))
    revised = F.col("first_value").isNotNull() & F.col("latest_value").isNotNull() & (change > 0)
    return (
        per_period.groupBy("indicator")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.count_if(F.col("n") > 1).alias("periods_relanded"),
            F.count_if(revised).alias("periods_revised"),
            F.avg(F.when(revised, change)).alias("mean_abs_revision"),
            F.max(F.when(revised, change)).alias("max_abs_revision"),
        )
        .where(F.col("periods_relanded") > 0)
    )


def series_coverage(df: DataFrame) -> DataFrame:
    """Per series (indicator, lower-cased frequency): span, expected on-grid periods, periods
    present and the share present - the summary side of ``series_gaps``."""
    f = F.lower("frequency")
    on_grid = F.when(f == "mensual", is_month_start("date")).when(f == "trimestral", is_quarter_end("date"))
    present = (
        df.where(F.col("date").isNotNull() & nan_to_null("value").isNotNull())
        .select("indicator", f.alias("frequency"), "date", on_grid.alias("__grid"))
        .where(F.coalesce(F.col("__grid"), F.lit(False)))
        .groupBy("indicator", "frequency", "date")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    spans = present.groupBy("indicator", "frequency").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("present")
    )
    months = F.months_between(F.trunc("last_date", "month"), F.trunc("first_date", "month")).cast("long")
    expected = F.when(F.col("frequency") == "mensual", months + 1).otherwise(F.floor(months / 3) + 1)
    return spans.select(
        "indicator", "frequency", "first_date", "last_date",
        expected.cast("long").alias("expected"), F.col("present").cast("long"),
        (F.col("present") / expected).alias("coverage"),
    )


def late_landings(df: DataFrame, min_days: int = 30) -> DataFrame:
    """Rows that landed at least ``min_days`` days after the first landing of their
    (date, indicator) period (rows with a null date are left out): line_no, date,
    indicator, first_loaded_at, loaded_at and delay_days.  How late relandings and
    revisions arrive is what a streaming merge's lateness allowance must cover.

    The first landing per period comes from a map-side combined aggregate matched back
    on the key; AQE broadcasts it when small and splits a hot period when not.
    """
    keyed = df.where(F.col("date").isNotNull())
    firsts = keyed.groupBy("date", "indicator").agg(F.min("loaded_at").alias("first_loaded_at"))
    delay = (F.unix_timestamp("loaded_at") - F.unix_timestamp("first_loaded_at")) / 86400.0
    return (
        keyed.select("line_no", "date", "indicator", "loaded_at")
        .join(firsts, ["date", "indicator"])
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") >= min_days)
        .select("line_no", "date", "indicator", "first_loaded_at", "loaded_at", "delay_days")
    )
