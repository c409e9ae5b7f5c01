"""Dashboard summaries of a tidy indicator table: statistics, yearly trends, catalogues.

NaN values count as missing throughout.  Exact quartiles are computed without holding all
values in one aggregation buffer: values are counted per distinct value, running totals
are taken over a range-partitioned sort, and only the few values sitting at the needed
ranks reach the final one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annexa.functions.text import nan_to_null
from annexa.operators.ranking import with_rank, with_running_total

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_COLUMNS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _values(df: DataFrame, column: str) -> DataFrame:
    return df.select(nan_to_null(column).alias("v")).where(F.col("v").isNotNull())


def _moments(vals: DataFrame) -> DataFrame:
    return vals.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def describe_values(df: DataFrame, column: str = "value", probabilities=QUARTILES) -> DataFrame:
    """count, mean, sample std, min, exact linearly interpolated quartiles, max of a column.

    For n sorted values x0..x(n-1) and h = (n-1)p the p-quantile is
    x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h)).  The values at the needed
    ranks are picked from running totals over the distinct values; the quartiles join the
    one-row moments as a single scalar subquery.
    """
    vals = _values(df, column)
    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    cum = with_running_total(weighted, [F.col("v").asc()], "w", "upto", total_name="n")
    n = F.col("n")
    first_rank = F.col("upto") - F.col("w")  # 0-based rank of the value's first copy
    last_rank = F.col("upto") - 1

    def value_at(k: Column) -> Column:
        return F.max(F.when((first_rank <= k) & (k <= last_rank), F.col("v")))

    names = [f"q{int(p * 100)}" for p in probabilities]
    picks = []
    for p, name in zip(probabilities, names):
        h = (n - 1) * F.lit(p)
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        a, b = value_at(lo), value_at(hi)
        picks.append((a + (F.max(h) - F.max(lo)) * (b - a)).alias(name))
    quartiles = cum.agg(F.struct(*picks).alias("q")).scalar()
    return _moments(vals).select(
        F.col("count").cast("long"), "mean", "std", "min", *[quartiles[name].alias(name) for name in names], "max"
    )


def describe_values_approx(df: DataFrame, column: str = "value", accuracy: int = 100_000) -> DataFrame:
    """As describe_values with quartiles from mergeable sketches (rank error <= n / accuracy)."""
    vals = _values(df, column)
    q = F.percentile_approx("v", list(QUARTILES), accuracy)
    row = vals.agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        q.alias("__q"),
        F.max("v").alias("max"),
    )
    return row.select(
        "count", "mean", "std", "min",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
        "max",
    )


def indicator_catalog(df: DataFrame, order: str = "line_no") -> DataFrame:
    """Indicators numbered from 1 by first appearance in ``order``, with all their rows counted."""
    firsts = df.groupBy("indicator").agg(F.min(order).alias("__first"), F.count(F.lit(1)).alias("n_rows"))
    ranked = with_rank(firsts, [F.col("__first").asc(), F.col("indicator").asc()], "idx")
    return ranked.select("idx", "indicator", F.col("n_rows").cast("long"))


def yearly_mean(df: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null values per calendar year and indicator."""
    return (
        df.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), "indicator")
        .agg(F.avg(nan_to_null("value")).alias("value"))
    )


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double as NumPy does: scale, round to the nearest integer with ties to even, unscale."""
    c = F.col(c) if isinstance(c, str) else c
    scale = 10.0**places
    return F.rint(c * scale) / scale


def indicator_stats(df: DataFrame) -> DataFrame:
    """Per indicator: rounded mean, sample std, min, max and count of values, ranked by mean."""
    v = nan_to_null("value")
    stats = df.groupBy("indicator").agg(
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count(v).cast("long").alias("count"),
    )
    rounded = stats.select(
        "indicator",
        *[round_half_even(c).alias(c) for c in ("mean", "std", "min", "max")],
        "count",
    )
    return with_rank(rounded, [F.col("mean").asc_nulls_last(), F.col("indicator").asc()])


def distinct_indicators(df: DataFrame) -> DataFrame:
    """Sorted distinct indicator texts with their 1-based rank."""
    return with_rank(df.select("indicator").distinct(), [F.col("indicator").asc()])


def most_frequent_indicator(df: DataFrame) -> DataFrame:
    """One row: the indicator with the most rows, ties to the smallest text (a top-1 report)."""
    counts = df.groupBy("indicator").agg(F.count(F.lit(1)).alias("__n"))
    return counts.orderBy(F.col("__n").desc(), F.col("indicator").asc()).limit(1).select("indicator")


def select_series(df: DataFrame, indicator: str | DataFrame) -> DataFrame:
    """One indicator's yearly means in year order, numbered by ``seq``.

    ``indicator`` is a text, or a one-row DataFrame naming it.
    """
    yearly = yearly_mean(df)
    if isinstance(indicator, str):
        chosen = yearly.where(F.col("indicator") == indicator)
    else:
        chosen = yearly.join(F.broadcast(indicator.limit(1)), "indicator", "left_semi")
    # A series has one row per calendar year, so each window partition is small.
    seq = F.row_number().over(Window.partitionBy("indicator").orderBy("year"))
    return chosen.withColumn("seq", seq).select("year", "value", "seq")


def head_rows(df: DataFrame, n: int = 10, order: str = "line_no") -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, planned as a distributed take-ordered)."""
    return df.orderBy(F.col(order).asc()).limit(n)
