"""Cleaning, deduplication and merging of tidy indicator tables.

Choosing one row per ``(date, indicator)`` uses ``min_by``/``max_by`` aggregates rather
than a ranked window: the aggregate is combined map-side, so a period that repeats
millions of times is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annexa.functions.periods import coerce_date
from annexa.functions.text import nan_to_null, strip, to_number

TIDY_COLUMNS = ("date", "value", "indicator", "source", "unit", "frequency")

TIDY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("frequency", T.StringType()),
    ]
)

UPSERT_COLUMNS = ("date", "indicator", "value", "source", "unit", "frequency", "loaded_at", "line_no")


def to_tidy(df: DataFrame, date: Column | str, value: Column | str, indicator, source, unit,
            frequency) -> DataFrame:
    """The tidy schema from any frame: ``date`` and ``value`` name columns, the metadata are
    plain texts; Columns serve for either.  The date and value are coerced, rows without a date dropped and rows
    without a value kept."""

    def named(x) -> Column:
        return x if isinstance(x, Column) else F.col(x)

    def text(x) -> Column:
        return (x if isinstance(x, Column) else F.lit(x)).cast("string")

    out = df.select(
        coerce_date(named(date)).alias("date"),
        to_number(named(value).cast("string")).alias("value"),
        text(indicator).alias("indicator"),
        text(source).alias("source"),
        text(unit).alias("unit"),
        text(frequency).alias("frequency"),
    )
    return out.where(F.col("date").isNotNull())


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Rows with a value (NaN counting as missing) in every listed column."""
    cond = F.lit(True)
    for c in columns:
        x = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            x = nan_to_null(x)
        cond = cond & x.isNotNull()
    return df.where(cond)


def sort_rows(df: DataFrame, columns, ascending=True) -> DataFrame:
    """Sort by several columns, each ascending or descending, nulls last."""
    flags = ascending if isinstance(ascending, (list, tuple)) else [ascending] * len(columns)
    order = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(columns, flags)]
    return df.orderBy(*order)


def clean_observations(df: DataFrame) -> DataFrame:
    """Strip indicator names and drop rows without a date or a value (NaN counts as missing)."""
    return df.withColumn("indicator", strip("indicator")).where(
        F.col("date").isNotNull() & nan_to_null("value").isNotNull()
    )


def dedupe_first(df: DataFrame, keys=("date", "indicator"), order: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the smallest ``order``; NaN values become null.

    Null key values group together, so all rows with a null date and the same indicator
    compete as one key.
    """
    cols = df.columns
    clean = df.withColumn("value", nan_to_null("value")) if "value" in cols else df
    picked = clean.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("__row"))
    return picked.select("__row.*")


def latest_per_key(df: DataFrame, keys=("date", "indicator")) -> DataFrame:
    """Per key, the row with the largest (loaded_at, line_no): the most recent landing wins."""
    cols = [c for c in UPSERT_COLUMNS if c in df.columns]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("loaded_at", "line_no")).alias("__row")
    )
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in UPSERT_COLUMNS])


def prepare_upsert(df: DataFrame) -> DataFrame:
    """Landed rows in merge form: null dates left out, names stripped, NaN stored as null."""
    return df.where(F.col("date").isNotNull()).select(
        "date",
        strip("indicator").alias("indicator"),
        nan_to_null("value").alias("value"),
        "source",
        "unit",
        "frequency",
        "loaded_at",
        "line_no",
    )


def merge_latest(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge landed rows into a current table keyed by (date, indicator).

    A landed row replaces the current one when it is newer (larger loaded_at, then
    line_no) and is inserted when its key is new.  Merging is associative and idempotent,
    so batch order, batch size and repeated batches do not change the result.
    """
    incoming = prepare_upsert(updates)
    combined = incoming if target is None else target.select(*UPSERT_COLUMNS).unionByName(incoming)
    return latest_per_key(combined)
