"""Global ranks and running totals without funnelling rows through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single partition.
Instead, rows are range-partitioned on the sort key and sorted inside each partition;
each row's position is its index inside the partition plus the number of rows in all
earlier partitions.  Only the per-partition counts (one row per partition, a bound set
by the partition count) are broadcast.

The range-partitioned rows are used twice (for the partition sizes and for the ranks),
and range bounds come from sampling, so the rows are materialized once with a reliable
checkpoint in the session's checkpoint folder: both uses then read the same partitions,
also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annexa.session import checkpoint_root

PART = "__part"
_ROW = "__row"
_SIZE = "__size"
_OFFSET = "__offset"


# Rows of a table of keys that may be broadcast.
SMALL_TABLE = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged
    (Spark then picks the join strategy from measured sizes)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back, partitions unchanged."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def range_partitioned(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` split into ranges of ``order``, each row with its range's number in ``PART``; written
    once, so that every use sees the same ranges.  A key with many rows spreads over several
    ranges when ``order`` goes on behind it."""
    n = _partitions(df, num_partitions)
    return materialized(df.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id()))


def _offsets(sizes: DataFrame) -> DataFrame:
    # One row per partition: a proven, configuration-bounded size, safe to broadcast.
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(_OFFSET, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)))


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
              num_partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column of type ``kind`` numbering rows in ``order``.

    The order should be total (break ties with a key); otherwise tied rows are numbered
    in an arbitrary order, as ``row_number`` would.
    """
    n = _partitions(df, num_partitions)
    ranged = materialized(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + index within the partition.
        .withColumn(_ROW, F.monotonically_increasing_id() - F.shiftleft(F.col(PART).cast("long"), 33))
    )
    sizes = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias(_SIZE))
    ranked = ranged.join(F.broadcast(_offsets(sizes)), PART)
    return ranked.withColumn(name, (F.col(_OFFSET) + F.col(_ROW) + 1).cast(kind)).drop(
        PART, _ROW, _SIZE, _OFFSET
    )


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str,
                       num_partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to and including this one in ``order``.

    Inside each range partition the cumulative sum is a window partitioned by the
    partition id (so each window partition is one range partition, bounded by the
    partition count); partition totals supply the offsets.  With ``total_name``, every
    row also carries the grand total, taken from the same per-partition table.  The order
    should be total (rows tied in it receive sums in an arbitrary order).
    """
    ranged = range_partitioned(df, order, num_partitions)
    sizes = ranged.groupBy(PART).agg(F.sum(weight).cast("long").alias(_SIZE))
    upto_here = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn(name, F.sum(weight).over(upto_here).cast("long"))
    offsets = _offsets(sizes)
    if total_name:
        offsets = offsets.withColumn(total_name, F.sum(_SIZE).over(Window.partitionBy()))
    result = local.join(F.broadcast(offsets), PART)
    return result.withColumn(name, F.col(name) + F.col(_OFFSET)).drop(PART, _SIZE, _OFFSET)
