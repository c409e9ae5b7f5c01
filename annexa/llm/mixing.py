"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  Whole passes over the source (epochs) come first; what is
left of the budget is filled with documents in the order of their exponential keys
``-ln(u) / weight``, so that a document's chance grows with its quality weight.

The running total over a source's keys is built in two levels: keys fall into bins, only
the bins' totals are accumulated per source, and single documents are ordered only in the
one bin where the budget ends.  No task therefore sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annexa.llm.common import WORD, documents, stored, whole_text
from annexa.operators.ranking import broadcast_if_small

MAX_EPOCHS = 3
ROWS_PER_BIN = 2_000
SMALL_TABLE = 100_000


def symbol_free_weight(text: Column, size: Column) -> Column:
    """Quality weight in (0, 1]: falls with the number of markup-like symbols per word."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return F.greatest(size, F.lit(1)) / (F.greatest(size, F.lit(1)) + symbols)


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size) with a ``target`` of words each.

    Sources in code-point order, a missing name last, weigh 1, 2, 3, 1, ...; the targets share
    the sum of all sizes by weight.  A target stops at ``max_epochs`` times its source, and
    what it can't take is shared among the others, until none is above its limit.  That is
    one level L with target = min(limit, L * weight): sources reach their limit in the order
    of limit / weight, so L follows from running sums in that order.  One row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    limit = F.lit(max_epochs) * F.col("source_size")
    weighed = (sources
               .withColumn("_w", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
               .withColumn("_limit", limit.cast("double"))
               .withColumn("_full_at", F.col("_limit") / F.col("_w")))
    everything = Window.partitionBy(F.lit(1))
    in_order = Window.orderBy("_full_at", F.col("source").isNull(), "source")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    # The first source with room for the level of those still open sets it for all.
    fits = F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))
    return (weighed.withColumn("_level", level)
            .withColumn("_level", F.first(fits, ignorenulls=True).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("_w")), "_limit"))
            .drop("_w", "_limit", "_full_at", "_level"))


def mix_sources(docs: DataFrame, size: Column, weight: Column, seed: int = 0,
                max_epochs: int = MAX_EPOCHS, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source and what ``size`` and
    ``weight`` read): doc_id, source, size, source_size, target, copies.

    Rows of size 0 are never taken.  Rows that repeat a doc_id share a key, so they stand next
    to each other in the order.  A missing weight, or one not above 0, counts as the least
    weight.  Other columns of ``docs`` don't matter.  An empty table gives no rows.  Reruns
    over the same rows agree, however the rows are partitioned.
    """
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    least = F.lit(1e-6)
    keyed = (docs.select("doc_id", "source", size.cast("long").alias("size"), weight.alias("_weight"))
             .select("doc_id", "source", "size",
                     (-F.log(u) / F.greatest(F.coalesce("_weight", least), least)).alias("_key")))
    keyed = stored(keyed, "mixing-keys")

    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n"))
    sources = stored(source_targets(sources, max_epochs)
                     .withColumn("_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                     .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
                     .withColumnRenamed("source", "_source"), "mixing-targets")

    # 1 - exp(-key) spreads the keys over (0, 1) in their order.
    place = F.floor((1 - F.exp(-F.col("_key"))) * F.ceil(F.col("_n") / rows_per_bin))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rows = (keyed.join(broadcast_if_small(sources, SMALL_TABLE), same_source)
            .withColumn("_bin", place).drop("_source", "_n"))

    so_far = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bins = (rows.groupBy("source", "_rest", "_bin").agg(F.sum("size").alias("_bin_size"))
                 .withColumn("_before", F.coalesce(F.sum("_bin_size").over(so_far), F.lit(0)))
                 .where((F.col("_before") < F.col("_rest"))
                        & (F.col("_before") + F.col("_bin_size") >= F.col("_rest")))
                 .select(F.col("source").alias("_source"), F.col("_bin").alias("_last_bin"), "_before"))
    last_bins = stored(last_bins, "mixing-last-bins")
    rows = rows.join(broadcast_if_small(last_bins, SMALL_TABLE), same_source, "left")

    # In the last bin a document is taken while at least half of it fits.
    in_bin = (Window.partitionBy("source").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.coalesce(F.col("_bin") < F.col("_last_bin"), F.lit(False))
    last = F.coalesce(F.col("_bin") == F.col("_last_bin"), F.lit(False))
    start = F.col("_before") + F.coalesce(F.sum("size").over(in_bin), F.lit(0))
    taken = (rows.where(~last).withColumn("_once_more", whole)
             .unionByName(rows.where(last).withColumn("_once_more", start + F.col("size") / 2 <= F.col("_rest"))))
    copies = F.when(F.col("size") > 0, F.col("_epochs") + F.col("_once_more").cast("long")).otherwise(F.lit(0))
    return taken.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``mix_sources`` over documents measured in words, weighted by their lack of symbols."""
    text = whole_text()
    return mix_sources(docs, word_count(text), symbol_free_weight(text, word_count(text)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from each document: doc_id, size, source_size, target,
    taken."""
    return mixed_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
