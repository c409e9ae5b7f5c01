"""From raw documents to token ids: the stages of preparing a training corpus.

Every stage takes (spark, docs, tables_dir) and returns the rows it keeps with their columns as
they were; the last returns token ids.  ``run`` writes each stage's result and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.llm import byte_pairs, exact_dedup, mixing, near_dedup, quality_rules
from annexa.llm.common import documents, stored
from annexa.operators.ranking import broadcast_if_small
from annexa.sources.tables import read_table

SMALL_TABLE = 500_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the doc_ids in ``dropped``."""
    gone = stored(dropped.select(F.col("doc_id").alias("_gone")).distinct(), "pipeline-dropped")
    return docs.join(broadcast_if_small(gone, SMALL_TABLE), F.col("doc_id") == F.col("_gone"), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    judged = quality_rules.judged(rows, read_table(spark, tables_dir, "labels"), columns=["_row"])
    return judged.where("kept").select("_row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def distinct_groups(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).where("doc_id <> class_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each time as a row of its own."""
    taken = mixing.mixed_documents(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_taken")).agg(
        F.max("copies").alias("_copies"))
    taken = stored(taken, "pipeline-taken")
    rows = docs.join(broadcast_if_small(taken, SMALL_TABLE), F.col("doc_id") == F.col("_taken"))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, ids and n_tokens of every document."""
    return byte_pairs.encoded(docs, ["doc_id", "source"], byte_pairs.vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_groups),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
