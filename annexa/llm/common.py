"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.session import run_folder
from annexa.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"
LONGEST_REMEMBERED = 64


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def whole_text(column: str = "text") -> Column:
    """The text, a missing one as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later steps then reread a finished table after a lost executor, instead of running
    everything before it again.  ``options`` go to the Parquet writer."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remembered(task: Callable[[str], Any], words: int) -> Callable[[str], Any]:
    """``task`` with a memory for its last ``words`` words.

    Long words hardly ever return, and many of them would fill a worker's memory, so they are not kept."""
    known = lru_cache(words)(task)
    return lambda word: known(word) if len(word) <= LONGEST_REMEMBERED else task(word)
