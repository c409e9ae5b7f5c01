"""Incremental jobs with Structured Streaming.

Every job reads its input as a file stream, so progress (which files were read) lives in
the query's checkpoint, and writes each micro-batch under ``<out>/batch_id=N`` with
``overwrite``: a batch replayed after a failure rewrites the same folder, so nothing is
lost or counted twice across stops and restarts.  Readers of the outputs use the
functions at the end of this module.

The quality report remembers the keys it has seen in Spark's state store, checkpointed with the query.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annexa.functions.files import base_name, content_sha256, name_matches
from annexa.operators import quality as Q
from annexa.operators import tidy as TD
from annexa.sources import csv_files as C
from annexa.sources.versions import commit, committed_versions, latest_version


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes: its output tables and its checkpoint."""

    out: str
    checkpoint: str


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                 files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; new files are picked up as they land.  A batch takes
    ``files_per_batch`` files or as many as fit ``bytes_per_batch``, one at least."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def stream_landing_folder(spark: SparkSession, folder: str, glob: str = "*",
                          files_per_batch: int | None = None) -> DataFrame:
    """Raw files landing in a folder, as ``path, modified_at, length, content``."""
    reader = spark.readStream.format("binaryFile").schema(LANDING_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def stream_csv_folder(spark: SparkSession, folder: str, glob: str = "*.csv",
                      files_per_batch: int | None = None) -> DataFrame:
    """CSV files landing in a folder, one row per file: ``path, body``."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.option("recursiveFileLookup", "true").load(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def _run(writer, paths: StreamPaths, available_now: bool = True):
    query = writer.option("checkpointLocation", paths.checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


# -- raw file manifest --------------------------------------------------------------------

def manifest_batch(batch: DataFrame, glob: str, processed_at: str) -> DataFrame:
    """Manifest rows of one batch of landed files; all share the batch's processing time."""
    return batch.where(name_matches("path", glob)).select(
        base_name("path").alias("file"),
        "path",
        content_sha256("content").alias("sha256"),
        F.length("content").cast("long").alias("size_bytes"),
        F.lit(processed_at).alias("ingested_at"),
    )


def run_file_manifest(files: DataFrame, paths: StreamPaths, glob: str = "*.xls*", available_now: bool = True):
    """Append each batch of landed files to the manifest table at ``paths.out``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        manifest_batch(batch, glob, stamp).write.mode("overwrite").parquet(_batch_folder(paths.out, batch_id))

    return _run(files.writeStream.foreachBatch(write_batch), paths, available_now)


# -- tidy CSV ingest -----------------------------------------------------------------------

def run_read_tidy_csv(exports: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Parse each batch of landed CSV files: valid rows to ``out/rows``, the rest to
    ``out/quarantine``.  Each batch is tokenized once (persisted for its two writes)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = C.checked_records(batch.select("path", "body")).persist()
        try:
            C.typed_rows(checked).write.mode("overwrite").parquet(_batch_folder(f"{paths.out}/rows", batch_id))
            C.rejected_rows(checked).write.mode("overwrite").parquet(
                _batch_folder(f"{paths.out}/quarantine", batch_id)
            )
        finally:
            checked.unpersist()

    return _run(exports.writeStream.foreachBatch(write_batch), paths, available_now)


# -- tidy table merge ----------------------------------------------------------------------

def run_upsert(observations: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the latest landing per (date, indicator) as rows stream in, late rows included.

    Each batch appends its latest row of every key to ``out/changes``; nothing is held
    between batches.  :func:`read_upserted` merges the change log into the table;
    :func:`compact_upserted` folds the log into a snapshot so reads stay short.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = TD.latest_per_key(TD.prepare_upsert(batch))
        latest.write.mode("overwrite").parquet(_batch_folder(f"{paths.out}/changes", batch_id))

    return _run(observations.writeStream.foreachBatch(write_batch), paths, available_now)


# -- quality report ------------------------------------------------------------------------

# What an entry of the quality stream stands for: a landed row, or the first sight of a key or indicator.
ROW, KEY, INDICATOR = "row", "key", "indicator"


def run_quality_report(observations: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the seven quality checks current as rows stream in.

    The state store remembers every indicator and (indicator, date) key, so a batch knows which of its
    keys are new.  Each batch appends its counts per key to ``out/counts`` and adds them to the report
    of the batch before, in ``out/report``: what a batch costs depends on its own rows, not on all
    rows landed so far.
    """
    landed = observations.select("indicator", "date", "value", F.lit(ROW).alias("entry"))
    keys = observations.select("indicator", "date", F.explode(F.array(F.lit(KEY), F.lit(INDICATOR))).alias("entry"))
    first_seen = keys.select(
        "indicator", F.when(F.col("entry") == KEY, F.col("date")).alias("date"),
        F.lit(None).cast("double").alias("value"), "entry").dropDuplicates(["indicator", "date", "entry"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_a = F.col("entry").eqNullSafe
        counts = Q.key_counts(batch, is_a(ROW), F.count_if(is_a(KEY)).alias("new_keys"),
                              F.count_if(is_a(INDICATOR)).alias("new_indicators"))
        counts.write.mode("overwrite").parquet(_batch_folder(f"{paths.out}/counts", batch_id))
        report = report_from_counts(spark.read.parquet(_batch_folder(f"{paths.out}/counts", batch_id)))
        if batch_id:
            before = spark.read.parquet(_batch_folder(f"{paths.out}/report", batch_id - 1))
            report = add_reports(before.unionByName(report))
        report.write.mode("overwrite").parquet(_batch_folder(f"{paths.out}/report", batch_id))

    with _keys_on_disk(observations.sparkSession):
        writer = landed.unionByName(first_seen).writeStream.outputMode("append").foreachBatch(write_batch)
        return _run(writer, paths, available_now)


@contextmanager
def _keys_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a state store:
    the default one holds every key in memory and copies them all for each batch."""
    name = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(name, None):
        yield
        return
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name)


def latest_counts(counts: DataFrame) -> DataFrame:
    """The count of every (indicator, date) so far, from the counts of all batches."""
    return counts.groupBy("indicator", "date").agg(
        F.sum("n").alias("n"), F.sum("n_null_value").alias("n_null_value")).where("n > 0")


def report_from_counts(counts: DataFrame) -> DataFrame:
    """What one batch adds to the seven quality checks, from its counts per key."""
    zero = F.lit(0).cast("long")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), zero).cast("long")

    return counts.agg(
        total(F.when(F.col("date").isNull(), F.col("n"))).alias("no_null_date"),
        total(F.col("n_null_value")).alias("no_null_value"),
        total(F.col("n") - F.col("new_keys")).alias("duplicate_date_indicator"),
        total(F.when(F.col("indicator").isNotNull(), F.col("new_indicators"))).alias("n_indicators"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        total(F.col("n")).alias("rows"),
    )


def add_reports(reports: DataFrame) -> DataFrame:
    """One report from those of separate batches."""
    merge = {"min_date": F.min, "max_date": F.max}
    return reports.agg(*[merge.get(c, F.sum)(c).alias(c) for c in Q.QUALITY_COLUMNS])


# -- readers of the outputs ----------------------------------------------------------------

def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch written under ``folder``, without the batch column."""
    return spark.read.parquet(folder).drop("batch_id")


def _changes_after(spark: SparkSession, out: str, batch_id: int | None) -> DataFrame:
    changes = spark.read.parquet(f"{out}/changes")
    if batch_id is not None:
        changes = changes.where(F.col("batch_id") > batch_id)
    return changes.drop("batch_id")


def read_upserted(spark: SparkSession, out: str) -> DataFrame:
    """The current tidy table: the newest compacted snapshot (if any) merged with the
    changes of later batches, the latest landing per key winning."""
    snapshot = latest_version(spark, f"{out}/current")
    later = _changes_after(spark, out, snapshot)
    if snapshot is None:
        return TD.latest_per_key(later)
    base = spark.read.parquet(f"{out}/current/v={snapshot}")
    return TD.latest_per_key(base.unionByName(later))


def compact_upserted(spark: SparkSession, out: str) -> int | None:
    """Write the current table as a committed snapshot covering every finished batch, so
    later reads skip the older changes.  Safe to run beside the stream: a batch whose
    write hasn't finished is left for the next snapshot, and changes after the snapshot's
    batch are still merged on read.  Returns the batch id the snapshot covers (None when
    no batch has finished yet)."""
    finished = committed_versions(spark, f"{out}/changes", "batch_id=", "_SUCCESS")
    if not finished:
        return None
    batches = finished[-1]
    previous = latest_version(spark, f"{out}/current")
    if previous is not None and previous >= batches:
        return previous
    base = None if previous is None else spark.read.parquet(f"{out}/current/v={previous}")
    changes = spark.read.parquet(f"{out}/changes").where(F.col("batch_id") <= batches)
    if previous is not None:
        changes = changes.where(F.col("batch_id") > previous)
    merged = changes.drop("batch_id") if base is None else base.unionByName(changes.drop("batch_id"))
    folder = f"{out}/current/v={batches}"
    TD.latest_per_key(merged).write.mode("overwrite").parquet(folder)
    commit(spark, folder)
    return batches


def read_latest_report(spark: SparkSession, out: str) -> DataFrame:
    """The report written by the most recent batch."""
    reports = spark.read.parquet(f"{out}/report")
    last = reports.agg(F.max("batch_id").alias("batch_id"))
    return reports.join(last, "batch_id").drop("batch_id").select(*Q.QUALITY_COLUMNS)
