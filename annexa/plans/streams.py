"""Streaming jobs run over the tables folder: each reads one table as a file stream,
processes every file available, and returns its output table read back.  Output and progress
stand in one folder, ``out`` or one that all runs over the same tables share, so a later run goes on
where the last one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annexa.session import job_folder
from annexa.sources import tables
from annexa.streaming import jobs as J

# Bytes of a batch.  Every batch has a fixed cost, so many small files are worked off together.
BATCH = 64 << 20


def _paths(spark: SparkSession, job: str, tables_dir: str, out: str | None) -> J.StreamPaths:
    base = job_folder(spark, job, tables_dir, out)
    return J.StreamPaths(out=f"{base}/out", checkpoint=f"{base}/checkpoint")


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as a file stream.  A table of several files is a folder, streamed as it is; a
    single file can't be a stream's source, so its folder is streamed with its name as filter."""
    schema = tables.read_table(spark, tables_dir, name).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return J.stream_table(spark, tables.table_path(tables_dir, name), schema, bytes_per_batch=BATCH)
    return J.stream_table(spark, tables_dir, schema, glob=f"{name}.parquet", bytes_per_batch=BATCH)


def stream_file_manifest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_file_manifest", tables_dir, out)
    J.run_file_manifest(_table_stream(spark, tables_dir, tables.WORKBOOK_FILES), paths)
    return J.read_batches(spark, paths.out)


def stream_read_tidy_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_read_tidy_csv", tables_dir, out)
    J.run_read_tidy_csv(_table_stream(spark, tables_dir, tables.CSV_EXPORTS), paths)
    return J.read_batches(spark, f"{paths.out}/rows")


def stream_upsert_observations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_upsert_observations", tables_dir, out)
    J.run_upsert(_table_stream(spark, tables_dir, tables.OBSERVATIONS), paths)
    return J.read_upserted(spark, paths.out)


def stream_quality_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_quality_totals", tables_dir, out)
    J.run_quality_report(_table_stream(spark, tables_dir, tables.OBSERVATIONS), paths)
    return J.read_latest_report(spark, paths.out)
