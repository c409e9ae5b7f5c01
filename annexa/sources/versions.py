"""Numbered versions of a table folder: ``<root>/v=<N>/...`` with a ``_COMMITTED`` marker
written last.  Readers take the highest committed version, so a writer stopped midway
leaves the previous version readable, and rewriting an unfinished version is safe.
Folder listing goes through Hadoop's file system API, so any store Spark reads works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annexa.sources.csv_files import write_csv

COMMIT_MARKER = "_COMMITTED"


def committed_versions(spark: SparkSession, root: str, prefix: str = "v=", marker_name: str = COMMIT_MARKER) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` under ``root`` whose marker file is there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker_name)
            if fs.exists(marker):
                versions.append(int(name[len(prefix):]))
    return sorted(versions)


def commit(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(folder, COMMIT_MARKER)
    marker.getFileSystem(conf).create(marker, True).close()


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def publish(table: DataFrame, place: str, csv: bool = True) -> DataFrame:
    """Write ``table`` as Parquet, and as CSV with header beside it, to a new version below ``place``.

    Readers of :func:`read_published` see the whole new version or the whole old one, never a
    part: the marker that makes a version count is written last."""
    spark = table.sparkSession
    latest = latest_version(spark, place)
    version = 0 if latest is None else latest + 1
    folder = f"{place.rstrip('/')}/v={version}"
    table.write.mode("overwrite").parquet(f"{folder}/parquet")
    written = spark.read.parquet(f"{folder}/parquet")
    if csv:
        write_csv(written, f"{folder}/csv")
    commit(spark, folder)
    return written


def read_published(spark: SparkSession, place: str) -> DataFrame:
    """The table that was last published at ``place``."""
    version = latest_version(spark, place)
    if version is None:
        raise FileNotFoundError(f"nothing published at {place}")
    return spark.read.parquet(f"{place.rstrip('/')}/v={version}/parquet")
