"""Operators over the raw landing folder: manifests, content duplicates, sheet audits.

File contents are hashed once, in the scan; everything after works on the small
``(path, sha256, size)`` projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annexa.functions.files import base_name, content_sha256, name_matches
from annexa.operators.ranking import materialized

MANIFEST_COLUMNS = ("file", "path", "sha256", "size_bytes", "ingested_at")


def run_time_text(moment: _dt.datetime | None = None) -> str:
    """One ingestion time for a whole run, as ISO text to the second (UTC when not given)."""
    moment = moment or _dt.datetime.now(_dt.timezone.utc)
    return moment.strftime("%Y-%m-%dT%H:%M:%S")


def fingerprints(files: DataFrame) -> DataFrame:
    """``path, sha256, size_bytes`` of every file."""
    return files.select(
        "path",
        content_sha256("content").alias("sha256"),
        F.length("content").cast("long").alias("size_bytes"),
    )


def file_manifest(files: DataFrame, glob: str, ingested_at: str | Column) -> DataFrame:
    """One audit row per file whose base name matches ``glob``."""
    stamp = F.lit(ingested_at) if isinstance(ingested_at, str) else ingested_at
    return fingerprints(files.where(name_matches("path", glob))).select(
        base_name("path").alias("file"), "path", "sha256", "size_bytes", stamp.alias("ingested_at")
    )


def manifest_changes(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Compare current files (``path, sha256, size_bytes``) with a prior manifest by path.

    status: ``new``, ``removed``, ``changed`` (other hash) or ``unchanged``.
    """
    cur = current.select(
        "path", F.col("sha256").alias("current_sha256"), F.col("size_bytes").alias("current_size")
    )
    old = prior.select(
        "path",
        F.col("sha256").alias("prior_sha256"),
        F.col("size_bytes").alias("prior_size"),
        F.col("ingested_at").alias("prior_ingested_at"),
    ).dropDuplicates(["path", "prior_sha256", "prior_size", "prior_ingested_at"])
    joined = cur.join(old, "path", "full_outer")
    status = (
        F.when(F.col("prior_sha256").isNull() & F.col("current_sha256").isNotNull(), F.lit("new"))
        .when(F.col("current_sha256").isNull(), F.lit("removed"))
        .when(F.col("current_sha256") != F.col("prior_sha256"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "path", status.alias("status"), "current_sha256", "current_size", "prior_sha256", "prior_size",
        "prior_ingested_at",
    )


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Non-empty files whose exact bytes occur in at least two files, with the group size.

    Groups are counted by hash first (map-side combined) and matched back with a join, so
    a content copied thousands of times is not gathered into one window partition.  The hashes
    are written once, so no file is read twice.
    """
    prints = materialized(fingerprints(files).where(F.col("size_bytes") > 0))
    groups = prints.groupBy("sha256").agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)
    return prints.join(groups, "sha256").select("sha256", "path", "size_bytes", "n_copies")


def expected_sheet_audit(expected: DataFrame, files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Status of each distinct expected (path, sheet): missing_file, unreadable, missing_sheet or ok.

    ``inventory`` is the sheet inventory (path, status, sheet_pos, sheet) of the files.
    """
    pairs = expected.select("path", "sheet").distinct()
    present = files.select("path").distinct().withColumn("__file", F.lit(True))
    readable = inventory.groupBy("path").agg(F.max(F.col("status") == "ok").alias("__readable"))
    sheets = inventory.where(F.col("status") == "ok").select("path", "sheet").distinct().withColumn(
        "__sheet", F.lit(True)
    )
    joined = (
        pairs.join(present, "path", "left")
        .join(readable, "path", "left")
        .join(sheets, ["path", "sheet"], "left")
    )
    status = (
        F.when(F.col("__file").isNull(), F.lit("missing_file"))
        .when(~F.coalesce(F.col("__readable"), F.lit(False)), F.lit("unreadable"))
        .when(F.col("__sheet").isNull(), F.lit("missing_sheet"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("path", "sheet", status.alias("status"))
