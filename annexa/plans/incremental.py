"""Incremental refresh of the tidy table after files land.

The tidy table lives in numbered versions under a table folder: ``<root>/v=<N>/tidy``
(rows with lineage: spec_id, path, sheet, position) and ``<root>/v=<N>/manifest``, with
``<root>/v=<N>/_COMMITTED`` written last.  Readers take the highest committed version,
so a run stopped midway leaves the previous version readable; rerunning rewrites the
unfinished version and commits it.

Only files that are new or changed since the previous manifest are decoded and
extracted; rows of changed and removed files are dropped; rows of unchanged files are
carried over untouched.  The result equals a full rebuild over the current files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.functions.files import base_name
from annexa.operators import extract as X
from annexa.operators import files as FO
from annexa.operators.ranking import SMALL_TABLE, broadcast_if_small
from annexa.sources import workbooks as WB
from annexa.sources.versions import commit, latest_version

def read_current(spark: SparkSession, root: str, part: str = "tidy") -> DataFrame:
    """A part (``tidy`` or ``manifest``) of the latest committed version."""
    v = latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={v}/{part}")


def write_version(tidy: DataFrame, manifest: DataFrame, root: str, version: int) -> None:
    """Write a complete version (overwriting an unfinished one) and commit it."""
    spark = tidy.sparkSession
    folder = f"{root.rstrip('/')}/v={version}"
    tidy.write.mode("overwrite").parquet(f"{folder}/tidy")
    manifest.write.mode("overwrite").parquet(f"{folder}/manifest")
    commit(spark, folder)


def incremental_refresh(files: DataFrame, specs: DataFrame, root: str, scratch: str,
                        ingested_at: str | None = None) -> DataFrame:
    """Refresh the versioned tidy table at ``root`` from the current landing folder.

    ``scratch`` receives the file changes and the decoded sheet rows of the rebuilt files.  Returns the new
    current tidy table.
    """
    spark = files.sparkSession
    previous = latest_version(spark, root)
    if previous is None:
        raise FileNotFoundError(f"no committed version under {root}; build one with write_version first")
    prior_tidy = spark.read.parquet(f"{root.rstrip('/')}/v={previous}/tidy")
    prior_manifest = spark.read.parquet(f"{root.rstrip('/')}/v={previous}/manifest")

    matching = WB.matching_files(files)
    current = FO.fingerprints(matching)
    # Written once, so that every later step sees the same hashes and no file is hashed again.
    FO.manifest_changes(current, prior_manifest).write.mode("overwrite").parquet(f"{scratch.rstrip('/')}/changes")
    changes = spark.read.parquet(f"{scratch.rstrip('/')}/changes")
    rebuild = broadcast_if_small(changes.where(F.col("status").isin("new", "changed")).select("path"), SMALL_TABLE)
    keep = changes.where(F.col("status") == "unchanged").select("path")

    decoded = WB.write_decoded(matching.join(rebuild, "path", "left_semi"), f"{scratch.rstrip('/')}/decoded")
    rebuilt = X.build_indicators(X.spec_rows(WB.sheet_rows_of(decoded), specs), specs)
    kept = prior_tidy.join(keep, "path", "left_semi")
    new_tidy = kept.select(*X.BUILD_COLUMNS).unionByName(rebuilt.select(*X.BUILD_COLUMNS))

    manifest = changes.where(F.col("status") != "removed").select(
        base_name("path").alias("file"), "path", F.col("current_sha256").alias("sha256"),
        F.col("current_size").alias("size_bytes"), F.lit(ingested_at or FO.run_time_text()).alias("ingested_at")).distinct()
    write_version(new_tidy, manifest, root, previous + 1)
    return read_current(spark, root)
