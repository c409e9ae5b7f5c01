"""Session set-up and the shared work folder.

Jobs that write tables (tidy outputs, reports, streaming state) put them under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  Only when the
session has none (a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Broadcast a join side only when its size was measured at run time (AQE), never from
    # file-size estimates, which understate nested arrays; explicit hints on bounded tables
    # (series specs, per-partition offsets, one-row aggregates) still apply.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Jobs build large expression trees; recording the Python call site of every Column
    # call makes plan construction several times slower on the driver.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Lets the workbook source leave unread what a query doesn't ask for.
    "spark.sql.python.filterPushdown.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "annexa",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with AQE and UTC time; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's ``spark.checkpoint.dir``; when unset in local mode (a laptop or a
    test), registers a private folder so that local runs work the same way.  On a cluster
    the setting is required, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="annexa-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def _work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.annexa.outputDir", None) or f"{checkpoint_root(spark).rstrip('/')}/annexa-runs"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{_work_root(spark)}/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, tables_dir: str, out: str | None = None) -> str:
    """``out`` or else the folder that all runs of ``job`` over the same tables share, so that the next
    run replaces what the last one wrote, or goes on from it."""
    return out or f"{_work_root(spark)}/{job}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"

