"""Fixity audit of web-archive replicas with Merkle trees.

The leaves of a file's tree are its records' hashes.  A node covers a range of byte offsets: the
lowest level ranges of a fixed length, each level above FAN_OUT ranges of the one below.  Roots
are compared first; only branches that differ are followed down, to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annexa.llm.common import stored

RANGE_BYTES = 1 << 18
FAN_OUT = 32


def _digest(parts: Column) -> Column:
    """Hash over hashes, ordered by position."""
    ordered = F.transform(F.sort_array(parts), lambda p: F.concat_ws(":", p["at"].cast("string"), p["hash"]))
    return F.sha2(F.array_join(ordered, ","), 256)


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree of every file in ``records`` (file, offset, record), from the records' hashes (file,
    at, hash) up to the level with one node per file.  A missing record hashes as an empty one.

    Records are hashed where they are read; only hashes travel.  Where different records claim one
    offset, their hashes stand together, joined by +."""
    content = F.coalesce("record", F.lit(b""))
    hashed = records.select("file", F.col("offset").alias("at"), F.sha2(content, 256).alias("hash"),
                            F.regexp_extract(F.decode(F.substring(content, 1, 4096), "ISO-8859-1"),
                                             r"(?im)^WARC-Target-URI:[ \t]*(\S+)", 1).alias("target_uri"))
    level = stored(hashed.groupBy("file", "at").agg(F.array_join(F.sort_array(F.collect_set("hash")), "+").alias("hash"),
                                                    F.min("target_uri").alias("target_uri")), "fixity-records")
    levels, span = [level], RANGE_BYTES
    furthest = level.agg(F.max("at")).first()[0] or 0
    while True:
        nodes = level.groupBy("file", F.floor(F.col("at") / span).alias("_node")).agg(
            _digest(F.collect_list(F.struct("at", "hash"))).alias("hash"))
        level = stored(nodes.select("file", F.col("_node").alias("at"), "hash"), "fixity-nodes")
        levels.append(level)
        furthest //= span
        if furthest == 0:
            return levels
        span = FAN_OUT


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that one side lacks."""
    uri = "target_uri" in left.columns
    a = left.select("file", "at", F.col("hash").alias("left_hash"), *([F.col("target_uri").alias("_u")] if uri else []))
    b = right.select("file", "at", F.col("hash").alias("right_hash"), *([F.col("target_uri").alias("_v")] if uri else []))
    both = a.join(b, ["file", "at"], "full").where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))
    return both.withColumn("target_uri", F.coalesce("_u", "_v")).drop("_u", "_v") if uri else both


def fixity_audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records on which two replicas (file, offset, record) disagree: file, offset, status,
    left_hash, right_hash and target_uri.

    status is ``changed``, ``only_left`` or ``only_right``.  Equal replicas, empty ones included,
    give no rows.  Exact repeats count once.  Different records at one offset of a replica are
    compared together, so they differ from a replica that has only one of them.  Rows
    without file or offset have no place in a tree and are left out.  Other columns don't matter."""
    placed = F.col("file").isNotNull() & F.col("offset").isNotNull()
    trees = [merkle_levels(x.where(placed)) for x in (left, right)]
    while len(trees[0]) != len(trees[1]):  # the shorter tree gets roots above its root
        short = min(trees, key=len)
        short.append(short[-1].withColumn("hash", _digest(F.array(F.struct("at", "hash")))))
    below = None
    for height in range(len(trees[0]) - 1, -1, -1):
        a, b = (t[height] for t in trees)
        if below is not None:
            span = RANGE_BYTES if height == 0 else FAN_OUT
            open_nodes = below.select(F.col("file").alias("_f"), F.col("at").alias("_n"))
            inside = (F.col("file") == F.col("_f")) & (F.floor(F.col("at") / span) == F.col("_n"))
            a, b = (x.join(open_nodes, inside, "left_semi") for x in (a, b))
        below = stored(_differing(a, b), "fixity-differences")
    status = (F.when(F.col("left_hash").isNull(), "only_right").when(F.col("right_hash").isNull(), "only_left")
              .otherwise("changed"))
    return below.select("file", F.col("at").alias("offset"), status.alias("status"), "left_hash", "right_hash", "target_uri")
