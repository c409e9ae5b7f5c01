"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annexa.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the large-star or small-star rule: neighbours of a node (the larger ones, or
    the smaller ones and itself) are linked to its smallest neighbour."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(back) if large else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = around.join(least, "a")
    linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large else (
        linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b"))))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest member, for every node of ``edges`` (a, b: long).

    Alternates large-star and small-star steps until the edges are stars around the smallest
    members; that takes a number of steps logarithmic in the size."""
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    state = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
