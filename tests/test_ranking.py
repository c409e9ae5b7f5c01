"""Distributed ranks and running totals agree with a brute-force count."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from annexa.operators.ranking import with_rank, with_running_total


def test_rank_matches_sorted_position(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, "a", "b", "ä", "B"]), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, v int")
    order = [F.col("v").desc(), F.col("s").asc_nulls_last(), F.col("k").asc()]
    got = {r["k"]: r["rank"] for r in with_rank(df, order, num_partitions=7).collect()}

    def key(r):
        return (-r[2], r[1] is None, (r[1] or "").encode(), r[0])

    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == expected


def test_running_total_matches_prefix_sums(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 40)), rnd.randint(1, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "v double, w long").groupBy("v").agg(F.sum("w").alias("w"))
    got = {r["v"]: r["upto"] for r in with_running_total(df, [F.col("v")], "w", "upto", num_partitions=5).collect()}
    totals: dict[float, int] = {}
    for v, w in rows:
        totals[v] = totals.get(v, 0) + w
    running, expected = 0, {}
    for v in sorted(totals):
        running += totals[v]
        expected[v] = running
    assert got == expected
