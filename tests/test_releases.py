"""Spliced releases against plain Python, on built tables and on small made-up releases."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from annexa.operators.releases import splice_releases
from annexa.plans import sheets
from annexa.session import run_folder
from annexa.sources import tables

SCHEMA = "indicator string, path string, date date, value double, spec_id int, position int"


def spliced(rows) -> dict:
    """One release at a time, as the rule is stated."""
    published = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in sorted(rows, key=lambda r: (r["spec_id"], r["position"])):
        published[r["indicator"]][r["path"]].setdefault(r["date"], r["value"])
    found = {}
    for indicator, unused in published.items():
        segment, held = 0, {}
        while unused:
            for path in sorted(unused, reverse=True):
                shared = sorted(held.keys() & unused[path].keys())
                ours, theirs = sum(held[d] for d in shared), sum(unused[path][d] for d in shared)
                if ours > 0 and theirs > 0:
                    factor = ours / theirs
                    break
            else:
                path, factor, held, segment = max(unused), 1.0, {}, segment + 1
            for d, v in unused.pop(path).items():
                if d not in held:
                    held[d] = v * factor
                    found[indicator, segment, d] = (held[d], v, factor, path)
    return found


def check(df, rows):
    got = df.collect()
    want = spliced(rows)
    assert len(got) == len(want)
    for r in got:
        value, published, factor, path = want[r.indicator, r.segment, r.date]
        assert (r.published_value, r.path) == (published, path)
        assert (r.value, r.factor) == pytest.approx((value, factor), rel=1e-9)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_built_tables(spark, data_root, size):
    d = f"{data_root}/{size}"
    built = sheets.build_tidy(tables.sheet_rows(spark, d), tables.series_specs(spark, d))
    check(sheets.splice_releases(spark, d), [r.asDict() for r in built.collect()])


def series(path: str, first: int, values: list[float], indicator: str = "a", spec_id: int = 1) -> list[tuple]:
    return [(indicator, path, dt.date(first + i, 1, 1), float(v), spec_id, i) for i, v in enumerate(values)]


def test_links_gaps_and_negative_sums(spark):
    rows = [
        *series("r9", 2010, [100, 110, 120]),
        *series("r8", 1990, [5, 6]),  # shares no date until r6 is in
        *series("r7", 2010, [-1, -2]), *series("r7", 2010, [7], spec_id=2),  # a sum below zero can't be linked
        *series("r6", 1991, [3] * 20),  # another base year
        *series("r5", 2011, [1, 1]),  # adds nothing
        *series("r4", 1950, [1, 2, 3]), *series("r3", 1952, [6, 8]),  # a segment of their own
        *series("r1", 2000, [0, 0], "b"), *series("r2", 2000, [1, 1], "b"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    check(splice_releases(df, run_folder(spark, "splice-test")), [r.asDict() for r in df.collect()])
    assert splice_releases(df.limit(0), run_folder(spark, "splice-test")).count() == 0
