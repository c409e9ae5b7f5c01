"""Provisional years and repair hints against plain Python over the stored sheets."""

from __future__ import annotations

import collections
import re
from functools import lru_cache

import pytest

from annexa.operators import extract as X
from annexa.plans import sheets as P
from annexa.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def numeric(text) -> bool:
    return text is not None and bool(NUMBER.fullmatch(text.strip()))


def year_and_mark(label):
    if numeric(label):
        return int(float(label)), None
    m = re.match(r"([0-9]{4})(?![0-9])(.*)", (label or "").strip(), re.DOTALL)
    return (int(m[1]), m[2].strip()) if m else None


def carried(labels):
    out, last = [], (None, None)
    for label in labels:
        last = year_and_mark(label) or last
        out.append(last)
    return out


def test_provisional_years(spark, tables_dir, tmp_path):
    built = P.build_provisional_years(spark, tables_dir, str(tmp_path / "out")).collect()
    s = P.load_spec_sheets(spark, tables_dir)
    located = {(r["spec_id"], r["path"], r["sheet"]): r for r in s.located.collect()}
    down = collections.defaultdict(dict)
    heads = {(r["path"], r["sheet"]): r["header_row"] for r in s.targets.where("layout = 'periods_down'").collect()}
    for r in s.rows.collect():
        if r["row_idx"] >= (heads.get((r["path"], r["sheet"])) or 10 ** 9) + 2:
            down[r["path"], r["sheet"]][r["row_idx"]] = r["cells"][1] if len(r["cells"]) > 1 else None
    years = {k: dict(zip(sorted(v), carried(v[i] for i in sorted(v)))) for k, v in down.items()}
    marks = collections.Counter()
    for r in built:
        at = located.get((r["spec_id"], r["path"], r["sheet"]))
        if at:
            start = 2 if at["layout"] == "quarters_across" else 1
            want = carried(at["header_cells"][start:] + [None] * len(at["period_cells"]))[r["position"] - start]
        else:
            want = years[r["path"], r["sheet"]][r["position"]]
        assert (r["date"].year, r["year_mark"]) == want
        marks[r["year_mark"]] += 1
    assert marks[None] and len(marks) > 1
    # Sheets without marked years give what the strict reading gives.
    marked = {(r["path"], r["sheet"]) for r in built if r["year_mark"] is not None}
    strict = P.build_tidy(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir)).collect()
    plain = [[str(tuple(r)[:10]) for r in rows if (r["path"], r["sheet"]) not in marked] for rows in (built, strict)]
    assert sorted(plain[0]) == sorted(plain[1])


@lru_cache(None)
def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_repair_hints(spark, tables_dir):
    s = P.load_spec_sheets(spark, tables_dir)
    sheets = collections.defaultdict(dict)
    for r in s.rows.collect():
        sheets[r["path"], r["sheet"]][r["row_idx"]] = r["cells"]
    block_end = {(r["spec_id"], r["path"], r["sheet"]): r["block_end"] for r in s.located.collect()}
    status = {(r["spec_id"], r["path"], r["sheet"]): r["status"] for r in X.layout_check(s.targets, s.located).collect()}

    def text(cells, i):
        return (cells[i] or "").strip().lower() if i < len(cells) else ""

    want = {}
    for t in s.targets.collect():
        key, q, m = (t["spec_id"], t["path"], t["sheet"]), t["layout"] == "quarters_across", t["layout"] == "months_across"
        found = []
        for i, cells in sheets[t["path"], t["sheet"]].items():
            if status[key] == "header_not_found":
                if (q or m) and not numeric(cells[1 + q] if len(cells) > 1 + q else None):
                    continue
                sought = {0: "clasificación cuentas nacionales", 1: "concepto"} if q else {0: "concepto"} if m else {1: "año", 2: "trimestre"}
                found.append((sum(distance(text(cells, k), w) for k, w in sought.items()), i))
            elif status[key] == "row_not_found" and i >= t["header_row"] + 2 and text(cells, int(q)) and (m or i < block_end[key]):
                found.append((distance(text(cells, int(q)), (t["row_label"] or "").strip().lower()), i))
        if found:
            want[key] = (status[key], min(found)[1], min(found)[0], sheets[t["path"], t["sheet"]][min(found)[1]])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in P.layout_repair_hints(spark, tables_dir).collect()}
    assert got == want and want
