"""Extraction of all series on long inputs: how rows reach their tasks, and what is kept of them."""

from __future__ import annotations

from annexa.operators import all_series as A
from annexa.operators import sheets as SH
from tests.conftest import normalized

MONTHS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]


def _sheets(spark, workbooks=3, concepts=40):
    """Made-up workbooks that all hold the same monthly series of two years, in two tables."""
    header = ["Concepto", "2023", *[None] * 11, "2024", *[None] * 11]
    rows = []
    for w in range(workbooks):
        for top in (0, concepts + 2):
            rows += [(f"w{w}", "s", top, header), (f"w{w}", "s", top + 1, [None, *MONTHS, *MONTHS])]
            rows += [(f"w{w}", "s", top + 2 + i, [f"Serie {i}", *[str(top + i + m) for m in range(24)]]) for i in range(concepts)]
    return spark.createDataFrame(rows, "path string, sheet string, row_idx int, cells array<string>")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_are_not_shuffled_once_they_are_rows(spark):
    series = A.extract_all_series(_sheets(spark))
    assert series.count() == 3 * 2 * 40 * 24
    assert "Exchange" not in _plan(series).split("Generate")[0]


def test_long_inputs_use_more_tasks(spark, monkeypatch):
    rows = _sheets(spark)
    expected = normalized(map(tuple, A.extract_all_series(rows).collect()))
    monkeypatch.setattr(A, "TASK_ROWS", 25)
    series = A.extract_all_series(rows, block_rows=16)
    assert "REPARTITION_BY_NUM" in _plan(series)
    assert normalized(map(tuple, series.collect())) == expected


def test_specs_keep_workbooks_and_dates_apart(spark, monkeypatch):
    """A series in 3 workbooks with 24 dates leaves 27 rows to count, not 72."""
    rows = _sheets(spark)
    series = A.extract_all_series(rows, only=SH.header_rows(rows))
    kept = []
    written = A.materialized
    monkeypatch.setattr(A, "materialized", lambda df: kept.append(written(df)) or kept[-1])
    specs = spark.createDataFrame([], "layout string, sheet string, row_code string, row_label string, measure_pos int")
    proposed = A.propose_specs(series, specs).collect()
    assert {(r["n_paths"], r["n_dates"]) for r in proposed} == {(3, 24)} and len(proposed) == 40
    assert [df.count() for df in kept] == [40 * (3 + 24)]
