"""The workbook data source against the decoder that reads whole files.  Workbooks are made up for the
tests or taken from the stored ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from annexa.sources import tables
from annexa.sources import workbooks as WB
from annexa.sources.workbook_source import Piece, balanced, read_workbooks
from tests.test_workbooks import make_xlsx

ROWS = "".join(f'<row r="{i + 1}"><c r="A{i + 1}"><v>{i}</v></c></row>' for i in range(500))


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for r in tables.workbook_files(spark, f"{data_root}/sf0.01").collect():
        path = folder / r["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(r["content"]))
    return str(folder)


@pytest.mark.parametrize("split", [2_000, 1 << 25])
def test_same_rows_as_the_whole_files(spark, data_root, landing, split):
    want = WB.sheet_rows_of(WB.decode_workbooks(WB.matching_files(tables.workbook_files(spark, f"{data_root}/sf0.01"))))
    got = read_workbooks(spark, landing, splitBytes=split)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not got.isEmpty()


def test_one_large_workbook_spreads_over_tasks(spark, tmp_path):
    (tmp_path / "big.xlsx").write_bytes(make_xlsx({f"S{i}": ROWS for i in range(6)}, []))
    rows = read_workbooks(spark, str(tmp_path), splitBytes=3000)
    per_task = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("sheet").alias("sheets"), F.count("*").alias("n"))
    found = per_task.collect()
    assert len(found) > 2 and sum(r["n"] for r in found) == 3000


def test_conditions_leave_the_rest_unread(spark, tmp_path):
    # Cut off behind row 400, so that reading on would lose the sheet.
    broken = ROWS[:ROWS.index('<row r="402"')] + "<row"
    (tmp_path / "a.xlsx").write_bytes(make_xlsx({"good": ROWS, "cut": broken}, []))
    (tmp_path / "b.xlsx").write_bytes(make_xlsx({"good": ROWS}, []))
    rows = read_workbooks(spark, str(tmp_path))
    assert rows.where("sheet = 'cut'").count() == 0
    assert rows.where("sheet = 'cut' AND row_idx < 10").count() == 10
    first = rows.where(F.col("row_idx").between(2, 3) & F.col("path").isin("a.xlsx") & F.col("cells")[0].isNotNull())
    assert sorted((r["sheet"], r["row_idx"], r["cells"]) for r in first.collect()) == [
        ("cut", 2, ["2"]), ("cut", 3, ["3"]), ("good", 2, ["2"]), ("good", 3, ["3"])]
    assert rows.where("row_idx = 7 AND row_idx > 7").count() == 0
    assert rows.where("sheet = 'good' AND (row_idx = 7 OR path = 'b.xlsx')").count() == 501


def test_shares_are_balanced():
    shares = balanced([Piece("x", None, s) for s in (5, 5, 20, 1, 9, 1)], 10)
    assert [[p.size for p in s.pieces] for s in shares] == [[5, 5], [20], [1, 9], [1]]
