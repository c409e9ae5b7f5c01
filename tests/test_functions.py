"""Column helpers and small tidy operators on hand-made rows (values invented for the tests)."""

from __future__ import annotations

import datetime as dt


from annexa.functions import files as FN
from annexa.functions import periods as PD
from annexa.functions import text as TX
from annexa.operators import quality as Q
from annexa.operators import tidy as TD
from annexa.operators.sheets import name_columns


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_strip_numeric_and_numbers(spark):
    texts = [" 12.5 ", " 12　", "1,5", "-", "n.d.", "NaN", "12.5 (p)", "1.0E7", ".5", "-3.", None, "", "1_000"]
    df = one_column(spark, texts)
    got = df.select(TX.strip("x"), TX.is_numeric("x"), TX.to_number("x"), TX.integer_part("x")).collect()
    assert [r[0] for r in got][:2] == ["12.5", "12"]
    assert [r[1] for r in got] == [True, True, False, False, False, False, False, True, True, True, False, False,
                                   False]
    assert [r[2] for r in got][:2] == [12.5, 12.0] and got[7][2] == 1.0e7 and got[9][2] == -3.0
    assert [r[3] for r in got][:2] == [12, 12] and got[9][3] == -3


def test_period_helpers(spark):
    df = spark.createDataFrame(
        [("I", "Ene", 2005, 1), (" IV ", "Dic", 2023, 4), ("iv", "feb", 2020, 2), ("Total", "Promedio", None, None)],
        "q string, m string, y int, n int",
    )
    got = df.select(
        PD.quarter_number("q"), PD.month_number("m"), PD.quarter_end("y", "n"), PD.month_start("y", "n"),
        PD.period_label("y", "n"),
    ).collect()
    assert [tuple(r)[:2] for r in got] == [(1, 1), (4, 12), (None, None), (None, None)]
    assert got[0][2] == dt.date(2005, 3, 31) and got[1][2] == dt.date(2023, 12, 31)
    assert got[2][3] == dt.date(2020, 2, 1) and got[3][2] is None
    assert got[0][4] == "2005Q1"


def test_coerce_date(spark):
    got = [r[0] for r in one_column(spark, ["2020-03-31", "2020-03-31 00:00:00", "31/03/2020", "x", None])
           .select(PD.coerce_date("x")).collect()]
    assert got == [dt.date(2020, 3, 31), dt.date(2020, 3, 31), None, None, None]


def test_to_tidy_drop_incomplete_and_sort(spark):
    raw = spark.createDataFrame(
        [("2020-03-31", "1.5"), ("bad", "2"), ("2020-06-30", "n.d."), (None, "3")], "d string, v string"
    )
    tidy = TD.to_tidy(raw, "d", "v", "Serie A", "Fuente", "Índice", "Trimestral")
    rows = sorted(map(tuple, tidy.collect()), key=str)
    assert rows == [(dt.date(2020, 3, 31), 1.5, "Serie A", "Fuente", "Índice", "Trimestral"),
                    (dt.date(2020, 6, 30), None, "Serie A", "Fuente", "Índice", "Trimestral")]
    assert TD.drop_incomplete(tidy, ["date", "value"]).count() == 1
    ordered = [r["value"] for r in TD.sort_rows(tidy, ["value"], ascending=False).collect()]
    assert ordered == [1.5, None]
    summary = Q.dataset_summary(tidy).collect()[0]
    assert (summary["rows"], summary["n_indicators"]) == (2, 1)


def test_name_columns_and_file_helpers(spark):
    rows = spark.createDataFrame([("p", "s", 0, ["a", None, "c"]), ("p", "s", 1, [])],
                                 "path string, sheet string, row_idx int, cells array<string>")
    named = {r["row_idx"]: (r["code"], r["third"]) for r in name_columns(rows, {"code": 0, "third": 2}).collect()}
    assert named == {0: ("a", "c"), 1: (None, None)}
    files = spark.createDataFrame(
        [("landing/x/a.xlsx",), ("landing/x/~$a.xlsx",), ("landing/x/a.xlsx.bak",), ("landing/x/b.csv",),
         ("landing/x/A.XLSX",)], "path string",
    )
    got = [r[0] for r in files.where(FN.name_matches("path", "*.xls*")).select(FN.base_name("path")).collect()]
    assert got == ["a.xlsx", "~$a.xlsx", "a.xlsx.bak"]
    stamp = spark.createDataFrame([(dt.datetime(2024, 5, 2, 10, 15, 2),)], "t timestamp")
    assert stamp.select(FN.iso_seconds("t")).collect()[0][0] == "2024-05-02T10:15:02"
    sha = spark.createDataFrame([(b"abc",)], "c binary").select(FN.content_sha256("c")).collect()[0][0]
    assert sha == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
