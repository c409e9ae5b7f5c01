"""Loading real folders, reading named sheets, and publishing.  All files are made up for the tests,
damaged ones included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from annexa.plans import files as P
from annexa.plans.sheets import build_tidy
from annexa.sources import folders, tables, versions
from annexa.sources import workbooks as WB
from annexa.sources.xlsx import decode_workbook
from tests.test_workbooks import STYLES, make_xlsx

CELL = '<row r="1"><c r="A1"><v>1</v></c></row>'


def test_folder_with_hidden_and_empty_files(spark, tmp_path):
    landed = {"a/x.xlsx": b"1", "a/b/_tmp.xlsx": b"22", ".cache/y.xlsx": b"3", "a/zero.xlsx": b"", "~$lock ñ; length=9.xls": b"4",
              "notes.csv": b"no", "_a=b.xlsx": b"55"}
    for name, content in landed.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert {f.path.partition("/in/")[2]: f.length for f in folders.list_files(spark, str(tmp_path / "in"))} == {
        k: len(v) for k, v in landed.items()}
    got = WB.scan_raw_files(spark, str(tmp_path / "in")).collect()
    assert {r["path"]: bytes(r["content"]) for r in got} == {k: v for k, v in landed.items() if ".xls" in k}
    assert len(got) == 6 and all(r["length"] == len(r["content"]) and r["modified_at"] for r in got)
    with pytest.raises(WB.NoInputFiles):
        WB.scan_raw_files(spark, str(tmp_path / "in"), "*.ods")


def test_load_logs_every_file_and_replaces_the_last_run(spark, data_root, tmp_path):
    stored = tables.workbook_files(spark, f"{data_root}/sf0.001")
    specs = tables.series_specs(spark, f"{data_root}/sf0.001")
    contents = {r["path"]: bytes(r["content"]) for r in stored.collect()}
    for name, content in contents.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    for _ in range(2):
        log = P.load_landing_folder(spark, str(tmp_path / "in"), specs, str(tmp_path / "out")).collect()
    assert {r["path"]: r["sha256"] for r in log} == {
        k: hashlib.sha256(v).hexdigest() for k, v in contents.items() if ".xls" in k.rpartition("/")[2]}
    decoded = WB.decode_workbooks(WB.matching_files(stored))
    rows = build_tidy(WB.sheet_rows_of(decoded), specs).groupBy("path").count().collect()
    sheets = {path: decode_workbook(content) for path, content in contents.items()}
    n_rows = {r["path"]: r["count"] for r in rows}
    for r in log:
        status, found = sheets[r["path"]]
        assert (r["n_sheets"], r["n_rows"]) == (len(found), n_rows.get(r["path"], 0))
        assert r["status"] == ("unreadable" if status != "ok" else "loaded" if r["n_rows"] else "no_rows")
    assert spark.read.parquet(str(tmp_path / "out/build/tidy_parquet")).count() == sum(n_rows.values()) > 0


def test_damaged_cells_do_not_stop_the_job(spark):
    good = make_xlsx({"Hoja": CELL}, [])
    late = make_xlsx({"Hoja": '<row r="1"><c r="A1" s="1"><v>2958465.999999</v></c><c r="B1"><v>5</v></c></row>'}, [], STYLES)
    deep = make_xlsx({"Hoja": '<row r="3000000"><c r="A3000000"><v>1</v></c></row>', "B": CELL}, [])
    wide = make_xlsx({"Hoja": '<row r="1"><c r="ZZZZ1"><v>1</v></c></row>'}, [])
    files = spark.createDataFrame([("good", good), ("late", late), ("deep", deep), ("wide", wide)], "path string, content binary")
    rows = WB.sheet_rows_of(WB.decode_workbooks(files)).collect()
    assert sorted((r["path"], r["sheet"], r["cells"]) for r in rows) == [
        ("deep", "B", ["1"]), ("good", "Hoja", ["1"]), ("late", "Hoja", [None, "5"])]


def test_only_named_sheets_are_read(spark, tmp_path):
    book = make_xlsx({"A ": CELL, "a": CELL, "broken": "<row", "C": CELL}, [])
    files = spark.createDataFrame([("x.xlsx", book), ("y.xlsx", book), ("cut.xlsx", book[:50])], "path string, content binary")
    wanted = spark.createDataFrame(
        [("x.xlsx", "A "), ("x.xlsx", "A "), ("x.xlsx", "c"), ("cut.xlsx", "C"), ("gone.xlsx", "C")], "path string, sheet string")
    found = P.named_sheets(files, wanted, str(tmp_path / "out"))
    assert [tuple(r) for r in found.rows.collect()] == [("x.xlsx", "A ", 0, ["1"])]
    assert sorted(map(tuple, found.missing.collect())) == [
        ("cut.xlsx", "C", "unreadable"), ("gone.xlsx", "C", "missing_file"), ("x.xlsx", "c", "missing_sheet")]


def test_named_sheets_are_those_of_the_whole_scan(spark, data_root):
    folder = f"{data_root}/sf0.01"
    every = P.scan_workbooks(spark, folder).join(tables.expected_sheets(spark, folder).distinct(), ["path", "sheet"], "left_semi")
    named = P.read_named_sheets(spark, folder).select(every.columns)
    assert named.exceptAll(every).isEmpty() and every.exceptAll(named).isEmpty() and not named.isEmpty()


def test_publish_keeps_the_newest_release_of_each_period(spark, data_root, tmp_path):
    folder, place = f"{data_root}/sf0.01", str(tmp_path / "published")
    files = WB.matching_files(tables.workbook_files(spark, folder))
    built = build_tidy(P.scan_workbooks(spark, folder), tables.series_specs(spark, folder)).collect()
    modified = {r["path"]: r["modified_at"] for r in files.select("path", "modified_at").collect()}
    best, paths = {}, {}
    for r in built:
        key = r["date"], r["indicator"]
        rank = (modified[r["path"]], r["path"], -r["spec_id"], -r["position"])
        best[key] = max(best.get(key, (rank, r)), (rank, r), key=lambda x: x[0])
        paths.setdefault(key, set()).add(r["path"])
    want = {k: (r["value"], r["source"], r["unit"], r["frequency"], k[0].year, r["path"], len(paths[k])) for k, (_, r) in best.items()}
    for _ in range(2):
        got = P.publish_indicators(spark, folder, place).collect()
        assert {(r["date"], r["indicator"]): (r["value"], *tuple(r)[3:]) for r in got} == want and len(got) == len(want)
    assert versions.committed_versions(spark, place) == [0, 1]
    assert spark.read.option("header", True).csv(f"{place}/v=1/csv").count() == len(want)


def test_a_publication_that_stops_midway_changes_nothing(spark, tmp_path):
    place = str(tmp_path / "p")
    versions.publish(spark.range(3), place)
    with pytest.raises(Exception):
        versions.publish(spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), place)
    assert versions.read_published(spark, place).count() == 3
    versions.publish(spark.range(5), place)
    assert versions.read_published(spark, place).count() == 5
