"""Queries without a SQL statement, checked against independent plain-Python computations
over the same tables."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import html
import io
import re
import zipfile

import duckdb
import pytest

from annexa.plans import dashboard, exports, files


def table(tables_dir: str, name: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')").fetchall()


def sheet_names(content: bytes):
    """Sheet names read with a regular expression, independent of the library's decoder."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            xml = z.read("xl/workbook.xml").decode("utf-8")
    except (zipfile.BadZipFile, KeyError, ValueError):
        return None
    return [html.unescape(m) for m in re.findall(r'<sheet\b[^>]*\bname="([^"]*)"', xml)]


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_raw_file_manifest(spark, tables_dir):
    got = {r["path"]: r for r in files.raw_file_manifest(spark, tables_dir, "2024-05-02T10:15:02").collect()}
    expected = {}
    for path, _, _, content in table(tables_dir, "workbook_files"):
        if ".xls" in path.rsplit("/", 1)[-1]:
            expected[path] = (path.rsplit("/", 1)[-1], hashlib.sha256(content).hexdigest(), len(content))
    assert {p: (r["file"], r["sha256"], r["size_bytes"]) for p, r in got.items()} == expected
    assert {r["ingested_at"] for r in got.values()} == {"2024-05-02T10:15:02"}


def test_workbook_sheet_inventory(spark, tables_dir):
    got = sorted((r["path"], r["status"], r["sheet_pos"], r["sheet"])
                 for r in files.workbook_sheet_inventory(spark, tables_dir).collect())
    expected = []
    for path, _, _, content in table(tables_dir, "workbook_files"):
        if ".xls" not in path.rsplit("/", 1)[-1]:
            continue
        names = sheet_names(content)
        if names is None:
            expected.append((path, "unreadable", None, None))
        else:
            expected += [(path, "ok", i + 1, n) for i, n in enumerate(names)]
    assert got == sorted(expected, key=lambda r: (r[0], r[1], r[2] or 0, r[3] or ""))


def test_expected_sheet_audit(spark, tables_dir):
    got = {(r["path"], r["sheet"]): r["status"] for r in files.expected_sheet_audit(spark, tables_dir).collect()}
    contents = {path: content for path, _, _, content in table(tables_dir, "workbook_files")}
    expected = {}
    for path, sheet in set(table(tables_dir, "expected_sheets")):
        if path not in contents:
            status = "missing_file"
        else:
            names = sheet_names(contents[path])
            status = "unreadable" if names is None else ("ok" if sheet in names else "missing_sheet")
        expected[(path, sheet)] = status
    assert got == expected


def test_scan_workbooks_covers_every_sheet(spark, tables_dir):
    rows = files.scan_workbooks(spark, tables_dir)
    got = {(r["path"], r["sheet"]): (r["n"], r["last"]) for r in
           rows.groupBy("path", "sheet").agg({"row_idx": "max", "*": "count"})
           .withColumnRenamed("max(row_idx)", "last").withColumnRenamed("count(1)", "n").collect()}
    for (path, sheet), (n, last) in got.items():
        assert n == last + 1
    readable = {(path, n) for path, _, _, content in table(tables_dir, "workbook_files")
                if ".xls" in path.rsplit("/", 1)[-1] for n in (sheet_names(content) or [])}
    assert set(got) <= readable


def _python_csv_rows(body: str):
    """Records of one export body with Python's csv module, with their starting line numbers."""
    if body.startswith("\ufeff"):
        body = body[1:]
    lines = body.replace("\r\n", "\n").split("\n")
    out, i = [], 0
    while i < len(lines):
        start = i
        text = lines[i]
        while text.count('"') % 2 == 1 and i + 1 < len(lines):
            i += 1
            text += "\n" + lines[i]
        i += 1
        if text == "":
            continue
        out.append((start + 1, next(csv.reader([text]))))
    return out[1:]


def test_read_tidy_csv_matches_python_csv(spark, tables_dir):
    got = {(r["path"], r["line_no"]) for r in exports.read_tidy_csv(spark, tables_dir).collect()}
    rejected = {(r["path"], r["line_no"]) for r in exports.csv_export_rejects(spark, tables_dir).collect()}
    date_re = re.compile(r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$")
    num_re = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    expected_ok, expected_bad = set(), set()
    for path, _, body in table(tables_dir, "csv_exports"):
        for line_no, fields in _python_csv_rows(body):
            ok = len(fields) == 6 and (fields[0] == "" or date_re.match(fields[0])) and (
                fields[1] == "" or num_re.match(fields[1]))
            if ok and fields[0]:
                try:
                    dt.date.fromisoformat(fields[0][:10])
                except ValueError:
                    ok = False
            (expected_ok if ok else expected_bad).add((path, line_no))
    assert got == expected_ok
    assert rejected == expected_bad


def test_approximate_quartiles_within_rank_bound(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    row = dashboard.describe_values_approx(spark, tables_dir).collect()[0]
    values = sorted(v for (v,) in duckdb.sql(
        f"SELECT value FROM read_parquet('{tables_dir}/observations.parquet') "
        "WHERE value IS NOT NULL AND NOT isnan(value)").fetchall())
    n = len(values)
    assert row["count"] == n
    assert row["min"] == values[0] and row["max"] == values[-1]
    for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks, "a quartile must be a value of the data"
        target = (n - 1) * p
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
