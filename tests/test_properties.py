"""Property tests: the CSV record splitter against an independent writer of the same
dialect, and the blocked fill against a brute-force scan.  Inputs are generated."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from annexa.operators.sheets import fill_down
from annexa.sources.csv_files import split_records

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\xa0é1.')), max_size=8)


def quote(field: str) -> str:
    if any(ch in field for ch in ',"\n\r') or field != field.strip():
        return '"' + field.replace('"', '""') + '"'
    return field


@settings(max_examples=200, deadline=None)
@given(records=st.lists(st.lists(FIELD, min_size=6, max_size=6), max_size=6), crlf=st.booleans(),
       bom=st.booleans())
def test_split_records_reads_back_written_records(records, crlf, bom):
    end = "\r\n" if crlf else "\n"
    lines = ["date,value,indicator,source,unit,frequency"] + [",".join(quote(f) for f in r) for r in records]
    body = ("\ufeff" if bom else "") + end.join(lines) + end
    got = list(split_records(body))
    # A record of six empty fields is written as five commas, so none is an empty line.
    assert [fields for _, _, fields, ok in got[1:]] == [[f.replace("\r\n", "\n") for f in r] for r in records]
    assert all(ok for _, _, _, ok in got)
    expected_line, starts = 2, []
    for r in records:
        starts.append(expected_line)
        expected_line += 1 + sum(f.count("\n") for f in r)
    assert [line_no for line_no, _, _, _ in got[1:]] == starts


@settings(max_examples=6, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(1990, 2030)), min_size=1, max_size=60),
       block=st.integers(1, 9))
def test_fill_down_matches_scan(spark, values, block):
    rows = [("p", "s" if i % 3 else "t", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "path string, sheet string, row_idx int, y int")
    got = {(r["sheet"], r["row_idx"]): r["year"]
           for r in fill_down(df, ["path", "sheet"], "row_idx", "y", "year", block=block).collect()}
    expected, last = {}, {}
    for _, sheet, i, v in rows:
        if v is not None:
            last[sheet] = v
        expected[(sheet, i)] = last.get(sheet)
    assert got == expected
