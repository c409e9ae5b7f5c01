"""Inputs that once gave wrong results: damaged files, tables of several files, odd fields."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from annexa.operators import quality as Q
from annexa.operators import tidy as TD
from annexa.operators.extract import spec_rows
from annexa.plans import streams
from annexa.sources import csv_files, tables, xlsx
from annexa.streaming import jobs as J


def test_streams_read_tables_of_several_files(spark, data_root, tmp_path):
    for name in (tables.OBSERVATIONS, tables.CSV_EXPORTS):
        df = tables.read_table(spark, f"{data_root}/sf0.001", name)
        df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = streams.stream_quality_report(spark, str(tmp_path)).first().asDict()
    assert got == Q.quality_report(tables.observations(spark, str(tmp_path))).first().asDict()
    rows = streams.stream_read_tidy_csv(spark, str(tmp_path))
    assert rows.count() == csv_files.read_tidy_csv(tables.csv_exports(spark, str(tmp_path))).count()


def test_compaction_leaves_unfinished_batches(spark, tmp_path):
    def landed(names):
        rows = [(dt.date(2020, 1, 1), n, 1.0, "s", "u", "Mensual", dt.datetime(2024, 1, 1), i) for i, n in enumerate(names)]
        types = "date date, indicator string, value double, source string, unit string, frequency string, loaded_at timestamp, line_no long"
        return spark.createDataFrame(rows, types).select(*TD.UPSERT_COLUMNS)

    batch = f"{tmp_path}/changes/batch_id=0"
    unfinished = landed("a").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(batch)
    assert J.compact_upserted(spark, str(tmp_path)) is None
    landed("abc").write.mode("overwrite").parquet(batch)
    assert J.compact_upserted(spark, str(tmp_path)) == 0
    assert J.read_upserted(spark, str(tmp_path)).count() == 3


def workbook(damaged: str | None = None) -> bytes:
    """A small workbook made up for the test; ``damaged`` names a part whose compressed bytes are spoilt."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="A" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{pkg}"><Relationship Id="r1" Type="{rel}/worksheet" '
                                      'Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>x</t></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
        starts = {i.filename: i.header_offset + 30 + len(i.filename) for i in zf.infolist()}
    data = bytearray(out.getvalue())
    if damaged:
        data[starts[damaged]:starts[damaged] + 8] = b"\xff" * 8
    return bytes(data)


@pytest.mark.parametrize("part", ["xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xl/sharedStrings.xml"])
def test_a_damaged_part_makes_a_file_unreadable(part):
    assert xlsx.decode_workbook(workbook())[0] == "ok"
    assert xlsx.decode_workbook(workbook(part)) == ("unreadable", [])
    assert xlsx.workbook_parts(workbook(part)) is None


def test_early_serial_dates():
    assert [xlsx.serial_date_text(x, False) for x in ("1", "59", "61")] == ["1900-01-01", "1900-02-28", "1900-03-01"]


def test_fields_ending_in_a_line_break_are_rejected(spark):
    body = 'date,value,indicator,source,unit,frequency\n2020-01-01,"1.5\n",a,s,u,Mensual\n2020-01-01,1.5,,s,u,Mensual\n'
    exports = spark.createDataFrame([("p", body)], "path string, body string")
    assert [r["reason"] for r in csv_files.csv_export_rejects(exports).collect()] == ["bad_value"]
    assert Q.quality_report(csv_files.read_tidy_csv(exports)).first()["n_indicators"] == 0


def test_metadata_texts_are_not_column_names(spark):
    raw = spark.createDataFrame([("2020-01-01", "1", "kg")], "d string, v string, unit string")
    row = TD.to_tidy(raw, "d", "v", "i", "s", "unit", "Mensual").first()
    assert row["unit"] == "unit"


def test_many_specs(spark):
    specs = spark.range(12_000).select(F.col("id").cast("string").alias("sheet"))
    rows = spark.createDataFrame([("p", "11999", 0, ["x"]), ("p", "other", 0, ["x"])],
                                 "path string, sheet string, row_idx int, cells array<string>")
    assert spec_rows(rows, specs).count() == 1
