"""Tidy CSV reading: tokenizer cases, validation reasons and an export round trip.

The CSV bodies below are made up for the tests, including the deliberately broken lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from annexa.sources import csv_files as C

HEADER = "date,value,indicator,source,unit,frequency"


def bodies(spark, *texts):
    return spark.createDataFrame([(f"f{i}.csv", t) for i, t in enumerate(texts)], "path string, body string")


def test_split_records_quotes_and_line_numbers():
    text = "\ufeff" + HEADER + "\r\n" + '2020-03-31,1.5,"a, ""b""\nc",s,u,f\r\n\r\n2020-06-30,,x,s,u,f\n"open,1'
    recs = list(C.split_records(text))
    assert [r[0] for r in recs] == [1, 2, 5, 6]
    assert recs[1][2] == ["2020-03-31", "1.5", 'a, "b"\nc', "s", "u", "f"] and recs[1][3]
    assert recs[2][2][1] == "" and recs[2][3]
    assert not recs[3][3]


def test_reasons_and_typed_rows(spark):
    body = "\n".join([
        HEADER,
        "2020-03-31,1.0E7, Padded ,s,u,Trimestral",
        "2020-03-31 00:00:00,2,x,s,,Trimestral",
        "2021-02-30,1,x,s,u,f",
        "31/03/2021,1,x,s,u,f",
        "2020-03-31,n.d.,x,s,u,f",
        '2020-03-31,"1,5",x,s,u,f',
        "2020-03-31,1,x",
        ",,x,s,u,f",
        "2020-03-31,1,x,s,u,f,extra",
    ])
    exports = bodies(spark, body, HEADER + "\n")
    rows = {r["line_no"]: r for r in C.read_tidy_csv(exports).collect()}
    rejects = {r["line_no"]: r["reason"] for r in C.csv_export_rejects(exports).collect()}
    assert sorted(rows) == [2, 3, 9]
    assert rows[2]["value"] == 1.0e7 and rows[2]["indicator"] == " Padded "
    assert rows[3]["date"] == dt.date(2020, 3, 31) and rows[3]["unit"] is None
    assert rows[9]["date"] is None and rows[9]["value"] is None
    assert rejects == {4: "bad_date", 5: "bad_date", 6: "bad_value", 7: "bad_value", 8: "field_count",
                       10: "field_count"}


def test_export_reads_back(spark, tmp_path):
    rows = spark.createDataFrame(
        [(dt.date(2020, 3, 31), 1.25, 'with "quotes", commas', "s", " padded ", "Trimestral"),
         (dt.date(2020, 6, 30), None, "plain", "s", None, "Trimestral"),
         (dt.date(2020, 9, 30), 1.0e7, "line\nbreak", "s", "u", "Trimestral")],
        "date date, value double, indicator string, source string, unit string, frequency string",
    )
    out = str(tmp_path / "csv")
    C.write_tidy_csv(rows.repartition(3), out)
    back = C.read_tidy_csv(C.read_csv_folder_as_bodies(spark, out)).drop("path", "line_no")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert C.csv_export_rejects(C.read_csv_folder_as_bodies(spark, out)).count() == 0
    text = "\n".join(r[0] for r in spark.read.text(out).collect())
    assert '" padded "' in text and '"with ""quotes"", commas"' in text and ",1.0E7," in text
    empty = str(tmp_path / "empty")
    C.write_tidy_csv(rows.where(F.lit(False)), empty)
    assert [r[0] for r in spark.read.text(empty).collect()] == [HEADER]


def test_export_law_on_tables(spark, sf001, tmp_path):
    from annexa.operators import tidy as TD
    from annexa.operators.quality import with_clean_values
    from annexa.plans.dashboard import export_tidy_table
    from annexa.sources import tables

    tidy = with_clean_values(TD.clean_observations(tables.observations(spark, sf001)))
    written = export_tidy_table(tidy, str(tmp_path / "export"))
    back = C.read_tidy_csv(C.read_csv_folder_as_bodies(spark, str(tmp_path / "export" / "csv")))
    assert C.csv_export_rejects(C.read_csv_folder_as_bodies(spark, str(tmp_path / "export" / "csv"))).count() == 0
    assert back.drop("path", "line_no").exceptAll(written).count() == 0
    assert written.exceptAll(back.drop("path", "line_no")).count() == 0


def test_line_ends_inside_quotes_are_kept(spark, tmp_path):
    body = HEADER + '\r\n2020-03-31,1,"a\r\nb",s,u,"f\r"\r\n\r\n2020-06-30,2,,s,u,\r\n2020-06-30,2,"x"y\r\n'
    records = [(line, fields, ok) for line, _, fields, ok in C.split_records(body)]
    assert records[1:] == [(2, ["2020-03-31", "1", "a\r\nb", "s", "u", "f\r"], True), (5, ["2020-06-30", "2", "", "s", "u", ""], True),
                           (6, ["2020-06-30", "2", "x"], False)]
    assert [raw for _, raw, _, _ in C.split_records(body)][3] == '2020-06-30,2,"x"y'
    rows = C.read_tidy_csv(bodies(spark, body))
    C.write_tidy_csv(rows.select(*C.TIDY_HEADER), str(tmp_path / "out"))
    written = spark.read.text(str(tmp_path / "out"), wholetext=True).select(F.lit("f0.csv").alias("path"), F.col("value").alias("body"))
    assert sorted(map(str, C.read_tidy_csv(written).drop("line_no").collect())) == sorted(map(str, rows.drop("line_no").collect()))


def test_written_times_keep_microseconds(spark, tmp_path):
    df = spark.sql("SELECT timestamp'2024-01-02 03:04:05.123456' AS loaded_at")
    C.write_csv(df, str(tmp_path / "out"))
    assert C.read_csv(spark, str(tmp_path / "out"), df.schema).collect() == df.collect()
