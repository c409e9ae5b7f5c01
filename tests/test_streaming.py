"""Streaming jobs: files landing in several rounds, with the query stopped and restarted
between rounds, end with the batch result, each row counted once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from annexa.operators import quality as Q
from annexa.operators import tidy as TD
from annexa.plans import streams
from annexa.sources import csv_files as C
from annexa.sources import tables
from annexa.streaming import jobs as J


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _land_in_rounds(df, folder, column, cuts):
    """Write ``df`` as Parquet files under ``folder``, one per range of ``column``, in rounds."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(column) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(column) < bounds[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing/round={i}")
        yield i


def test_upsert_and_quality_survive_restarts(spark, sf001, tmp_path):
    obs = tables.observations(spark, sf001)
    source = str(tmp_path / "src")
    upsert = J.StreamPaths(str(tmp_path / "upsert"), str(tmp_path / "upsert_ck"))
    quality = J.StreamPaths(str(tmp_path / "quality"), str(tmp_path / "quality_ck"))
    for landed in _land_in_rounds(obs, source, "loaded_at", ["2024-09-01", "2025-03-01"]):
        stream = J.stream_table(spark, f"{source}/landing", obs.schema, files_per_batch=1)
        J.run_upsert(stream, upsert)
        J.run_quality_report(J.stream_table(spark, f"{source}/landing", obs.schema), quality)
        if landed == 1:
            # Fold the first two rounds into a snapshot; the last round stays in the log.
            assert J.compact_upserted(spark, upsert.out) is not None
    # A restart with nothing new changes nothing.
    J.run_upsert(J.stream_table(spark, f"{source}/landing", obs.schema), upsert)
    assert _rows(J.read_upserted(spark, upsert.out)) == _rows(TD.merge_latest(None, obs))
    J.compact_upserted(spark, upsert.out)
    assert _rows(J.read_upserted(spark, upsert.out)) == _rows(TD.merge_latest(None, obs))
    assert _rows(J.read_latest_report(spark, quality.out)) == _rows(Q.quality_report(obs))


def test_csv_ingest_survives_restarts(spark, sf001, tmp_path):
    exports = tables.csv_exports(spark, sf001)
    paths = J.StreamPaths(str(tmp_path / "csv"), str(tmp_path / "csv_ck"))
    source = str(tmp_path / "src")
    for _ in _land_in_rounds(exports, source, "path", ["exports/b000/indicadores_tidy_00003.csv"]):
        J.run_read_tidy_csv(J.stream_table(spark, f"{source}/landing", exports.schema), paths)
    assert _rows(J.read_batches(spark, f"{paths.out}/rows")) == _rows(C.read_tidy_csv(exports))
    assert _rows(J.read_batches(spark, f"{paths.out}/quarantine")) == _rows(C.csv_export_rejects(exports))


def test_file_manifest_lists_each_file_once(spark, sf001, tmp_path):
    files = tables.workbook_files(spark, sf001)
    paths = J.StreamPaths(str(tmp_path / "manifest"), str(tmp_path / "manifest_ck"))
    source = str(tmp_path / "src")
    for _ in _land_in_rounds(files, source, "modified_at", ["2025-01-01"]):
        J.run_file_manifest(J.stream_table(spark, f"{source}/landing", files.schema), paths)
    J.run_file_manifest(J.stream_table(spark, f"{source}/landing", files.schema), paths)
    out = J.read_batches(spark, paths.out)
    listed = [r["path"] for r in out.collect()]
    matching = [r["path"] for r in files.where(F.col("path").contains(".xls")).select("path").collect()
                if ".xls" in r["path"].rsplit("/", 1)[-1]]
    assert sorted(listed) == sorted(matching)


def test_folder_streams(spark, sf001, tmp_path):
    """Raw workbook files and CSV exports landing in folders, in two rounds."""
    import os

    land, csv_dir = tmp_path / "land", tmp_path / "csv"
    land.mkdir()
    csv_dir.mkdir()
    raw = tables.workbook_files(spark, sf001).select("path", "content").collect()
    bodies = tables.csv_exports(spark, sf001).select("path", "body").collect()
    manifest = J.StreamPaths(str(tmp_path / "m"), str(tmp_path / "m_ck"))
    ingest = J.StreamPaths(str(tmp_path / "c"), str(tmp_path / "c_ck"))
    for half in (0, 1):
        for i, r in enumerate(raw):
            if i % 2 == half:
                (land / os.path.basename(r["path"])).write_bytes(bytes(r["content"]))
        for i, r in enumerate(bodies):
            if i % 2 == half:
                (csv_dir / os.path.basename(r["path"])).write_text(r["body"], encoding="utf-8", newline="")
        J.run_file_manifest(J.stream_landing_folder(spark, str(land)), manifest)
        J.run_read_tidy_csv(J.stream_csv_folder(spark, str(csv_dir)), ingest)
    listed = sorted(os.path.basename(r["path"]) for r in J.read_batches(spark, manifest.out).collect())
    # Spark's file listing skips empty files and names starting with "_" or ".".
    expected = sorted(os.path.basename(r["path"]) for r in raw
                      if ".xls" in os.path.basename(r["path"]) and len(r["content"]) > 0
                      and not os.path.basename(r["path"]).startswith(("_", ".")))
    assert listed == expected
    got = J.read_batches(spark, f"{ingest.out}/rows").count()
    assert got == C.read_tidy_csv(tables.csv_exports(spark, sf001)).count()


def _observations(spark, rows):
    return spark.createDataFrame(rows, "line_no long, date date, value double, indicator string, source string, "
                                       "unit string, frequency string, loaded_at timestamp")


def _landing(line_no, date, value, indicator):
    day = dt.date.fromisoformat(date) if date else None
    return line_no, day, value, indicator, "s", None, "Mensual", dt.datetime(2025, 1, 1)


def test_quality_report_counts_each_batch_once(spark, tmp_path):
    """A batch counts its own rows only, and the report is right after each of them."""
    rounds = [
        [_landing(1, "2024-01-01", 1.0, "a"), _landing(2, "2024-01-01", None, "a"), _landing(3, None, 2.0, "b")],
        [_landing(4, "2024-01-01", float("nan"), "a"), _landing(5, "1999-01-01", 3.0, "b")],
        [_landing(6, None, 2.0, "b"), _landing(7, None, 2.0, None), _landing(8, "2025-01-01", 2.0, None)],
    ]
    paths = J.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    so_far = []
    for i, rows in enumerate(rounds):
        so_far += rows
        landed = _observations(spark, rows)
        landed.coalesce(1).write.parquet(f"{tmp_path}/landing/round={i}")
        J.run_quality_report(J.stream_table(spark, f"{tmp_path}/landing", landed.schema), paths)
        assert _rows(J.read_latest_report(spark, paths.out)) == _rows(Q.quality_report(_observations(spark, so_far)))
        counted = spark.read.parquet(f"{paths.out}/counts/batch_id={i}").agg(F.sum("n")).first()[0]
        assert counted == len(rows)
    totals = J.latest_counts(spark.read.parquet(f"{paths.out}/counts"))
    assert _rows(totals) == _rows(Q.key_counts(_observations(spark, so_far)))


def test_small_files_share_a_batch(spark, tmp_path):
    rows = _observations(spark, [_landing(i, "2024-01-01", 1.0, f"i{i}") for i in range(6)])
    rows.repartition(3).write.parquet(f"{tmp_path}/tables/observations.parquet")
    report = streams.stream_quality_report(spark, f"{tmp_path}/tables", f"{tmp_path}/job")
    assert _rows(report) == _rows(Q.quality_report(rows))
    assert len(list((tmp_path / "job/out/report").glob("batch_id=*"))) == 1
