"""The command-line entry runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from annexa.__main__ import find_job, job_names, main


def test_lists_and_runs_jobs(spark, sf001, tmp_path):
    names = job_names()
    assert {"quality_report", "build_indicators", "stream_quality_report", "scan_workbooks"} <= set(names)
    assert find_job("no_such_job") is None and find_job("build_tidy") is None
    out = str(tmp_path / "out")
    assert main(["yearly_mean", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_build_options(spark, sf001, tmp_path):
    work, out = str(tmp_path / "work"), str(tmp_path / "out")
    for _ in range(2):  # the second run replaces the first one's tables
        assert main(["build_indicators", sf001, out, "--work-dir", work, "--year-labels", "leading_digits"]) == 0
    assert spark.read.parquet(f"{work}/tidy_parquet").count() == spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["yearly_mean", sf001, out, "--strict"])


def test_refresh_writes_every_table(spark, sf001, tmp_path):
    work, out = str(tmp_path / "work"), str(tmp_path / "out")
    assert main(["end_to_end_refresh", sf001, out, "--work-dir", work]) == 0
    checks = spark.read.parquet(out)
    assert checks.count() == spark.read.parquet(f"{work}/quality").count() > 0
    tidy = spark.read.parquet(f"{work}/build/tidy_parquet").count()
    assert spark.read.option("header", True).csv(f"{work}/build/tidy_csv").count() == tidy > 0
    assert spark.read.option("header", True).csv(f"{work}/manifest").count() > 0
    assert spark.read.text(f"{work}/quality_report").count() > 0


def test_refresh_without_workbooks_fails(spark, tmp_path):
    from annexa.plans.files import write_manifest
    from annexa.sources.workbooks import NoInputFiles

    files = spark.createDataFrame([("/raw/notes.txt", None, 2, b"hi")],
                                  "path string, modified_at timestamp, length long, content binary")
    with pytest.raises(NoInputFiles):
        write_manifest(files, str(tmp_path / "manifest"))
