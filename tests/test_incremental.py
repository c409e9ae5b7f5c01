"""The incremental refresh, stopped midway and run again."""

from __future__ import annotations

import pytest

from annexa.operators import extract as X
from annexa.operators import files as FO
from annexa.plans import incremental as INC
from annexa.plans.sheets import build_tidy
from annexa.sources import tables
from annexa.sources import workbooks as WB


def test_a_refresh_that_stops_before_its_commit_leaves_the_old_table(spark, data_root, tmp_path, monkeypatch):
    folder, root = f"{data_root}/sf0.01", str(tmp_path / "table")
    files = WB.matching_files(tables.workbook_files(spark, folder)).orderBy("path")
    specs = tables.series_specs(spark, folder)
    full = build_tidy(WB.sheet_rows_of(WB.write_decoded(files, str(tmp_path / "all"))), specs).select(*X.BUILD_COLUMNS)
    early = files.limit(files.count() // 2)
    manifest = FO.file_manifest(early, WB.WORKBOOK_GLOB, "2024-05-02T10:15:02")
    INC.write_version(full.join(early.select("path"), "path", "left_semi").select(*X.BUILD_COLUMNS), manifest, root, 0)
    before = INC.read_current(spark, root).count()

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(INC, "commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            INC.incremental_refresh(files, specs, root, str(tmp_path / "scratch"))
    assert INC.read_current(spark, root).count() == before < full.count()
    got = INC.incremental_refresh(files, specs, root, str(tmp_path / "scratch")).select(*X.BUILD_COLUMNS)
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()
