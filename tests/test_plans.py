"""Physical-plan checks: built-in expressions only (Python runs only in the Arrow-batched
workbook decoder and CSV tokenizer), filters and column pruning reach the Parquet scans, and no
window without partitioning runs over data rows."""

from __future__ import annotations

import re

import pytest

from annexa.operators import extract as X
from annexa.operators import quality as Q
from annexa.operators import summaries as S
from annexa.plans import audit, dashboard, exports, files, sheets
from annexa.sources import tables

PLAIN_JOBS = [
    audit.quality_by_indicator, audit.duplicates_by_indicator, audit.duplicate_conflicts, audit.null_counts,
    audit.surplus_duplicates, audit.series_gaps, audit.indicator_name_variants, dashboard.indicator_catalog,
    dashboard.indicator_stats, dashboard.distinct_indicators, dashboard.select_series, dashboard.dedupe_observations,
    dashboard.upsert_observations, sheets.header_rows, sheets.sheet_preview, sheets.cell_text_vocabulary,
    sheets.layout_check, sheets.period_columns, sheets.extraction_summary, sheets.release_conflicts,
    files.manifest_changes, files.duplicate_file_content,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_no_python_and_no_global_window(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInArrow" not in plan and "MapInPandas" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            # A window without partition keys may only number the per-partition offset rows.
            assert not re.match(r"[^,]+ (ASC|DESC)", spec) or "__part" in spec


def test_python_only_in_arrow_callbacks(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (exports.read_tidy_csv(spark, d), files.workbook_sheet_inventory(spark, d)):
        plan = plan_of(df)
        assert "MapInArrow" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInArrow" not in plan_of(dashboard.describe_values(spark, d))


def test_spec_sheets_are_chosen_before_any_shuffle(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = plan_of(X.spec_rows(tables.sheet_rows(spark, d), tables.series_specs(spark, d)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_audits_read_only_needed_columns(spark, data_root):
    obs = tables.observations(spark, f"{data_root}/sf0.001")
    plan = plan_of(Q.quality_report(obs))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("line_no" not in s and "loaded_at" not in s and "source" not in s for s in schemas)
    assert "Expand" not in plan
    plan = plan_of(S.yearly_mean(obs))
    assert "IsNotNull(date)" in plan


def test_each_extraction_step_scans_the_sheets_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    s = sheets.load_spec_sheets(spark, d)

    def scans(df) -> int:
        return len(re.findall(r"FileScan parquet [^\n]*sheet_rows", plan_of(df)))

    assert scans(X.sheet_targets(s.rows, s.specs)) == 1
    assert scans(X.locate_wide(s.rows, s.targets)) == 1
    assert scans(X.extract_quarterly_long(s.rows, s.targets)) <= 2
    for job in (sheets.extract_quarterly_wide, sheets.extract_monthly_wide, sheets.layout_check, sheets.period_columns,
                sheets.series_row_matches, sheets.header_layout_drift, sheets.year_label_variants):
        assert scans(job(spark, d)) == 0  # all it needs was written by the two passes


def test_duplicate_csv_is_sorted_and_keeps_its_header_when_empty(spark, tmp_path):
    tidy = spark.createDataFrame([("2020-03-31", "b"), ("2020-03-31", "a"), ("2020-03-31", "b"), ("2019-03-31", "a"), ("2020-03-31", "a")],
                                 "date string, indicator string").selectExpr("cast(date AS date) AS date", "indicator", "1.5D AS value")
    for name, rows, lines in (("some", tidy, 4), ("none", tidy.limit(0), 0)):
        audit.write_duplicate_report(rows, f"{tmp_path}/{name}")
        parts = sorted((tmp_path / name / "duplicates_rows").glob("*.csv"))
        text = [line for part in parts for line in part.read_text().splitlines()]
        data = [line for line in text if line != "date,indicator,value"]
        assert text[0] == "date,indicator,value" and data == sorted(data, key=lambda x: x.split(",")[1]) and len(data) == lines
