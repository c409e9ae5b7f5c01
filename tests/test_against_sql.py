"""Every query with a reference SQL statement returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from annexa.plans import audit, dashboard, files, sheets, sheets_sql, streams
from tests.conftest import assert_same_rows

CASES = [
    (audit.quality_report, audit.QUALITY_REPORT_SQL),
    (audit.quality_by_indicator, audit.QUALITY_BY_INDICATOR_SQL),
    (audit.duplicate_report, audit.DUPLICATE_REPORT_SQL),
    (audit.duplicates_by_indicator, audit.DUPLICATES_BY_INDICATOR_SQL),
    (audit.duplicate_conflicts, audit.DUPLICATE_CONFLICTS_SQL),
    (audit.null_counts, audit.NULL_COUNTS_SQL),
    (audit.surplus_duplicates, audit.SURPLUS_DUPLICATES_SQL),
    (audit.column_profile, audit.COLUMN_PROFILE_SQL),
    (audit.indicator_name_variants, audit.INDICATOR_NAME_VARIANTS_SQL),
    (audit.indicator_metadata_variants, audit.INDICATOR_METADATA_VARIANTS_SQL),
    (audit.series_gaps, audit.SERIES_GAPS_SQL),
    (audit.date_anchor_check, audit.DATE_ANCHOR_CHECK_SQL),
    (audit.revision_summary, audit.REVISION_SUMMARY_SQL),
    (audit.series_coverage, audit.SERIES_COVERAGE_SQL),
    (audit.late_landings, audit.LATE_LANDINGS_SQL),
    (dashboard.describe_values, dashboard.DESCRIBE_VALUES_SQL),
    (dashboard.indicator_catalog, dashboard.INDICATOR_CATALOG_SQL),
    (dashboard.yearly_mean, dashboard.YEARLY_MEAN_SQL),
    (dashboard.indicator_stats, dashboard.INDICATOR_STATS_SQL),
    (dashboard.distinct_indicators, dashboard.DISTINCT_INDICATORS_SQL),
    (dashboard.select_series, dashboard.SELECT_SERIES_SQL),
    (dashboard.head_rows, dashboard.HEAD_ROWS_SQL),
    (dashboard.dashboard_refresh, dashboard.YEARLY_MEAN_SQL),
    (dashboard.clean_observations, dashboard.CLEAN_OBSERVATIONS_SQL),
    (dashboard.dedupe_observations, dashboard.DEDUPE_OBSERVATIONS_SQL),
    (dashboard.export_tidy, dashboard.EXPORT_TIDY_SQL),
    (dashboard.upsert_observations, dashboard.UPSERT_OBSERVATIONS_SQL),
    (sheets.header_rows, sheets_sql.HEADER_ROWS_SQL),
    (sheets.sheet_header_candidates, sheets_sql.SHEET_HEADER_CANDIDATES_SQL),
    (sheets.row_density, sheets_sql.ROW_DENSITY_SQL),
    (sheets.sheet_preview, sheets_sql.SHEET_PREVIEW_SQL),
    (sheets.sheet_shape_profile, sheets_sql.SHEET_SHAPE_PROFILE_SQL),
    (sheets.repeated_sheet_rows, sheets_sql.REPEATED_SHEET_ROWS_SQL),
    (sheets.cell_text_vocabulary, sheets_sql.CELL_TEXT_VOCABULARY_SQL),
    (sheets.layout_check, sheets_sql.LAYOUT_CHECK_SQL),
    (sheets.series_row_matches, sheets_sql.SERIES_ROW_MATCHES_SQL),
    (sheets.block_bounds, sheets_sql.BLOCK_BOUNDS_SQL),
    (sheets.period_columns, sheets_sql.PERIOD_COLUMNS_SQL),
    (sheets.year_label_anomalies, sheets_sql.YEAR_LABEL_ANOMALIES_SQL),
    (sheets.header_layout_drift, sheets_sql.HEADER_LAYOUT_DRIFT_SQL),
    (sheets.year_label_variants, sheets_sql.YEAR_LABEL_VARIANTS_SQL),
    (sheets.extract_quarterly_wide, sheets_sql.EXTRACT_QUARTERLY_WIDE_SQL),
    (sheets.extract_monthly_wide, sheets_sql.EXTRACT_MONTHLY_WIDE_SQL),
    (sheets.extract_quarterly_long, sheets_sql.EXTRACT_QUARTERLY_LONG_SQL),
    (sheets.extract_all_series, sheets_sql.EXTRACT_ALL_SERIES_SQL),
    (sheets.propose_specs, sheets_sql.PROPOSE_SPECS_SQL),
    (sheets.build_indicators, sheets_sql.BUILD_INDICATORS_SQL),
    (sheets.built_yearly_mean, sheets_sql.BUILT_YEARLY_MEAN_SQL),
    (sheets.release_conflicts, sheets_sql.RELEASE_CONFLICTS_SQL),
    (sheets.extraction_summary, sheets_sql.EXTRACTION_SUMMARY_SQL),
    (files.manifest_changes, files.MANIFEST_CHANGES_SQL),
    (files.duplicate_file_content, files.DUPLICATE_FILE_CONTENT_SQL),
    (streams.stream_upsert_observations, dashboard.UPSERT_OBSERVATIONS_SQL),
    (streams.stream_quality_report, audit.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)
