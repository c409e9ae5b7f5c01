"""Jobs over the decoded sheet rows (``sheet_rows``) and the series specs (``series_specs``):
layout inspection, extraction and the tidy build.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.operators import all_series as A
from annexa.operators import extract as X
from annexa.operators import quality as Q
from annexa.operators import releases as R
from annexa.operators import sheets as SH
from annexa.operators import summaries as S
from annexa.operators.ranking import materialized
from annexa.session import job_folder, run_folder
from annexa.sources import tables
from annexa.sources.csv_files import write_tidy_csv


class LayoutError(RuntimeError):
    """Raised in strict mode when a spec'd sheet fails its layout check."""


class SpecSheets:
    """The spec'd part of the sheet-row table and what the layout operators derive from it, each
    written once when first asked for."""

    def __init__(self, rows: DataFrame, specs: DataFrame, rules: SH.LayoutRules = SH.RULES):
        self.specs, self.rules = specs, rules
        self.rows = X.spec_rows(rows, specs)

    @cached_property
    def targets(self) -> DataFrame:
        return materialized(X.sheet_targets(self.rows, self.specs, self.rules))

    @cached_property
    def located(self) -> DataFrame:
        return materialized(X.locate_wide(self.rows, self.targets, self.rules))


def spec_sheets(rows: DataFrame, specs: DataFrame, rules: SH.LayoutRules = SH.RULES) -> SpecSheets:
    return SpecSheets(rows, specs, rules)


def load_spec_sheets(spark: SparkSession, tables_dir: str) -> SpecSheets:
    return spec_sheets(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir))


def header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.header_rows(tables.sheet_rows(spark, tables_dir))


def sheet_header_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header candidate of every sheet and layout, with the block it opens."""
    return SH.header_candidates(tables.sheet_rows(spark, tables_dir))


def row_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.row_density(tables.sheet_rows(spark, tables_dir))


def sheet_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.sheet_preview(tables.sheet_rows(spark, tables_dir))


def sheet_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.sheet_shape_profile(tables.sheet_rows(spark, tables_dir))


def repeated_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.repeated_sheet_rows(tables.sheet_rows(spark, tables_dir))


def cell_text_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SH.cell_text_vocabulary(tables.sheet_rows(spark, tables_dir))


def block_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_spec_sheets(spark, tables_dir)
    return X.block_bounds(s.rows, s.located)


def series_row_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.series_row_matches(load_spec_sheets(spark, tables_dir).located)


def layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_spec_sheets(spark, tables_dir)
    return X.layout_check(s.targets, s.located)


def period_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.period_columns(load_spec_sheets(spark, tables_dir).located)


def year_label_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.year_label_anomalies(load_spec_sheets(spark, tables_dir).located)


def year_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose period date differs between strict and leading-digit year readings."""
    return X.year_label_variants(load_spec_sheets(spark, tables_dir).located)


def header_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.header_layout_drift(load_spec_sheets(spark, tables_dir).targets)


def extract_quarterly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_quarterly_wide(load_spec_sheets(spark, tables_dir).located)


def extract_monthly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_monthly_wide(load_spec_sheets(spark, tables_dir).located)


def extract_quarterly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_spec_sheets(spark, tables_dir)
    return X.extract_quarterly_long(s.rows, s.targets)


def extract_all_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of every sheet as tidy rows, whether or not a spec names the series."""
    return A.extract_all_series(tables.sheet_rows(spark, tables_dir))


def build_tidy(rows: DataFrame, specs: DataFrame, rules: SH.LayoutRules = SH.RULES) -> DataFrame:
    """The tidy table built from sheet rows and specs (not written)."""
    return X.build_indicators(X.spec_rows(rows, specs), specs, rules)


@dataclass
class BuildResult:
    tidy: DataFrame
    failures: DataFrame
    summary: DataFrame


def run_build(rows: DataFrame, specs: DataFrame, out: str, strict: bool = False,
              rules: SH.LayoutRules = SH.RULES, more: Sequence[str] = ()) -> BuildResult:
    """The build job: check layouts, build, write Parquet and CSV under ``out``, summarise.

    Every spec'd sheet failing its layout check is written to ``out``/layout_failures.  In
    strict mode a failure raises before any table is written; otherwise failing sheets
    just contribute nothing.  ``rules`` say how headers and year labels are read.  Returns the tidy table read back from its Parquet copy.
    """
    spark = rows.sparkSession
    s = spec_sheets(rows, specs, rules)
    if strict:
        bad = X.layout_check(s.targets, s.located, rules).where(F.col("status") != "ok").limit(20).collect()
        if bad:
            listed = ", ".join(f"{r.path}!{r.sheet} (spec {r.spec_id}: {r.status})" for r in bad)
            raise LayoutError(f"spec'd sheets failing the layout check: {listed}")
    failures = X.layout_check(s.targets, s.located, rules).where(F.col("status") != "ok")
    failures.write.mode("overwrite").parquet(f"{out}/layout_failures")
    built = X.build_from(s.rows, s.targets, s.located, rules, more)
    built.write.mode("overwrite").parquet(f"{out}/tidy_parquet")
    tidy = spark.read.parquet(f"{out}/tidy_parquet")
    write_tidy_csv(tidy, f"{out}/tidy_csv")
    summary = Q.dataset_summary(tidy)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return BuildResult(tidy, spark.read.parquet(f"{out}/layout_failures"), spark.read.parquet(f"{out}/summary"))


def build_indicators(spark: SparkSession, tables_dir: str, out: str | None = None, strict: bool = False,
                     rules: SH.LayoutRules = SH.RULES) -> DataFrame:
    """Build the tidy indicator table from all spec'd sheets and write it.

    ``out`` is the folder that the next run overwrites; without it each run has its own.  A
    failing layout check is reported, or stops the job before it writes if ``strict``."""
    result = run_build(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir),
                       out or run_folder(spark, "build"), strict, rules)
    return result.tidy


def build_provisional_years(spark: SparkSession, tables_dir: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """The tidy build with provisional years read as they are written: 2024p is 2024, and year_mark
    says what the label adds (``p``), null for a final figure."""
    return run_build(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir),
                     job_folder(spark, "build-provisional", tables_dir, out), strict, SH.LayoutRules(year_labels="leading_digits"),
                     [X.MARK]).tidy


def layout_repair_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every sheet failing its layout check, the row closest to the header or label sought."""
    s = load_spec_sheets(spark, tables_dir)
    return X.layout_repair_hints(s.rows, s.targets, s.located)


def propose_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presets for all series that the sheets hold and no spec reads yet."""
    rows = tables.sheet_rows(spark, tables_dir)
    return A.propose_specs(A.extract_all_series(rows, only=SH.header_rows(rows)), tables.series_specs(spark, tables_dir))


def built_yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean of every indicator extracted from the sheets (build, then the yearly trend)."""
    built = build_tidy(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir))
    return S.yearly_mean(built)


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = load_spec_sheets(spark, tables_dir)
    checks = X.layout_check(s.targets, s.located)
    built = X.build_from(s.rows, s.targets, s.located)
    return X.extraction_summary(s.specs, s.targets, checks, built)


def release_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    built = build_tidy(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir))
    return X.release_conflicts(built)


def splice_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All releases of each indicator joined into long series without level breaks."""
    built = build_tidy(tables.sheet_rows(spark, tables_dir), tables.series_specs(spark, tables_dir))
    return R.splice_releases(built, run_folder(spark, "splice"))
