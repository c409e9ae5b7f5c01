"""Readers for the project's tables, stored as one Parquet dataset per table in a folder.

Every job takes the folder as an argument; nothing here names a particular location.
Reads are lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS = "sheet_rows"
SERIES_SPECS = "series_specs"
WORKBOOK_FILES = "workbook_files"
PRIOR_MANIFEST = "prior_manifest"
EXPECTED_SHEETS = "expected_sheets"
OBSERVATIONS = "observations"
CSV_EXPORTS = "csv_exports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed tidy table: line_no, date, value, indicator, source, unit, frequency, loaded_at."""
    return read_table(spark, tables_dir, OBSERVATIONS)


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded workbook sheets: path, sheet, row_idx, cells."""
    return read_table(spark, tables_dir, SHEET_ROWS)


def series_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction presets, one row per series."""
    return read_table(spark, tables_dir, SERIES_SPECS)


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landing folder as a table: path, modified_at, length, content."""
    return read_table(spark, tables_dir, WORKBOOK_FILES)


def prior_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRIOR_MANIFEST)


def expected_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPECTED_SHEETS)


def csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy CSV files written by earlier runs: path, modified_at, body."""
    return read_table(spark, tables_dir, CSV_EXPORTS)
