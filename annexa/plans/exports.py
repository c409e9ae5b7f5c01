"""Jobs over tidy CSV files written by earlier runs (``csv_exports``: path, body).

The project's audit jobs historically re-read the tidy table from its CSV export; these
jobs do the same over any number of export files, setting malformed lines aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annexa.operators.ranking import materialized
from annexa.plans.audit import write_duplicate_report, write_quality_report
from annexa.session import job_folder
from annexa.sources import csv_files as C
from annexa.sources import tables


def read_tidy_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of every export file in the tidy schema, with path and line number."""
    return C.read_tidy_csv(tables.csv_exports(spark, tables_dir))


def csv_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that cannot be read, with the first failing check."""
    return C.csv_export_rejects(tables.csv_exports(spark, tables_dir))


def csv_quality_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The quality job over the tidy rows read back from the export files; also written as text."""
    return write_quality_report(read_tidy_csv(spark, tables_dir), job_folder(spark, "csv_quality_report", tables_dir, out))


def csv_duplicate_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The duplicates job over the tidy rows read back from the export files, each parsed once."""
    rows = materialized(read_tidy_csv(spark, tables_dir))
    return write_duplicate_report(rows, job_folder(spark, "csv_duplicate_report", tables_dir, out))
