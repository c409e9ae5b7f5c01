"""Jobs over the raw landing folder (``workbook_files``): ingest manifest, change detection,
content duplicates, workbook inventory and decoding, and the whole refresh run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annexa.operators import files as FO
from annexa.operators import quality as Q
from annexa.operators.ranking import SMALL_TABLE, broadcast_if_small
from annexa.operators.sheets import RULES, LayoutRules
from annexa.plans.audit import write_duplicate_report
from annexa.plans.sheets import build_tidy, run_build
from annexa.session import job_folder, run_folder
from annexa.sources import tables
from annexa.sources import workbooks as WB
from annexa.sources.csv_files import read_csv, write_csv
from annexa.sources.versions import publish, read_published


MANIFEST_CHANGES_SQL = """
WITH cur AS (SELECT path, lower(sha256(content)) AS current_sha256, octet_length(content) AS current_size
             FROM workbook_files WHERE contains(regexp_replace(path, '^.*/', ''), '.xls')),
old AS (SELECT DISTINCT path, sha256 AS prior_sha256, size_bytes AS prior_size, ingested_at AS prior_ingested_at
        FROM prior_manifest)
SELECT coalesce(cur.path, old.path) AS path,
       CASE WHEN old.path IS NULL THEN 'new' WHEN cur.path IS NULL THEN 'removed'
            WHEN current_sha256 <> prior_sha256 THEN 'changed' ELSE 'unchanged' END AS status,
       current_sha256, current_size, prior_sha256, prior_size, prior_ingested_at
FROM cur FULL OUTER JOIN old ON cur.path = old.path
"""

DUPLICATE_FILE_CONTENT_SQL = """
WITH f AS (SELECT path, lower(sha256(content)) AS sha256, octet_length(content) AS size_bytes
           FROM workbook_files WHERE octet_length(content) > 0)
SELECT sha256, path, size_bytes, count(*) OVER (PARTITION BY sha256) AS n_copies FROM f
QUALIFY count(*) OVER (PARTITION BY sha256) >= 2
"""


def raw_file_manifest(spark: SparkSession, tables_dir: str, ingested_at: str | None = None,
                      out: str | None = None) -> DataFrame:
    """The ingest job: one audit row per raw workbook file, written as CSV with header.  The next run
    replaces the file.

    Fails when no file matches the workbook glob.
    """
    files = tables.workbook_files(spark, tables_dir)
    return write_manifest(files, job_folder(spark, "manifest", tables_dir, out), ingested_at)


def write_manifest(files: DataFrame, out: str, ingested_at: str | None = None,
                   glob: str = WB.WORKBOOK_GLOB) -> DataFrame:
    spark = files.sparkSession
    manifest = FO.file_manifest(files, glob, ingested_at or FO.run_time_text())
    if manifest.isEmpty():
        raise WB.NoInputFiles(f"no raw file matches {glob!r}")
    write_csv(manifest, out)
    return read_csv(spark, out, manifest.schema)


def manifest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = WB.matching_files(tables.workbook_files(spark, tables_dir))
    return FO.manifest_changes(FO.fingerprints(files), tables.prior_manifest(spark, tables_dir))


def duplicate_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FO.duplicate_contents(tables.workbook_files(spark, tables_dir))


def workbook_sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WB.sheet_inventory(WB.matching_files(tables.workbook_files(spark, tables_dir)))


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every matching raw workbook into sheet rows (statuses are kept beside them)."""
    files = WB.matching_files(tables.workbook_files(spark, tables_dir))
    decoded = WB.write_decoded(files, run_folder(spark, "decoded"))
    return WB.sheet_rows_of(decoded)


def expected_sheet_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    expected = tables.expected_sheets(spark, tables_dir)
    files = tables.workbook_files(spark, tables_dir)
    wanted = files.join(broadcast_if_small(expected.select("path").distinct(), SMALL_TABLE), "path", "left_semi")
    return FO.expected_sheet_audit(expected, files, WB.sheet_inventory(wanted))


def refresh(files: DataFrame, specs: DataFrame, out: str, strict: bool = False,
            ingested_at: str | None = None, rules: LayoutRules = RULES) -> DataFrame:
    """The whole run over a landing folder, each stage reading what the previous one wrote:
    manifest (CSV), decoded workbooks (Parquet), tidy build (Parquet and CSV), duplicate
    report (CSV) and quality report (text).  Returns the quality checks of the tidy table."""
    spark = files.sparkSession
    write_manifest(files, f"{out}/manifest", ingested_at)
    # The manifest lists the files whose names match; the same filter keeps their contents out of a join.
    decoded = WB.write_decoded(WB.matching_files(files), f"{out}/decoded")
    built = run_build(WB.sheet_rows_of(decoded), specs, f"{out}/build", strict, rules)
    write_duplicate_report(built.tidy, f"{out}/duplicates")
    report = Q.quality_report(built.tidy)
    report.write.mode("overwrite").parquet(f"{out}/quality")
    quality = spark.read.parquet(f"{out}/quality")
    Q.report_lines(quality).coalesce(1).orderBy("line_no").select("line").write.mode("overwrite").text(
        f"{out}/quality_report"
    )
    return quality


def end_to_end_refresh(spark: SparkSession, tables_dir: str, out: str | None = None, strict: bool = False,
                       rules: LayoutRules = RULES) -> DataFrame:
    """The whole run over the stored raw files, into ``out`` or a folder of its own (see :func:`refresh`)."""
    return refresh(tables.workbook_files(spark, tables_dir), tables.series_specs(spark, tables_dir),
                   out or run_folder(spark, "refresh"), strict, rules=rules)


def load_landing_folder(spark: SparkSession, folder: str, specs: DataFrame, out: str, strict: bool = False,
                        rules: LayoutRules = RULES) -> DataFrame:
    """The tidy build straight from a folder of raw files, with a log of what each file gave.

    Reads every file below ``folder`` whose name matches the workbook glob and fails when there is
    none.  The tidy table and the log stand under ``out`` and replace those of the run before.
    The log has one row for each file: path (below the folder), sha256, status (``loaded``,
    ``no_rows`` or ``unreadable``), n_sheets and n_rows.  A damaged file only shows in the log."""
    decoded = WB.write_decoded(WB.scan_raw_files(spark, folder), f"{out}/decoded")
    tidy = run_build(WB.sheet_rows_of(decoded), specs, f"{out}/build", strict, rules).tidy
    files = decoded.where(F.col("kind") != "row").groupBy("path").agg(
        F.max("sha256").alias("sha256"), F.max(F.when(F.col("kind") == "file", F.col("status"))).alias("read"),
        F.count_if(F.col("kind") == "sheet").alias("n_sheets"))
    rows = tidy.groupBy("path").agg(F.count("*").alias("n_rows"))
    status = F.when(F.col("read") != "ok", F.col("read")).when(F.col("n_rows") == 0, F.lit("no_rows")).otherwise(F.lit("loaded"))
    log = files.join(rows, "path", "left").fillna(0, ["n_rows"]).select("path", "sha256", status.alias("status"), "n_sheets", "n_rows")
    log.write.mode("overwrite").parquet(f"{out}/load_log")
    return spark.read.parquet(f"{out}/load_log")


def newest_release(built: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (date, indicator) of a build: that of the file modified last.

    Ties go to the largest path, then the smallest spec_id and position.  ``year`` is the date's
    year, ``n_files`` how many files hold the period.  Rows are first reduced within each file, so
    a period that very many files repeat is never gathered whole."""
    key = ["date", "indicator"]
    row = F.struct("value", "source", "unit", "frequency")
    per_file = built.groupBy(*key, "path").agg(F.min_by(row, F.struct("spec_id", "position")).alias("row"))
    newest = (per_file.join(files.select("path", "modified_at"), "path").groupBy(*key)
              .agg(F.max_by(F.struct("row", "path"), F.struct("modified_at", "path")).alias("best"), F.count("*").alias("n_files")))
    return newest.select("date", "best.row.value", "indicator", "best.row.source", "best.row.unit", "best.row.frequency",
                         F.year("date").alias("year"), "best.path", "n_files")


def publish_indicators(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The indicator table of all raw workbooks, one row per (date, indicator), published at ``out``."""
    files = WB.matching_files(tables.workbook_files(spark, tables_dir))
    work = run_folder(spark, "publish")
    decoded = WB.write_decoded(files, f"{work}/decoded")
    built = build_tidy(WB.sheet_rows_of(decoded), tables.series_specs(spark, tables_dir))
    place = job_folder(spark, "indicators", tables_dir, out)
    publish(newest_release(built, files), place)
    return read_published(spark, place)


@dataclass
class NamedSheets:
    """Rows of the sheets asked for, and the (path, sheet, status) of those that can't be read."""

    rows: DataFrame
    missing: DataFrame


def named_sheets(files: DataFrame, wanted: DataFrame, out: str) -> NamedSheets:
    """Decode only the sheets that ``wanted`` (path, sheet) names, exactly, and write them to ``out``.

    Other sheets stay undecoded, so damage in them doesn't matter."""
    spark = files.sparkSession
    names = wanted.groupBy("path").agg(F.collect_set("sheet").alias("names"))
    # Where the list of files is short it goes to the contents, not the contents to it.
    asked = WB.matching_files(files).join(broadcast_if_small(names, SMALL_TABLE), "path")
    decoded = WB.write_decoded(asked, f"{out}/decoded", "names")
    sheets = decoded.where((F.col("kind") == "sheet") | (F.col("kind") == "file") & (F.col("status") != "ok"))
    listed = sheets.select("path", F.when(F.col("kind") == "sheet", F.lit("ok")).otherwise(F.col("status")).alias("status"), "sheet_pos", "sheet")
    audit = FO.expected_sheet_audit(wanted, files.select("path"), listed).where(F.col("status") != "ok")
    audit.write.mode("overwrite").parquet(f"{out}/missing")
    return NamedSheets(WB.sheet_rows_of(decoded), spark.read.parquet(f"{out}/missing"))


def read_named_sheets(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rows of the sheets that ``expected_sheets`` names."""
    return named_sheets(tables.workbook_files(spark, tables_dir), tables.expected_sheets(spark, tables_dir),
                        out or run_folder(spark, "named-sheets")).rows
