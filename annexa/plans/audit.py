"""Audit jobs over the landed tidy table (``observations``): quality checks and duplicates.

Each job takes the session and the folder holding the tables.  Jobs whose output is a
file (the quality report text, the duplicate rows CSV) write it under a fresh folder of
the shared work area and return what they wrote, read back.  The ``*_SQL`` constants
state the same results in plain SQL over the tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annexa.operators import quality as Q
from annexa.operators.ranking import materialized
from annexa.operators.tidy import sort_rows
from annexa.plans.sql_common import NAN_SAFE_OBS, strip_sql
from annexa.session import job_folder
from annexa.sources import tables
from annexa.sources.csv_files import write_csv

QUALITY_REPORT_SQL = f"""
SELECT count(*) FILTER (WHERE date IS NULL) AS no_null_date,
       count(*) FILTER (WHERE value IS NULL) AS no_null_value,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, indicator FROM observations)) AS duplicate_date_indicator,
       count(DISTINCT indicator) AS n_indicators,
       min(date) AS min_date, max(date) AS max_date, count(*) AS rows
FROM {NAN_SAFE_OBS}
"""

QUALITY_BY_INDICATOR_SQL = f"""
SELECT indicator,
       count(*) FILTER (WHERE date IS NULL) AS no_null_date,
       count(*) FILTER (WHERE value IS NULL) AS no_null_value,
       count(*) - count(DISTINCT coalesce(CAST(date AS VARCHAR), '<null>')) AS duplicate_date_indicator,
       min(date) AS min_date, max(date) AS max_date, count(*) AS rows
FROM {NAN_SAFE_OBS}
GROUP BY indicator
"""

DUPLICATE_REPORT_SQL = f"""
SELECT o.* FROM {NAN_SAFE_OBS} o
JOIN (SELECT date, indicator FROM observations GROUP BY date, indicator HAVING count(*) > 1) k
  ON o.date IS NOT DISTINCT FROM k.date AND o.indicator = k.indicator
"""

DUPLICATES_BY_INDICATOR_SQL = """
SELECT indicator, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, indicator) AS INTEGER) AS rank
FROM (SELECT indicator, sum(n) AS n_rows
      FROM (SELECT indicator, date, count(*) AS n FROM observations GROUP BY indicator, date HAVING count(*) > 1)
      GROUP BY indicator)
"""

DUPLICATE_CONFLICTS_SQL = f"""
SELECT date, indicator, n_unique_values,
       CAST(row_number() OVER (ORDER BY date, indicator) AS INTEGER) AS rank
FROM (SELECT date, indicator, count(DISTINCT value) AS n_unique_values
      FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL
      GROUP BY date, indicator HAVING count(*) > 1 AND count(DISTINCT value) >= 2)
"""

NULL_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('line_no', (SELECT count(*) FILTER (WHERE line_no IS NULL) FROM observations)),
  ('date', (SELECT count(*) FILTER (WHERE date IS NULL) FROM observations)),
  ('value', (SELECT count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM observations)),
  ('indicator', (SELECT count(*) FILTER (WHERE indicator IS NULL) FROM observations)),
  ('source', (SELECT count(*) FILTER (WHERE source IS NULL) FROM observations)),
  ('unit', (SELECT count(*) FILTER (WHERE unit IS NULL) FROM observations)),
  ('frequency', (SELECT count(*) FILTER (WHERE frequency IS NULL) FROM observations)),
  ('loaded_at', (SELECT count(*) FILTER (WHERE loaded_at IS NULL) FROM observations))
) AS t("column", n_null)
"""

SURPLUS_DUPLICATES_SQL = f"""
SELECT 'date,indicator' AS key_set,
       (SELECT count(*) FROM observations)
       - (SELECT count(*) FROM (SELECT DISTINCT date, indicator FROM observations)) AS surplus
UNION ALL
SELECT 'date,value,indicator,source,unit,frequency',
       (SELECT count(*) FROM observations)
       - (SELECT count(*) FROM (SELECT DISTINCT date, value, indicator, source, unit, frequency FROM {NAN_SAFE_OBS}))
"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'line_no', 'bigint', (SELECT count(line_no) FROM observations)),
  (2, 'date', 'date', (SELECT count(date) FROM observations)),
  (3, 'value', 'double', (SELECT count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) FROM observations)),
  (4, 'indicator', 'string', (SELECT count(indicator) FROM observations)),
  (5, 'source', 'string', (SELECT count(source) FROM observations)),
  (6, 'unit', 'string', (SELECT count(unit) FROM observations)),
  (7, 'frequency', 'string', (SELECT count(frequency) FROM observations)),
  (8, 'loaded_at', 'timestamp', (SELECT count(loaded_at) FROM observations))
) AS t(position, "column", type, non_null), (SELECT count(*) AS rows FROM observations)
"""

INDICATOR_NAME_VARIANTS_SQL = f"""
SELECT name, raw, n_rows FROM (
  SELECT {strip_sql('indicator')} AS name, indicator AS raw, count(*) AS n_rows,
         count(*) OVER (PARTITION BY {strip_sql('indicator')}) AS n_raw
  FROM observations GROUP BY indicator) WHERE n_raw > 1
"""

INDICATOR_METADATA_VARIANTS_SQL = """
SELECT * FROM (
  SELECT indicator, source, unit, frequency, count(*) AS n_rows,
         count(*) OVER (PARTITION BY indicator) AS n_variants
  FROM observations GROUP BY indicator, source, unit, frequency) WHERE n_variants >= 2
"""

DATE_ANCHOR_CHECK_SQL = """
SELECT line_no, date, indicator, frequency FROM observations
WHERE date IS NOT NULL AND (
  (lower(frequency) = 'trimestral' AND NOT (month(date) % 3 = 0 AND date = last_day(date)))
  OR (lower(frequency) = 'mensual' AND day(date) <> 1))
"""

SERIES_GAPS_SQL = f"""
WITH present AS (
  SELECT DISTINCT indicator, lower(frequency) AS frequency, date FROM {NAN_SAFE_OBS}
  WHERE date IS NOT NULL AND value IS NOT NULL AND (
    (lower(frequency) = 'mensual' AND day(date) = 1)
    OR (lower(frequency) = 'trimestral' AND month(date) % 3 = 0 AND date = last_day(date)))),
spans AS (SELECT indicator, frequency, min(date) AS lo, max(date) AS hi FROM present GROUP BY 1, 2),
expected AS (
  SELECT indicator, frequency,
         CASE WHEN frequency = 'trimestral' THEN last_day(CAST(m AS DATE)) ELSE CAST(m AS DATE) END AS date
  FROM spans, LATERAL (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
        CASE WHEN frequency = 'mensual' THEN INTERVAL 1 MONTH ELSE INTERVAL 3 MONTH END)) AS m))
SELECT e.indicator, e.frequency, e.date FROM expected e
ANTI JOIN present p ON e.indicator = p.indicator AND e.frequency = p.frequency AND e.date = p.date
"""

REVISION_SUMMARY_SQL = f"""
WITH p AS (
  SELECT indicator, date, count(*) AS n,
         arg_min(value, (loaded_at, line_no)) AS first_value, arg_max(value, (loaded_at, line_no)) AS latest_value
  FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL GROUP BY indicator, date)
SELECT indicator, count(*) AS periods, count(*) FILTER (WHERE n > 1) AS periods_relanded,
       count(*) FILTER (WHERE abs(latest_value - first_value) > 0) AS periods_revised,
       avg(abs(latest_value - first_value)) FILTER (WHERE abs(latest_value - first_value) > 0) AS mean_abs_revision,
       max(abs(latest_value - first_value)) FILTER (WHERE abs(latest_value - first_value) > 0) AS max_abs_revision
FROM p GROUP BY indicator HAVING count(*) FILTER (WHERE n > 1) > 0
"""

SERIES_COVERAGE_SQL = f"""
WITH present AS (
  SELECT DISTINCT indicator, lower(frequency) AS frequency, date FROM {NAN_SAFE_OBS}
  WHERE date IS NOT NULL AND value IS NOT NULL AND (
    (lower(frequency) = 'mensual' AND day(date) = 1)
    OR (lower(frequency) = 'trimestral' AND month(date) % 3 = 0 AND date = last_day(date)))),
s AS (SELECT indicator, frequency, min(date) AS first_date, max(date) AS last_date, count(*) AS present
      FROM present GROUP BY 1, 2),
e AS (SELECT *, (year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date) AS m FROM s)
SELECT indicator, frequency, first_date, last_date,
       CASE WHEN frequency = 'mensual' THEN m + 1 ELSE m // 3 + 1 END AS expected, present,
       present / (CASE WHEN frequency = 'mensual' THEN m + 1 ELSE m // 3 + 1 END) AS coverage
FROM e
"""

LATE_LANDINGS_SQL = """
WITH f AS (SELECT date, indicator, min(loaded_at) AS first_loaded_at FROM observations
           WHERE date IS NOT NULL GROUP BY date, indicator)
SELECT o.line_no, o.date, o.indicator, f.first_loaded_at, o.loaded_at,
       (epoch(o.loaded_at) - epoch(f.first_loaded_at)) / 86400.0 AS delay_days
FROM observations o JOIN f ON o.date = f.date AND o.indicator = f.indicator
WHERE (epoch(o.loaded_at) - epoch(f.first_loaded_at)) / 86400.0 >= 30
"""


def quality_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The quality job: seven checks over the tidy table, also written as ``check: value`` lines."""
    return write_quality_report(tables.observations(spark, tables_dir), job_folder(spark, "quality_report", tables_dir, out))


def write_quality_report(tidy: DataFrame, out: str) -> DataFrame:
    """Compute the checks once, write them as text to ``out`` and return them."""
    report = materialized(Q.quality_report(tidy))
    Q.report_lines(report).coalesce(1).orderBy("line_no").select("line").write.mode("overwrite").text(out)
    return report


def quality_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality checks per indicator."""
    return Q.quality_by_indicator(tables.observations(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a repeated (date, indicator) key, NaN values shown as null."""
    return Q.duplicate_rows(Q.with_clean_values(tables.observations(spark, tables_dir)))


def duplicate_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The duplicates job: writes the member rows (sorted, with header), their count per
    indicator and the conflicting pairs, and returns the member rows."""
    obs = tables.observations(spark, tables_dir)
    return write_duplicate_report(Q.with_clean_values(obs), job_folder(spark, "duplicate_report", tables_dir, out))


def write_duplicate_report(tidy: DataFrame, out: str) -> DataFrame:
    """Write the duplicates job's three outputs under ``out`` and return the member rows, from which
    the other two follow."""
    spark = tidy.sparkSession
    members = Q.duplicate_rows(tidy)
    members.write.mode("overwrite").parquet(f"{out}/duplicates")
    members = spark.read.schema(members.schema).parquet(f"{out}/duplicates")
    write_csv(sort_rows(members, ["indicator", "date"]), f"{out}/duplicates_rows")
    Q.duplicates_by_indicator(members).write.mode("overwrite").parquet(f"{out}/duplicates_by_indicator")
    Q.duplicate_conflicts(members).write.mode("overwrite").parquet(f"{out}/duplicate_conflicts")
    return members


def duplicates_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicates_by_indicator(tables.observations(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_conflicts(tables.observations(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_counts(tables.observations(spark, tables_dir))


def surplus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.surplus_duplicates(tables.observations(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_profile(tables.observations(spark, tables_dir))


def indicator_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.indicator_name_variants(tables.observations(spark, tables_dir))


def indicator_metadata_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.indicator_metadata_variants(tables.observations(spark, tables_dir))


def date_anchor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.date_anchor_check(tables.observations(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.series_gaps(tables.observations(spark, tables_dir))


def revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator: periods relanded and revised, and the size of the revisions."""
    return Q.revision_summary(tables.observations(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: span, expected and present periods, share present."""
    return Q.series_coverage(tables.observations(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landing 30 days or more after the first landing of their period."""
    return Q.late_landings(tables.observations(spark, tables_dir))
