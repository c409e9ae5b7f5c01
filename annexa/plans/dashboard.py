"""Dashboard and tidy-table jobs over the landed tidy table (``observations``).

The dashboard reads the tidy table, derives the calendar year, and publishes three tables:
the yearly trend, the per-indicator comparison and the indicator list.  The tidy-table
jobs clean, deduplicate, merge and export it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annexa.operators import summaries as S
from annexa.operators import tidy as T
from annexa.operators.quality import with_clean_values
from annexa.plans.sql_common import NAN_SAFE_OBS, strip_sql
from annexa.session import job_folder
from annexa.sources import tables
from annexa.sources.csv_files import TIDY_HEADER, write_tidy_csv
from annexa.sources.versions import latest_version, publish, read_published

YEARLY_MEAN_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, indicator, avg(value) AS value
FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL GROUP BY 1, 2
"""

DESCRIBE_VALUES_SQL = f"""
SELECT count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM {NAN_SAFE_OBS}
"""

INDICATOR_CATALOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS idx, indicator, n_rows
FROM (SELECT indicator, min(line_no) AS first_line, count(*) AS n_rows FROM observations GROUP BY indicator)
"""

INDICATOR_STATS_SQL = f"""
SELECT indicator, mean, std, min, max, count,
       CAST(row_number() OVER (ORDER BY mean ASC NULLS LAST, indicator) AS INTEGER) AS rank
FROM (SELECT indicator,
             round_even(avg(value) * 100, 0) / 100 AS mean,
             round_even(stddev_samp(value) * 100, 0) / 100 AS std,
             round_even(min(value) * 100, 0) / 100 AS min,
             round_even(max(value) * 100, 0) / 100 AS max,
             count(value) AS count
      FROM {NAN_SAFE_OBS} GROUP BY indicator)
"""

DISTINCT_INDICATORS_SQL = """
SELECT indicator, CAST(row_number() OVER (ORDER BY indicator) AS INTEGER) AS rank
FROM (SELECT DISTINCT indicator FROM observations)
"""

SELECT_SERIES_SQL = f"""
WITH x AS (SELECT indicator FROM observations GROUP BY indicator ORDER BY count(*) DESC, indicator LIMIT 1)
SELECT CAST(year(date) AS INTEGER) AS year, avg(value) AS value,
       CAST(row_number() OVER (ORDER BY year(date)) AS INTEGER) AS seq
FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL AND indicator = (SELECT indicator FROM x)
GROUP BY year(date)
"""

HEAD_ROWS_SQL = "SELECT * FROM observations ORDER BY line_no LIMIT 10"

CLEAN_OBSERVATIONS_SQL = f"""
SELECT line_no, date, value, {strip_sql('indicator')} AS indicator, source, unit, frequency, loaded_at
FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL AND value IS NOT NULL
"""

EXPORT_TIDY_SQL = f"""
SELECT date, value, {strip_sql('indicator')} AS indicator, source, unit, frequency
FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL AND value IS NOT NULL
"""

DEDUPE_OBSERVATIONS_SQL = f"""
SELECT line_no, date, value, indicator, source, unit, frequency, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date, indicator ORDER BY line_no) AS rn FROM {NAN_SAFE_OBS})
WHERE rn = 1
"""

UPSERT_OBSERVATIONS_SQL = f"""
SELECT date, indicator, value, source, unit, frequency, loaded_at, line_no FROM (
  SELECT date, {strip_sql('indicator')} AS indicator, value, source, unit, frequency, loaded_at, line_no,
         row_number() OVER (PARTITION BY date, {strip_sql('indicator')} ORDER BY loaded_at DESC, line_no DESC) AS rn
  FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL)
WHERE rn = 1
"""


def yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.yearly_mean(tables.observations(spark, tables_dir))


def describe_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.describe_values(tables.observations(spark, tables_dir))


def describe_values_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.describe_values_approx(tables.observations(spark, tables_dir))


def indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.indicator_catalog(tables.observations(spark, tables_dir))


def indicator_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.indicator_stats(tables.observations(spark, tables_dir))


def distinct_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.distinct_indicators(tables.observations(spark, tables_dir))


def select_series(spark: SparkSession, tables_dir: str, indicator: str | None = None) -> DataFrame:
    """One indicator's yearly series; by default the indicator with the most rows."""
    obs = tables.observations(spark, tables_dir)
    chosen = indicator if indicator is not None else S.most_frequent_indicator(obs)
    return S.select_series(obs, chosen)


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.head_rows(tables.observations(spark, tables_dir))


def publish_dashboard(tidy: DataFrame, out: str) -> DataFrame:
    """Write the yearly trend, the per-indicator comparison and the sorted indicator list
    under ``out`` (Parquet, overwriting) and return the yearly trend read back."""
    spark = tidy.sparkSession
    S.yearly_mean(tidy).write.mode("overwrite").parquet(f"{out}/yearly_mean")
    S.indicator_stats(tidy).write.mode("overwrite").parquet(f"{out}/indicator_stats")
    S.distinct_indicators(tidy).write.mode("overwrite").parquet(f"{out}/indicators")
    return spark.read.parquet(f"{out}/yearly_mean")


def dashboard_refresh(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The dashboard job over the landed tidy table, replacing what the last run wrote; returns the
    yearly trend."""
    return publish_dashboard(tables.observations(spark, tables_dir), job_folder(spark, "dashboard", tables_dir, out))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.clean_observations(tables.observations(spark, tables_dir))


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = tables.observations(spark, tables_dir)
    return T.dedupe_first(obs).select(*obs.columns)


def upsert_observations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge every landed row into the current table at ``out``, which begins empty; returns the new table."""
    place = job_folder(spark, "current-observations", tables_dir, out)
    target = None if latest_version(spark, place) is None else read_published(spark, place)
    return publish(T.merge_latest(target, tables.observations(spark, tables_dir)), place, csv=False)


def export_tidy_table(tidy: DataFrame, out: str) -> DataFrame:
    """Overwrite ``out``/parquet and ``out``/csv with the tidy columns; return the Parquet copy."""
    spark = tidy.sparkSession
    rows = tidy.select(*TIDY_HEADER)
    rows.write.mode("overwrite").parquet(f"{out}/parquet")
    written = spark.read.parquet(f"{out}/parquet")
    write_tidy_csv(written, f"{out}/csv")
    return written


def export_tidy(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean the landed tidy table and export it as Parquet and as CSV with header, replacing the last export."""
    tidy = with_clean_values(T.clean_observations(tables.observations(spark, tables_dir)))
    return export_tidy_table(tidy, job_folder(spark, "export_tidy", tables_dir, out))
