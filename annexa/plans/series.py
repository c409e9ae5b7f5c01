"""Jobs over the landed tidy table (``observations``) that analyse indicator series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annexa.operators import series as S
from annexa.plans.dashboard import UPSERT_OBSERVATIONS_SQL
from annexa.plans.sql_common import NAN_SAFE_OBS, strip_sql
from annexa.sources import tables

CURRENT = f"""
current AS (
  SELECT indicator, lower(frequency) AS frequency, date, value,
         CASE lower(frequency) WHEN 'mensual' THEN 1 ELSE 3 END AS months
  FROM ({UPSERT_OBSERVATIONS_SQL})
  WHERE value IS NOT NULL AND ((lower(frequency) = 'mensual' AND day(date) = 1)
     OR (lower(frequency) = 'trimestral' AND month(date) % 3 = 0 AND date = last_day(date)))),
series AS (SELECT *, (year(date) * 12 + month(date) - 1) // months AS period, 12 // months AS n FROM current)"""

GROWTH_RATES_SQL = f"""WITH {CURRENT}
SELECT s.indicator, s.frequency, s.date, s.value, p.value AS prev_value, y.value AS year_ago_value,
       100 * (s.value - p.value) / nullif(p.value, 0) AS change_pct,
       100 * (s.value - y.value) / nullif(y.value, 0) AS year_change_pct
FROM series s
LEFT JOIN series p ON p.indicator = s.indicator AND p.frequency = s.frequency AND p.period = s.period - 1
LEFT JOIN series y ON y.indicator = s.indicator AND y.frequency = s.frequency AND y.period = s.period - s.n
"""

ANOMALY_REPORT_SQL = f"""
WITH growth AS ({GROWTH_RATES_SQL}),
quartiles AS (
  SELECT indicator, frequency, quantile_cont(change_pct, 0.25) AS a, quantile_cont(change_pct, 0.75) AS b
  FROM growth WHERE change_pct IS NOT NULL GROUP BY indicator, frequency)
SELECT indicator, frequency, date, value, prev_value, change_pct, a - 1.5 * (b - a) AS lower, b + 1.5 * (b - a) AS upper
FROM growth JOIN quartiles USING (indicator, frequency)
WHERE change_pct < a - 1.5 * (b - a) - 1e-9 OR change_pct > b + 1.5 * (b - a) + 1e-9
"""

OBSERVATION_HISTORY_SQL = f"""
WITH landed AS (
  SELECT date, {strip_sql('indicator')} AS indicator, loaded_at, arg_max(ROW(value), line_no) AS v
  FROM {NAN_SAFE_OBS} WHERE date IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT *, lag(v) OVER (PARTITION BY date, indicator ORDER BY loaded_at) AS before FROM landed),
starts AS (SELECT * FROM compared WHERE before IS NULL OR before[1] IS DISTINCT FROM v[1])
SELECT date, indicator, CAST(row_number() OVER w AS INTEGER) AS version, v[1] AS value, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY date, indicator ORDER BY loaded_at)
"""


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_values(tables.observations(spark, tables_dir))


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published value of every period and the time it was valid."""
    return S.observation_history(tables.observations(spark, tables_dir))


def growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every indicator against the previous period and the year before."""
    return S.growth_rates(_current(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods whose change is out of line with the rest of their series."""
    return S.anomaly_report(growth_rates(spark, tables_dir))


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator one year ahead along its linear trend."""
    return S.trend_forecast(_current(spark, tables_dir))


def comparable_panel(spark: SparkSession, tables_dir: str, base_year: int | None = None) -> DataFrame:
    """All indicators by quarter, as values and as an index with a common base year."""
    return S.comparable_panel(_current(spark, tables_dir), base_year)


def seasonal_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator without its seasonal pattern."""
    return S.seasonal_adjustment(_current(spark, tables_dir))
