"""Series analysis against SQL and plain Python, on the stored tables and on small made-up ones."""

from __future__ import annotations

import collections
import datetime as dt
import statistics

import numpy as np
import pytest

from annexa.operators import series as S
from annexa.plans import series as P
from annexa.sources import tables
from tests.conftest import assert_same_rows, duck, normalized


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", [
    (P.growth_rates, P.GROWTH_RATES_SQL), (P.anomaly_report, P.ANOMALY_REPORT_SQL),
    (P.observation_history, P.OBSERVATION_HISTORY_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def current_series(tables_dir: str) -> dict[tuple[str, str], dict[int, float]]:
    rows = duck(tables_dir).execute(f"WITH {P.CURRENT} SELECT indicator, frequency, period, value FROM series").fetchall()
    found = collections.defaultdict(dict)
    for indicator, frequency, period, value in rows:
        found[indicator, frequency][period] = value
    return found


def day(frequency: str, period: int) -> dt.date:
    if frequency == "mensual":
        return dt.date(period // 12, period % 12 + 1, 1)
    year, q = divmod(period, 4)
    return dt.date(year + q // 3, (3 * q + 3) % 12 + 1, 1) - dt.timedelta(days=1)


def test_trend_forecast(spark, tables_dir):
    want = []
    for (indicator, f), values in current_series(tables_dir).items():
        n, last = 12 if f == "mensual" else 4, max(values)
        if len(values) < 2:
            continue
        slope, level = np.polyfit([p - last for p in values], list(values.values()), 1)
        early = {p: v for p, v in values.items() if p <= last - n}
        error = None
        if len(early) >= 2:
            a, b = np.polyfit([p - last for p in early], list(early.values()), 1)
            error = statistics.mean(abs(v - b - a * (p - last)) for p, v in values.items() if p > last - n)
        want += [(indicator, f, day(f, last + k), k, level + slope * k, error) for k in range(1, n + 1)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in P.trend_forecast(spark, tables_dir).collect()}
    assert got.keys() == {w[:4] for w in want} and len(got) == len(want)
    for *key, forecast, error in want:
        assert got[tuple(key)] == (pytest.approx(forecast, rel=1e-7, abs=1e-6), error if error is None else pytest.approx(error, rel=1e-7, abs=1e-6))


def test_comparable_panel(spark, tables_dir):
    panel, full = {}, collections.Counter()
    for (indicator, f), values in current_series(tables_dir).items():
        size = 3 if f == "mensual" else 1
        groups = collections.defaultdict(list)
        for p, v in values.items():
            groups[p // size].append(v)
        panel[indicator, f] = {q: statistics.fmean(v) for q, v in groups.items() if len(v) == size}
        full.update(y for y, k in collections.Counter(q // 4 for q in panel[indicator, f]).items() if k == 4)
    base = max(full, key=lambda y: (full[y], y))
    want = []
    for (indicator, f), quarters in panel.items():
        four = [quarters.get(4 * base + k) for k in range(4)]
        mean = None if None in four else statistics.fmean(four)
        want += [(indicator, f, day("trimestral", q), v, 100 * v / mean if mean else None) for q, v in quarters.items()]
    assert normalized(map(tuple, P.comparable_panel(spark, tables_dir).collect())) == normalized(want)


def test_seasonal_adjustment(spark, tables_dir):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in P.seasonal_adjustment(spark, tables_dir).collect()}
    series, adjusted_series = current_series(tables_dir), 0
    assert len(rows) == sum(map(len, series.values()))
    for (indicator, f), values in series.items():
        n = 12 if f == "mensual" else 4
        weights = {k: 0.5 if abs(k) == n // 2 else 1.0 for k in range(-n // 2, n // 2 + 1)}
        trend = {p: sum(w * values[p + k] for k, w in weights.items()) / n
                 for p in values if all(p + k in values for k in weights)}
        effects = collections.defaultdict(list)
        for p, t in trend.items():
            effects[p % n].append(values[p] - t)
        means = {s: statistics.fmean(e) for s, e in effects.items()}
        adjusted_series += len(means) == n
        for p, v in values.items():
            near = {"rel": 1e-9, "abs": 1e-9 * max(map(abs, values.values()))}
            adjusted = pytest.approx(v - means[p % n] + statistics.fmean(means.values()), **near) if len(means) == n else None
            assert rows[indicator, f, day(f, p)] == (v, pytest.approx(trend[p], **near) if p in trend else None, adjusted)
    assert adjusted_series


def test_history_of_a_period_that_landed_many_times(spark):
    start = dt.datetime(2024, 1, 1)
    # Invented landings: one period thousands of times, others around it once.
    rows = [(i, dt.date(2020, 3, 31), float(i // 7 % 3) if i % 5 else None, "b", start + dt.timedelta(seconds=i // 2)) for i in range(4000)]
    rows += [(10_000 + i, dt.date(2020, 3, 31), 1.0, name, start) for i, name in enumerate("acd")]
    obs = spark.createDataFrame(rows, "line_no long, date date, value double, indicator string, loaded_at timestamp")
    landed = {}
    for line, date, value, name, at in rows:
        landed.setdefault((date, name), {})[at] = value  # the larger line comes later
    want = []
    for (date, name), values in landed.items():
        times = sorted(values)
        starts = [t for i, t in enumerate(times) if not i or values[t] != values[times[i - 1]]]
        want += [(date, name, k + 1, values[t], t, starts[k + 1] if k + 1 < len(starts) else None) for k, t in enumerate(starts)]
    got = S.observation_history(obs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_series_of_an_empty_table(spark, data_root):
    none = tables.observations(spark, f"{data_root}/sf0.01").limit(0)
    current = S.current_values(none)
    for df in (S.observation_history(none), S.growth_rates(current), S.anomaly_report(S.growth_rates(current)),
               S.trend_forecast(current), S.comparable_panel(current), S.seasonal_adjustment(current)):
        assert df.count() == 0
