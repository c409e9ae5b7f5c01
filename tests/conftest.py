"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from annexa.session import build_session

TABLES = ["sheet_rows", "series_specs", "workbook_files", "prior_manifest", "expected_sheets",
          "observations", "csv_exports"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = f"{tables_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        return tuple(_norm(x) for x in v) if isinstance(v, list) else _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def normalized(records) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, sql: str, tables_dir: str):
    """The DataFrame equals the SQL result as a multiset of rows (floats to 9 digits)."""
    cols = df.columns
    got = normalized(tuple(r) for r in df.collect())
    exp_df = duck(tables_dir).execute(sql).df()
    exp = normalized(exp_df[cols].itertuples(index=False))
    assert len(got) == len(exp)
    assert got == exp
