"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    session = build_session("local[*]", 8, "quarry-tests",
                            {"spark.checkpoint.dir": checkpoint})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_frame(sql: str, tables_dir: str):
    """Runs ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if isinstance(value, np.generic):
        return _norm(value.item())
    return value


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a) is datetime.date or type(b) is datetime.date:
            return str(a)[:10] == str(b)[:10]
        return str(a)[:19] == str(b)[:19] or a == b
    return a == b


def _time_key(v) -> str:
    if isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return v.strftime("%Y-%m-%d 00:00:00")


def _sort_key(row):
    return tuple((v is None, _time_key(v) if hasattr(v, "isoformat") else
                  (str(v) if not isinstance(v, (int, float)) else round(float(v), 6)))
                 for v in row)


def assert_matches_sql(df, sql: str, tables_dir: str, tol: float = 1e-6) -> None:
    """The Spark result and the DuckDB result hold the same rows (any order)."""
    expected = duckdb_frame(sql, tables_dir)
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert list(expected.columns) == df.columns, (list(expected.columns), df.columns)
    exp_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_rows.sort(key=_sort_key)
    exp_rows.sort(key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e) and all(_close(x, y, tol) for x, y in zip(g, e)), (g, e)
