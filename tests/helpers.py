"""Helpers shared by the tests: DuckDB views over the test tables and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("user_logs", "departments", "knowledge", "competencies", "positions",
          "competency_knowledge", "position_competency", "staff_knowledge",
          "staff_positions", "analytics_student", "analytics_student_performance")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual, expected, tol=1e-6):
    """Equal as multisets, floats within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e), (a, e)
        assert all(_close(x, y, tol) for x, y in zip(a, e)), f"{a} != {e}"
