"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per ``<name>.parquet`` of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-6, ordered: bool = False, columns=None):
    """Spark and DuckDB give the same multiset of rows (same columns, in order)."""
    cols, expected = duck_rows(con, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} duckdb {len(exp)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert _close(g, e, rel), f"row {i} differs:\n spark  {g}\n duckdb {e}"


def assert_frames_close(got_df, expected_df, rel: float = 1e-9):
    """Two DataFrames hold the same rows, doubles equal up to summation-order rounding."""
    assert got_df.columns == expected_df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected_df.collect()), key=_sort_key)
    assert len(got) == len(exp)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert _close(g, e, rel), f"row {i} differs:\n got      {g}\n expected {e}"
