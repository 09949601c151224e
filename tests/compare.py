"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck_connection(folder).execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if isinstance(value, datetime.datetime):
        return pd.Timestamp(value).tz_localize(None) if value.tzinfo else pd.Timestamp(value)
    if isinstance(value, datetime.date):
        return pd.Timestamp(value)
    return value


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if x is None:
        return (1, "")
    if isinstance(x, float):
        return (0, f"{x:.6f}")
    return (0, str(x))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same multiset of rows, with a relative tolerance on floats."""
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck_df, columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert _close(a, b, tol), (a, b)
