"""Comparing Spark results with DuckDB statements of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = [
    "cities_raw", "drivers_raw", "driver_status_events_raw", "riders_raw", "trips_raw",
    "payments_raw", "fx_rates",
]


def duck(raw_dir: str, tables=RAW) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), float_digits)
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def normalize(rows, float_digits=9):
    out = [tuple(_norm(v, float_digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql, float_digits=9, columns=True):
    got = normalize(spark_rows(spark_df), float_digits)
    rel = con.sql(sql)
    want = normalize(rel.fetchall(), float_digits)
    if columns:
        assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"\nspark:  {g}\nduckdb: {w}"
