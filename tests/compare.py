"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["trip_records", "taxi_zones", "hourly_weather", "weather_payloads", "traffic_speeds"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _key(v):
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return (1, 1, 0.0) if math.isnan(v) else (1, 0, round(v, 6))
    if v is None:
        return (0, "")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    if isinstance(v, bool):
        return (1, 0, int(v))
    if isinstance(v, int):
        return (1, 0, v)
    return (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, root: str, check_columns: bool = True) -> int:
    """Assert equal multisets of rows (floats to 1e-9 relative) and equal column names."""
    rel = duck(root).sql(sql)
    if check_columns:
        assert list(df.columns) == list(rel.columns)
    ours = sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(_key(v) for v in r))
    theirs = sorted((tuple(r) for r in rel.fetchall()), key=lambda r: tuple(_key(v) for v in r))
    assert len(ours) == len(theirs), (len(ours), len(theirs))
    for a, b in zip(ours, theirs):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(ours)
