"""Compare a Spark result with DuckDB reference SQL as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["hub_messages", "sensor_samples", "device_commands", "anomaly_training", "message_routes", "model_registry"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 4)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, duck_rows, columns=None, context: str = "") -> None:
    left = sorted((tuple(canon(x) for x in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(canon(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"{context}: {len(left)} Spark rows vs {len(right)} reference rows"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (
            f"{context}: row {i} differs\n spark: {a}\n   ref: {b}\n columns: {columns}"
        )
