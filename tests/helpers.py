"""Normalising query results so that Spark and DuckDB rows compare exactly."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def cell(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(cell(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(cell(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(cell(x) for x in r) for r in rows), key=lambda r: (repr(_coarse(r)), repr(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want) -> None:
    """Rows equal as multisets; floats equal up to summation order."""
    a, b = normalise(got), normalise(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()
