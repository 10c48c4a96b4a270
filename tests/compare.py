"""Helpers to compare a Spark result with the same question asked in SQL."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import Row

from fieldhouse.sources.tables import ALL_TABLES


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (2, repr(x))
        for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False):
    a = [norm(r) for r in actual]
    e = [norm(r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for x, y in zip(a, e):
        assert _close(x, y), f"{x} != {y}"


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False):
    assert_same_rows(df.collect(), duck_rows(root, sql), ordered)
