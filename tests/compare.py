"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql)
    names = [d[0] for d in frame.description]
    rows = frame.fetchall()
    order = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in order) for r in rows]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) + 0.0
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, tuple) else v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert _close(x, y, tol), (x, y)


def _close(u, v, tol) -> bool:
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b, tol) for a, b in zip(u, v))
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=tol, abs_tol=tol)
    return u == v
