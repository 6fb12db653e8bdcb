"""Helpers to compare Spark results with DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from churnlens.sources.tables import SCHEMAS

SQL_DIR = Path(__file__).resolve().parents[1] / "churnlens" / "plans" / "sql"


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"create view {name} as select * from read_parquet('{source}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return ("n", Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def sort_key(row):
    return tuple((k, str(x)) for k, x in row)


def close(a, b) -> bool:
    if a[0] == "f" and b[0] in ("f", "n"):
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "n" and b[0] == "f":
        return close(b, a)
    return a == b


def assert_same_rows(spark_rows, duck_rows, context=""):
    left = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=sort_key)
    right = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=sort_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert all(close(x, y) for x, y in zip(a, b)), f"{context}: {a} != {b}"
