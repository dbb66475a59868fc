"""Comparing a job's rows with DuckDB running its reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(actual_rows, expected_rows, label: str = "") -> None:
    a, b = rows_of(actual_rows), rows_of(expected_rows)
    if a != b:
        only_a = list((a - b).items())[:3]
        only_b = list((b - a).items())[:3]
        raise AssertionError(f"{label}: spark-only {only_a}; reference-only {only_b}")
