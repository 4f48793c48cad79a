"""Helpers to compare Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


def normal(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(normal(v) for v in value)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, root: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(normal(v) for v in row) for row in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
