"""Run reference SQL in DuckDB over a folder of source tables and compare results."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str):
    con = duck_connect(root)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), repr(v)) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(left, right) -> bool:
    return sorted(left, key=_key) == sorted(right, key=_key)


def diff(left, right, limit=5):
    from collections import Counter

    a, b = Counter(left), Counter(right)
    return list((a - b).elements())[:limit], list((b - a).elements())[:limit]
