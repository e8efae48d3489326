"""Comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "runs",
    "fetch_targets",
    "api_responses",
    "user_records",
    "published_users",
    "model_replies",
    "match_labels",
    "prompt_records",
    "customer",
    "nation",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
