"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("reviews", "products", "posts", "search_cache", "review_lines", "product_lines")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, order-stable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        # Spark returns naive datetimes in the process's local zone; timestamp() reads them so.
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}")) if math.isfinite(v) else ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)


def first_difference(a: list, b: list) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return f"spark={len(a)} duckdb={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
