"""Comparing a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("communities", "posts", "post_comments", "poll_snapshots", "topic_messages", "raw_records")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, root: str, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """Compare as bags of rows (order ignored), floats to 6 places, nested values by position."""
    cols, expected = duckdb_rows(root, sql)
    use = columns or cols
    got = spark_df.select(*use).collect()
    idx = [cols.index(c) for c in use]
    exp = normalized([tuple(r[i] for i in idx) for r in expected])
    act = normalized(got)
    if exp == act:
        return True, f"{len(act)} rows equal"
    missing = [r for r in exp if r not in act][:3]
    extra = [r for r in act if r not in exp][:3]
    return False, f"spark {len(act)} rows, duckdb {len(exp)} rows; only duckdb: {missing}; only spark: {extra}"
