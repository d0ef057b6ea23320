"""Comparing a Spark result with a DuckDB reference query over the same logs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

LOGS = ("text_lines", "color_votes", "bank_txns", "profile_changes", "purchase_events")


def duckdb_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        if os.path.exists(f"{tables}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df: DataFrame, tables: str, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows, else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(s_rows)} vs duckdb {len(d_rows)}; "
            f"only in spark {only_s}; only in duckdb {only_d}")
