"""Turning logs of upserts into tables.

A log of `(key, value)` upserts describes a table: each key's newest record
(largest `seq`) decides its value, and a null value deletes the key. These
operators reduce with a keyed aggregate, which combines map-side before the
shuffle, so a key that is updated very often costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "key", order: str = "seq",
                  columns: list[str] | None = None) -> DataFrame:
    """One row per non-null key: its row with the largest `order`.

    Returns `key`, `order` and `columns` (default: every other column). A
    null value in the newest row is kept, so deletions stay visible.
    """
    cols = columns if columns is not None else [c for c in df.columns if c not in (key, order)]
    latest = (df.where(F.col(key).isNotNull())
                .groupBy(key)
                .agg(F.max_by(F.struct(F.col(order), *[F.col(c) for c in cols]), F.col(order))
                      .alias("_row")))
    return latest.select(F.col("_row." + order).alias(order), key,
                         *[F.col(f"_row.{c}").alias(c) for c in cols])


def compact(log: DataFrame) -> DataFrame:
    """Compact a keyed log to the newest record per key, deletions kept as null values."""
    return latest_by_key(log.select("seq", "key", "value"), columns=["value"]).select("seq", "key", "value")


def current_table(log: DataFrame, value_name: str = "value", upto_seq: int | None = None,
                  keep_seq: bool = False) -> DataFrame:
    """Keys that currently have a value, with that value.

    With `upto_seq`, the table as it stood after the record at that `seq`.
    A null value is a deletion: the key is absent even if it had earlier values.
    """
    src = log.select("seq", "key", "value")
    if upto_seq is not None:
        src = src.where(F.col("seq") <= F.lit(upto_seq))
    latest = compact(src).where(F.col("value").isNotNull())
    cols = [F.col("key"), F.col("value").alias(value_name)]
    if keep_seq:
        cols.append(F.col("seq"))
    return latest.select(*cols)
