"""Keyed aggregates over a whole log: counts, sums and last-to-arrive values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordered import BUCKET


def count_by_key(df: DataFrame, key: str = "key", name: str = "count") -> DataFrame:
    """Number of rows per key (rows with a null key are not counted)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_sum_last(df: DataFrame, key: str, amount: str, last: str, order: str = "seq") -> DataFrame:
    """Per key: number of rows, sum of `amount`, and `last` of the row with the largest `order`.

    "Last" is the last to arrive, not the largest value. Also returns the
    `order` of that row as `last_seq`, which lets two partial results be merged.
    """
    return (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias("count"),
                   F.sum(amount).cast("bigint").alias("balance"),
                   F.max_by(F.col(last), F.col(order)).alias(last),
                   F.max(order).alias("last_seq")))


def merge_count_sum_last(existing: DataFrame, update: DataFrame, key: str, last: str) -> DataFrame:
    """Upsert per-key partial results: counts and balances add, `last` follows `last_seq`.

    Both inputs have the schema of `count_sum_last`; a union and one keyed
    aggregate replace a join, so the existing table is read once and merged
    map-side.
    """
    both = existing.select(key, "count", "balance", last, "last_seq").unionByName(
        update.select(key, "count", "balance", last, "last_seq"))
    return (both.groupBy(key)
                .agg(F.sum("count").cast("bigint").alias("count"),
                     F.sum("balance").cast("bigint").alias("balance"),
                     F.max_by(F.col(last), F.col("last_seq")).alias(last),
                     F.max("last_seq").alias("last_seq")))


def merge_counts(existing: DataFrame, update: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Upsert counts: known keys add, new keys are inserted."""
    both = existing.select(key, count).unionByName(update.select(key, count))
    return both.groupBy(key).agg(F.sum(count).cast("bigint").alias(count))


State = dict[str, object]


def _fold_sorted(df: DataFrame, keys: list[str], order: list[str], first: Callable[[State], State],
                 step: Callable[[State, State], State], schema: T.StructType) -> DataFrame:
    """One row per `keys` with the state after its rows in `order`; `first` gives the state after the first row."""
    names = [f.name for f in schema.fields]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, None, []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                key = tuple(row[k] for k in keys)
                if state is not None and key == current:
                    state = step(state, row)
                    continue
                if state is not None:
                    done.append(dict(zip(keys, current)) | state)
                current, state = key, first(row)
            if len(done) >= 10_000:
                yield pd.DataFrame(done, columns=names)
                done = []
        if state is not None:
            done.append(dict(zip(keys, current)) | state)
        if done:
            yield pd.DataFrame(done, columns=names)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(fold, schema)


def ordered_fold(df: DataFrame, key: str, order: list[str], init: State, step: Callable[[State, State], State],
                 schema: T.StructType | str, merge: Callable[[State, State], State] | None = None,
                 bucket: Column | None = None) -> DataFrame:
    """Fold each key's rows in `order` with a Python step that need not commute.

    `init` is the starting state (a dict of output fields other than the key)
    and `step(state, row)` returns the next state; one row per key is emitted
    with its final state. Rows are shuffled and sorted, then streamed through
    in Arrow batches, so a key's rows are never gathered in memory at once.

    A fold takes a key's rows one after another. With `merge`, histories are cut
    by `bucket`, which must be monotone in `order`. Each piece is folded from `init` on its own,
    wherever there is a free core, and `merge(earlier, later)` then joins the states of
    neighbouring pieces in order. It must be associative, and joining two
    pieces must give the state of folding them as one.
    """
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if merge is None:
        return _fold_sorted(df, [key], order, lambda row: step(dict(init), row), step, schema)
    pieces = _fold_sorted(df.withColumn(BUCKET, bucket), [key, BUCKET], order, lambda row: step(dict(init), row), step,
                          T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]))
    names = [f.name for f in schema.fields if f.name != key]
    return _fold_sorted(pieces, [key], [BUCKET], lambda piece: {n: piece[n] for n in names}, merge, schema)
