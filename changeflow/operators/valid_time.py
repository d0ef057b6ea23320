"""Joining facts to the record that was valid at their own time, when rows of either log may arrive late.

Both logs have an arrival order `seq` and a time `log_time`. A row is before
another if its `log_time` is earlier or, at equal `log_time`, its `seq` smaller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import SeqBuckets, newest_before

_RECORD = "struct<log_time: timestamp, seq: bigint, value: string>"


def time_buckets(*logs: DataFrame) -> Column:
    """Buckets over the `log_time` of all `logs`, of similar row counts."""
    times = [log.select(F.unix_micros("log_time").alias("micros")) for log in logs]
    both = times[0]
    for other in times[1:]:
        both = both.unionByName(other)
    return SeqBuckets.of(both, "micros").column(F.unix_micros("log_time"))


def newest_earlier(facts: DataFrame, records: DataFrame, keys: list[str], out: str, bucket: Column) -> DataFrame:
    """Add `out` to the facts: the newest of the records before them with the same `keys`, as a struct, or null."""
    rows = (facts.withColumn("_record", F.lit(None).cast(_RECORD))
            .unionByName(records.select(*keys, "log_time", "seq", F.struct("log_time", "seq", "value").alias("_record")), allowMissingColumns=True)
            .withColumn("_is_record", F.col("_record").isNotNull()))  # a fact precedes a record of the same place
    found = newest_before(rows, keys, F.col("_record"), ["log_time", "seq", "_is_record"], out, bucket)
    return found.where(~F.col("_is_record")).select(*facts.columns, out)


def in_blocks(df: DataFrame, highest: int) -> DataFrame:
    """Each row once for every digit of `highest` in binary form, with the `block` of that size its `seq` lies in."""
    levels = F.sequence(F.lit(0), F.lit(max(highest.bit_length(), 1) - 1))
    return df.withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(seq, level)"))


def known_at_arrival(facts: DataFrame, records: DataFrame, bucket: Column) -> DataFrame:
    """Per fact `seq`, as `known`, the newest record before it among those that had arrived (a smaller `seq`).

    Two orders bound the search, so no single window can answer it. The `seq`
    below a fact's are cut into blocks, one for each 1 in its binary form, and
    each block is searched by time. A record lies in at most one block of each
    size, so rows grow with the digits of the facts' largest `seq`, never with pairs. `seq` must not be negative.
    """
    highest = facts.agg(F.max("seq")).first()[0] or 0
    below = in_blocks(facts.select("seq", "log_time", "key"), highest).where("block % 2 = 1").withColumn("block", F.col("block") - 1)
    held = in_blocks(records.join(facts.select("key"), "key", "left_semi"), highest).where("block % 2 = 0")
    found = newest_earlier(below, held, ["key", "level", "block"], "known", bucket)
    return found.groupBy("seq").agg(F.max("known").alias("known"))


def valid_values(facts: DataFrame, records: DataFrame, bucket: Column, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add `valid`, the value in force at each fact's own time, and `restated`, whether it differs from the one known at arrival.

    Facts and records have `seq, log_time, key, value`; a null value is a
    deletion. Only facts whose record arrived after them are searched a second time.
    The first search is read several times; `keep` may store its rows and return them.
    """
    found = keep(newest_earlier(facts, records, ["key"], "_valid", bucket))
    arrived_later = F.coalesce(F.col("_valid.seq") > F.col("seq"), F.lit(False))
    known = known_at_arrival(found.where(arrived_later), records, bucket)
    return (found.join(known, "seq", "left")
            .select(*facts.columns, F.col("_valid.value").alias("valid"),
                    (arrived_later & ~F.col("_valid.value").eqNullSafe(F.col("known.value"))).alias("restated")))
