"""Joins by the time of records that arrive out of order, against plain loops over small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from changeflow.operators.valid_time import in_blocks, time_buckets, valid_values
from changeflow.plans.enrichment import RESTATED_ENRICHMENT_SQL
from changeflow.sources.logs import LOG_SCHEMA
from changeflow.sources.sinks import latest_by_batch
from changeflow.streaming import jobs

from .compare import diff

START = dt.datetime(2026, 1, 1)


def shuffled_logs(n: int, late_by: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up profile changes and purchases of three users (one with most rows), times up to `late_by` minutes off; many are equal."""
    rng = random.Random(7)
    profiles, purchases = [], []
    for seq in range(1, n + 1):
        key = rng.choice(["a", "a", "a", "b", "c", None])
        time = START + dt.timedelta(minutes=seq // 3 - rng.randrange(late_by))
        if rng.random() < 0.5:
            profiles.append((seq, time, key, rng.choice([None, "", "P1", "P2", "P3"])))
        else:
            purchases.append((seq, time, key, rng.choice([None, "x", "y"])))
    return profiles, purchases


def newest_plainly(purchase: tuple, profiles: list[tuple]) -> str | None:
    seq, time, key, _ = purchase
    before = [p for p in profiles if p[2] == key and (p[1], p[0]) < (time, seq)]
    return max(before, key=lambda p: (p[1], p[0]))[3] if before else None


@pytest.mark.parametrize("late_by", [1, 40])
def test_values_valid_and_known(spark, late_by):
    profiles, purchases = shuffled_logs(400, late_by)
    profiles, purchases = ([r for r in rows if r[2] is not None] for rows in (profiles, purchases))
    schema = "seq bigint, log_time timestamp, key string, value string"
    facts, records = spark.createDataFrame(purchases, schema), spark.createDataFrame(profiles, schema)
    got = {r.seq: (r.valid, r.restated) for r in valid_values(facts, records, time_buckets(facts, records)).collect()}
    expected = {}
    for p in purchases:
        valid, known = newest_plainly(p, profiles), newest_plainly(p, [r for r in profiles if r[0] < p[0]])
        expected[p[0]] = (valid, valid != known)
    assert got == expected
    assert late_by == 1 or any(restated for _, restated in got.values())


def test_records_are_searched_in_no_more_blocks_than_the_largest_seq_has_digits(spark):
    records = spark.createDataFrame([(5,), (900,)], "seq bigint")
    got = {(r.seq, r.level, r.block) for r in in_blocks(records, 6).collect()}
    assert got == {(seq, level, seq >> level) for seq in (5, 900) for level in range(3)}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "seq bigint, log_time timestamp, key string, value string")
    assert valid_values(empty, empty, time_buckets(empty, empty)).collect() == []


def test_written_purchases_are_corrected(spark, scratch):
    profiles, purchases = shuffled_logs(90, 15)

    def write(rows, path, mode):
        full = [(seq, 0, seq, time, key, value) for seq, time, key, value in rows]
        spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.mode(mode).parquet(path)

    write(profiles, f"{scratch}/profile_changes.parquet", "overwrite")
    write(purchases, f"{scratch}/purchase_events.parquet", "overwrite")
    for low, high in ((0, 45), (45, 90)):
        write([r for r in profiles if low < r[0] <= high], f"{scratch}/profiles", "append")
        write([r for r in purchases if low < r[0] <= high], f"{scratch}/purchases", "append")
        jobs.restated_enrichment_stream(spark, f"{scratch}/profiles", f"{scratch}/purchases", f"{scratch}/out", f"{scratch}/ck",
                                        state_partitions=4).awaitTermination()
    written = spark.read.parquet(f"{scratch}/out")
    assert written.count() > written.select("seq").distinct().count()
    columns = ["seq", "key", "profile", "value", "restated"]
    assert diff(latest_by_batch(spark, f"{scratch}/out", ["seq"]).select(*columns), scratch, RESTATED_ENRICHMENT_SQL) is None
