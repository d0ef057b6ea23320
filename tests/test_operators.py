"""Operators not covered by a job: the general ordered fold, order buckets and the Kafka record projection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.aggregates import ordered_fold
from changeflow.operators.joins import asof_join
from changeflow.operators.ordered import SeqBuckets, running_sums
from changeflow.plans import balances
from changeflow.sources.logs import LOG_COLUMNS, kafka_records

from .conftest import write_log


def test_ordered_fold_matches_builtin_running_fold(spark, scratch):
    rows = [(i * 3 + 1, ["hot", "a", "hot", "b"][i % 4], '{"amount":%d,"time":"t%d"}' % ((i * 37) % 11 - 5, i))
            for i in range(40)]
    write_log(spark, scratch, "bank_txns", rows)

    def step(state, row):
        balance = state["balance"] + row["amount"]
        return {"count": state["count"] + 1, "balance": balance, "time": row["time"],
                "min_balance": balance if state["count"] == 0 else min(state["min_balance"], balance),
                "max_balance": balance if state["count"] == 0 else max(state["max_balance"], balance)}

    good = balances.good(balances.parse(balances.log(spark, scratch, "bank_txns")))
    folded = ordered_fold(good, "key", ["seq"],
                          {"count": 0, "balance": 0, "time": None, "min_balance": 0, "max_balance": 0}, step,
                          "key string, count long, balance long, time string, min_balance long, max_balance long")
    expected = sorted(tuple(r) for r in balances.customer_balance_fold(spark, scratch, buckets=5).collect())
    assert sorted(tuple(r) for r in folded.collect()) == expected


def test_fold_in_pieces_equals_a_plain_loop(spark):
    """The step does not commute: it writes letters in a row. One key holds most rows and is folded in many pieces."""
    rows = [(k, "hot" if k % 5 else f"k{k % 3}", chr(97 + k * 7 % 26)) for k in range(300)]
    frame = spark.createDataFrame(rows, "seq long, key string, letter string").repartition(4)
    folded = ordered_fold(frame, "key", ["seq"], {"word": ""}, lambda state, row: {"word": state["word"] + row["letter"]}, "key string, word string",
                          lambda a, b: {"word": a["word"] + b["word"]}, SeqBuckets.of(frame, "seq", 16).column("seq"))
    expected = {}
    for _, key, letter in rows:
        expected[key] = expected.get(key, "") + letter
    assert {r.key: r.word for r in folded.collect()} == expected


def test_a_purchase_does_not_see_a_profile_with_its_own_seq(spark):
    profiles = spark.createDataFrame([(1, "u", "old"), (5, "u", "new")], "seq long, key string, value string")
    purchases = spark.createDataFrame([(1, "u", "a"), (5, "u", "b"), (6, "u", "c")], "seq long, key string, value string")
    found = asof_join(purchases, profiles, SeqBuckets.of(purchases, "seq", 3).column("seq")).collect()
    assert {r.seq: r.profile for r in found} == {1: None, 5: "old", 6: "new"}


KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def test_kafka_records_project_onto_the_envelope(spark):
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    raw = spark.createDataFrame([
        (b"user-1", b"First=A", "profiles", 0, 7, when, 0),
        (None, b"\xff\xfeok", "profiles", 3, 2, when, 0),
        (b"user-2", None, "profiles", 3, 3, when, 0),
    ], KAFKA_SCHEMA)
    rows = sorted(kafka_records(raw).collect(), key=lambda r: r.seq)
    assert [c for c in kafka_records(raw).columns] == LOG_COLUMNS
    assert [(r.log_partition, r.log_offset, r.key) for r in rows] == [(0, 7, "user-1"), (3, 2, None),
                                                                      (3, 3, "user-2")]
    assert rows[1].value.endswith("ok") and "�" in rows[1].value
    assert rows[2].value is None
    assert rows[0].seq < rows[1].seq < rows[2].seq


@pytest.mark.parametrize("seq", ["if(id = 0, 1L << 50, id)", "(id % 12) * (1L << 40) + id div 12"])
def test_uneven_order_values_spread_over_buckets(spark, seq):
    rows = spark.range(12000).select(F.expr(seq).alias("seq"))
    placed = rows.select("seq", SeqBuckets.of(rows, "seq", 64).column("seq").alias("bucket"))
    sizes = [r["count"] for r in placed.groupBy("bucket").count().collect()]
    assert max(sizes) < 12000 / 12
    in_order = [r.bucket for r in placed.orderBy("seq").collect()]
    assert in_order == sorted(in_order) and 0 <= in_order[0] and in_order[-1] < 64


def test_running_sums_hand_a_column_of_the_opening_to_all_rows_of_its_key(spark):
    rows = spark.createDataFrame([("a", 5, 1), ("a", 6, 2), ("b", 7, 3)], "key string, seq bigint, amount bigint")
    opening = spark.createDataFrame([("a", 10, "t1")], "key string, balance bigint, time string")
    got = running_sums(rows, ["key"], ["seq"], {"balance": F.col("amount")}, F.col("seq").cast("int"), opening, also="time")
    assert sorted(tuple(r) for r in got.select("seq", "balance", "time").collect()) == [(5, 11, "t1"), (6, 13, "t1"), (7, 3, None)]
