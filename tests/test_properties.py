"""Properties of the order-dependent operators, checked against plain Python folds.

Inputs are small random logs with a few keys, one of them hot, and a
random number of seq buckets, so carries across buckets are exercised.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.operators.joins import asof_profiles
from changeflow.operators.ordered import SeqBuckets, global_position, previous_value, running_sums
from changeflow.plans import votes

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["hot", "hot", "hot", "a", "b", "c"])
amounts = st.integers(min_value=-1000, max_value=1000)
events = st.lists(st.tuples(keys, amounts), min_size=1, max_size=60)


def with_seqs(rows, draw_gap):
    seq, out = 0, []
    for k, a in rows:
        seq += draw_gap
        out.append((seq, k, a))
    return out


@SETTINGS
@given(rows=events, gap=st.integers(1, 1000), buckets=st.integers(1, 9))
def test_running_sums_equal_python_fold(spark, rows, gap, buckets):
    data = with_seqs(rows, gap)
    df = spark.createDataFrame(data, "seq long, key string, amount long")
    b = SeqBuckets.of(df, "seq", buckets)
    got = running_sums(df, ["key"], ["seq"], {"count": F.lit(1), "balance": F.col("amount")}, b.column("seq"))
    got = {r.seq: (r["count"], r.balance) for r in got.collect()}
    state = defaultdict(lambda: (0, 0))
    for seq, k, a in data:
        c, s = state[k]
        state[k] = (c + 1, s + a)
        assert got[seq] == state[k]


@SETTINGS
@given(rows=events, buckets=st.integers(1, 9))
def test_previous_value_equals_lag(spark, rows, buckets):
    data = [(i * 7 + 3, k, str(a)) for i, (k, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v string")
    b = SeqBuckets.of(df, "seq", buckets)
    got = {r.seq: r.prev for r in previous_value(df, ["key"], "seq", "v", "prev", b.column("seq")).collect()}
    last = {}
    for seq, k, v in data:
        assert got[seq] == last.get(k)
        last[k] = v


@SETTINGS
@given(n=st.integers(1, 80), buckets=st.integers(1, 9), gap=st.integers(1, 50))
def test_global_position_is_rank(spark, n, buckets, gap):
    df = spark.createDataFrame([(i * gap + (i % 3),) for i in range(n)], "seq long")
    b = SeqBuckets.of(df, "seq", buckets)
    placed, total = global_position(df, "seq", b)
    got = sorted((r.seq, r.position) for r in placed.collect())
    assert [p for _, p in got] == list(range(n)) and total == n


profile_rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from(["", "p1", "p2", "p3"]))),
                        max_size=30)
purchase_rows = st.lists(keys, min_size=1, max_size=30)


@SETTINGS
@given(profiles=profile_rows, purchases=purchase_rows, buckets=st.integers(1, 9), seed=st.randoms())
def test_asof_equals_brute_force(spark, profiles, purchases, buckets, seed):
    tagged = [("p", k, v) for k, v in profiles] + [("b", k, None) for k in purchases]
    seed.shuffle(tagged)
    prof = [(i * 2, k, v) for i, (t, k, v) in enumerate(tagged) if t == "p"]
    buys = [(i * 2, k, f"item{i}") for i, (t, k, _) in enumerate(tagged) if t == "b"]
    pdf = spark.createDataFrame(prof, "seq long, key string, value string")
    bdf = spark.createDataFrame(buys, "seq long, key string, value string")
    b = SeqBuckets.of(pdf.select("seq").unionByName(bdf.select("seq")), "seq", buckets)
    got = {r.seq: (r.found, r.profile) for r in asof_profiles(bdf, pdf, b.column("seq")).collect()}
    for seq, k, _ in buys:
        earlier = [(s, v) for s, kk, v in prof if kk == k and s < seq]
        expected = (True, max(earlier, key=lambda e: e[0])[1]) if earlier else (False, None)
        assert got[seq] == expected


vote_values = st.lists(st.tuples(st.sampled_from(["ana", "ANA", "ben", "cy"]),
                                 st.sampled_from(["red", "Blue", "GREEN", "yellow", "red "])), max_size=40)


@SETTINGS
@given(rows=vote_values, buckets=st.integers(1, 6))
def test_tally_laws_and_changelog_agree(spark, rows, buckets):
    data = [(i + 1, None, f"{u},{c}") for i, (u, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, value string")
    cleaned = votes.valid(df)
    tally = {r.color: r["count"] for r in votes.tally(cleaned).collect()}
    voters = {u.lower() for u, c in rows if c.lower() in ("red", "blue", "green")}
    assert all(v >= 0 for v in tally.values())
    assert sum(tally.values()) == len(voters)
    b = SeqBuckets.of(df, "seq", buckets)
    changes = sorted(tuple(r) for r in votes.tally_changes(cleaned, b.column).collect())
    final = {}
    for _, _, color, count in changes:
        final[color] = count
    assert final == tally


def test_hot_key_is_split_over_buckets_and_matches_plain_window(spark):
    """One key holds a third of the rows; its history must be cut into many buckets."""
    from pyspark.sql import Window

    rows = [(i * 5 + 1, "hot" if i % 3 == 0 else f"k{i % 97}", (i * 31) % 17 - 8) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, key string, amount long")
    b = SeqBuckets.of(df, "seq", 16)
    hot_buckets = df.where("key = 'hot'").select(b.column("seq").alias("b")).distinct().count()
    assert hot_buckets == 16
    got = running_sums(df, ["key"], ["seq"], {"balance": F.col("amount")}, b.column("seq"))
    plain = df.withColumn("balance", F.sum("amount").over(
        Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in plain.collect())
