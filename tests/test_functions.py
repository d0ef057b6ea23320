"""Column expressions: tokenizing, lowercasing, vote parsing, JSON coercions, wire encoding."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changeflow.functions import txn_json
from changeflow.functions.text import lowercase, split_on_space, tokens
from changeflow.functions.votes import is_well_formed, vote_color, vote_user
from changeflow.functions.wire import bytes_to_long, long_to_bytes

SPLIT_CASES = [
    ("", [""]),
    (" ", []),
    ("   ", []),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a b ", ["a", "b"]),
    ("a b   ", ["a", "b"]),
    ("a\nb\tc", ["a\nb\tc"]),
    ("a\r", ["a\r"]),
    ("\t", ["\t"]),
]


def java_split(s: str) -> list[str]:
    """Reference split: on ' ', trailing empty strings removed, except for an empty input."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("text,expected", SPLIT_CASES)
def test_split_on_space_edges(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(split_on_space("v").alias("t")).first().t
    assert got == expected == java_split(text)


def test_tokens_lowercase_and_keep_punctuation(spark):
    got = spark.createDataFrame([("Hi, HI",)], "v string").select(tokens("v").alias("t")).first().t
    assert got == ["hi,", "hi"]


def test_null_line_gives_null(spark):
    got = spark.createDataFrame([(None,)], "v string").select(tokens("v").alias("t")).first().t
    assert got is None


def test_lowercase_is_unicode_full_mapping(spark):
    words = ["ΟΔΟΣ", "İstanbul", "ΣΑΣ Σ", "Straße", "ǅ", "ÀÉÎ", "ＡＢＣ"]
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r.l for r in df.select(lowercase("v").alias("l")).collect()]
    assert got == [w.lower() for w in words]
    assert got[0] == "οδος" and got[1] == "i̇stanbul"


VOTES = [
    ("ana,blue", True, "ana", "blue"),
    ("ANA,Red", True, "ana", "red"),
    ("dee, blue", False, None, None),
    ("dee,blue,red", False, None, None),
    ("zoé,blue", False, None, None),
    ("a_1,GREEN", True, "a_1", "green"),
    ("ben,green\n", False, None, None),
    ("ben;green", False, None, None),
    (",green", False, None, None),
    ("ben,", False, None, None),
    ("ben，green", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
]


def test_vote_pattern_and_fields(spark):
    df = spark.createDataFrame([(v,) for v, *_ in VOTES], "value string")
    got = df.select(is_well_formed("value").alias("ok"), vote_user("value").alias("u"),
                    vote_color("value").alias("c")).collect()
    for (value, ok, user, color), row in zip(VOTES, got):
        assert row.ok == ok, value
        if ok:
            assert (row.u, row.c) == (user, color)


# JSON amounts and what they become, including the lenient coercions.
AMOUNTS = [("7", 7), ("7.9", 7), ("-7.9", -7), ('"7"', 7), ('"7.9"', 7), ('" 7"', 7), ("true", 1),
           ("false", 0), ('"x"', 0), ("null", 0), ("[1]", 0), ('{"v":1}', 0), ("1e3", 1000),
           ("2147483647", 2147483647), ('"-3.1"', -3), ("-0.5", 0)]


def test_amount_coercion(spark):
    rows = [(i, "k", '{"amount":%s,"time":"t"}' % a) for i, (a, _) in enumerate(AMOUNTS)]
    df = txn_json.with_txn_fields(spark.createDataFrame(rows, "seq long, key string, value string"))
    got = {r.seq: r.amount for r in df.collect()}
    assert [got[i] for i in range(len(AMOUNTS))] == [e for _, e in AMOUNTS]


def test_time_and_name_text(spark):
    values = ['{"amount":1,"time":"2026-02-03T10:15"}', '{"amount":1,"time":null}',
              '{"amount":1,"time":1767225600}', '{"amount":1,"time":[1, 2]}',
              '{"amount":1,"time":"a","name":"Ann"}', '{"amount":1,"time":"a","name":7}']
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values)], "seq long, key string, value string")
    got = sorted((r.seq, r.time, r.name) for r in txn_json.with_txn_fields(df).collect())
    assert [t for _, t, _ in got] == ["2026-02-03T10:15", "null", "1767225600", "[1,2]", "a", "a"]
    assert [n for _, _, n in got] == [None, None, None, None, "Ann", None]


def test_numbers_in_time_keep_their_text(spark):
    texts = {"7.10": "7.10", "1.0": "1.0", "1e3": "1e3", "-0.50": "-0.50", "12": "12", "true": "true", "[1.0, \"2.0, \\\"3.0\", {\"b\": 1E2}]": '[1.0,"2.0, \\"3.0",{"b":1E2}]',
             '"at 7.10"': "at 7.10", "{}": "{}"}
    values = [f'{{"memo": "x: 1.0, \\" 2.0", "amount":1.50 ,"time": {t}, "after": "3.0"}}' for t in texts]
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(values)], "seq long, key string, value string")
    assert [r.time for r in txn_json.with_txn_fields(df).orderBy("seq").collect()] == list(texts.values())


def test_reject_reasons(spark):
    # Made-up records, each broken in one way.
    rows = [(1, None, '{"amount":1,"time":"t"}'), (2, "k", None), (3, "k", '{"amount":1'),
            (4, "k", ""), (5, "k", "{'amount':1,'time':'t'}"), (6, "k", "[1]"), (7, "k", "5"),
            (8, "k", '{"time":"t"}'), (9, "k", '{"amount":1}'), (10, "k", '{"amount":null,"time":null}'),
            (11, "k", ' {"amount":2, "time": "t"} ')]
    df = txn_json.with_txn_fields(spark.createDataFrame(rows, "seq long, key string, value string"))
    got = {r.seq: r.reason for r in df.collect()}
    assert got == {1: "null_key", 2: "null_value", 3: "bad_json", 4: "bad_json", 5: "bad_json",
                   6: "bad_json", 7: "bad_json", 8: "missing_amount", 9: "missing_time", 10: None, 11: None}


def test_canonical_json_round_trip(spark):
    df = spark.createDataFrame([(3, 300, 'a"b\\c')], "count long, balance long, time string")
    text = df.select(F.to_json(F.struct("count", "balance", "time")).alias("j")).first().j
    assert text == '{"count":3,"balance":300,"time":"a\\"b\\\\c"}'
    assert json.loads(text) == {"count": 3, "balance": 300, "time": 'a"b\\c'}


@pytest.mark.parametrize("n", [0, 1, 255, 256, 2**31, 2**63 - 1, -1, -(2**63)])
def test_long_bytes_round_trip(spark, n):
    df = spark.createDataFrame([(n,)], "n long").select(long_to_bytes("n").alias("b"))
    row = df.select("b", bytes_to_long("b").alias("back")).first()
    assert bytes(row.b) == n.to_bytes(8, "big", signed=True)
    assert row.back == n


def test_a_transaction_is_parsed_once(spark):
    """Parsing costs the most of all steps, so the plan may hold it in one place only."""
    rows = spark.createDataFrame([("A", '{"amount":1,"time":"t"}')], "key string, value string")
    plan = txn_json.with_txn_fields(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1
