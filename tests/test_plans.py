"""Physical plans of the batch jobs: JVM-only evaluation, partitioned windows, pushed filters."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrame

from changeflow.plans import balances as B
from changeflow.plans import enrichment as E
from changeflow.plans import votes as V
from changeflow.plans import words as W

# Jobs whose plan is inspected before any output is written.
PLANS = {
    "tokenize_lines": W.tokenize_lines,
    "count_words": lambda s, t: W.count_words(W.log(s, t, "text_lines")),
    "distinct_words_approx": W.distinct_words_approx,
    "frequent_words_approx": W.frequent_words_approx,
    "word_count_batch_updates": W.word_count_batch_updates,
    "tally": lambda s, t: V.tally(V.valid(V.log(s, t, "color_votes"))),
    "latest_vote_per_user": V.latest_vote_per_user,
    "txn_json_ingest": B.txn_json_ingest,
    "customer_balance_fold": B.customer_balance_fold,
    "late_time_txns": B.late_time_txns,
    "lookup_join_left": E.lookup_join_left,
    "asof_join_left": E.asof_join_left,
    "unmatched_purchases": E.unmatched_purchases,
    "read_keyed_log": E.read_keyed_log,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def physical(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(PLANS))
def test_batch_plan_is_jvm_only_with_partitioned_windows(spark, tables, name):
    plan = physical(PLANS[name](spark, tables))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python: {node}"
    # A window operator prints its partition keys as the second list: `Window [..], [keys], [order]`.
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"{name} has a window without a partition key"


def test_incremental_run_pushes_the_saved_position_to_the_scan(spark, tables):
    df = W.count_words_between(W.log(spark, tables, "text_lines"), 1000, None)
    plan = physical(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(seq,1000\)", plan)


def test_scans_read_only_needed_columns(spark, tables):
    plan = physical(W.count_words(W.log(spark, tables, "text_lines")))
    assert "ReadSchema: struct<value:string>" in plan
    plan = physical(V.latest_vote_per_user(spark, tables))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
