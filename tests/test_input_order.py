"""Results do not depend on how the log's rows are ordered or split into files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changeflow.plans import balances as B
from changeflow.plans import enrichment as E
from changeflow.plans import votes as V
from changeflow.plans import words as W


LOGS = ("text_lines", "color_votes", "bank_txns", "profile_changes", "purchase_events")

JOBS = {
    "word_count_changelog": W.word_count_changelog,
    "preference_tally_changelog": V.preference_tally_changelog,
    "account_balance_changelog": B.account_balance_changelog,
    "late_time_txns": B.late_time_txns,
    "asof_join_left": E.asof_join_left,
    "profile_history": E.profile_history,
}


@pytest.fixture(scope="module")
def shuffled(spark, data_dir, tmp_path_factory):
    """The odd-rows tables rewritten in random row order over several files."""
    source = os.path.join(data_dir, "odd")
    if not os.path.isdir(source):
        pytest.skip("no odd tables")
    target = str(tmp_path_factory.mktemp("shuffled"))
    for name in LOGS:
        (spark.read.parquet(f"{source}/{name}.parquet").orderBy(F.rand(7)).repartition(5)
         .write.parquet(f"{target}/{name}.parquet"))
    return source, target


@pytest.mark.parametrize("name", sorted(JOBS))
def test_shuffled_input_gives_same_result(spark, shuffled, name):
    source, target = shuffled
    job = JOBS[name]
    a = sorted(tuple(r) for r in job(spark, source).collect())
    b = sorted(tuple(r) for r in job(spark, target).collect())
    assert a == b
