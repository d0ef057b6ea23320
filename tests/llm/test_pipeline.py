"""The whole corpus pipeline on small tables: odd rows, near copies and a benchmark passage, and no rows at all."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import ODD, documents, prose


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stores_what_its_stages_keep(spark, scratch, empty):
    copied = prose(50, 200)
    texts = [(20, copied), (21, copied + " again"), (22, f"{prose(51, 60)} {prose(52, 20)} {prose(53, 60)}"), (23, prose(54, 200)), *ODD]
    documents(spark, [] if empty else texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(52, 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    # What the mix takes depends on its budgets; a near copy and a benchmark text never get that far.
    assert not stored & {21, 22} and stored <= {i for i, _ in texts}
    assert bool(stored) != empty
