"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, tables), docs being what the stage before it
kept, and returns a DataFrame. `run` applies them to the documents in a folder
of tables and writes each stage's result to the shared folder, so a failure
repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm import contamination, mixing, near_copies, quality, queries
from changeflow.plans.common import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return quality.good_documents(docs, queries.table(spark, tables, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return contamination.without_benchmark_text(docs, queries.table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents, some more than once, so that the token shares meet the target weights."""
    return mixing.mixed(docs, queries.mix_levels(), queries.MIX_WEIGHTS).select(*docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents as compressed token ids and describe what the files hold."""
    return queries.stored_tokens(spark, docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of `tables`."""
    docs = queries.table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
