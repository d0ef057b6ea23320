"""The corpus operators applied to stored tables.

Each query takes `(spark, tables)`, `tables` being a folder that holds
`documents.parquet`, `pages.parquet`, `benchmark.parquet`, `labels.parquet` and `embeddings.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import (contamination, credentials, infilling, lexical, mixing, page_text, quality, repeats, token_store, url_rules,
               vectors)

#: The mix aimed at: share of tokens by length of text, then by language; sources weigh the same.
MIX_WEIGHTS = [{"notes": 1.0, "articles": 6.0, "long reads": 3.0}, {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}, {}]
#: Whole domains and single sections that are kept out or let in.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, from a model trained on the labelled ones."""
    return quality.scored_documents(table(spark, tables, "documents"), table(spark, tables, "labels"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return contamination.benchmark_hits(table(spark, tables, "documents"), table(spark, tables, "benchmark")).drop("text_hash")


def mix_levels() -> list:
    """The tree that documents are mixed by: length class, language, source."""
    return [mixing.length_class(), F.col("lang"), F.col("source")]


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The documents chosen for the mix, by id, with the epoch each choice belongs to."""
    chosen = mixing.mixed(table(spark, tables, "documents"), mix_levels(), MIX_WEIGHTS)
    return chosen.select("doc_id", "lang", "source", "epoch")


def token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document as token ids, read the files back and describe what they hold."""
    return stored_tokens(spark, table(spark, tables, "documents"))


def stored_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_store.stored_lengths(spark, path)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_rules.judged(table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def credential_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds credentials, and how many of each certain kind."""
    found = credentials.with_credentials(table(spark, tables, "documents"))
    certain = F.filter("spans", lambda s: s["kind"].isin(credentials.CERTAIN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in credentials.CERTAIN],
                        F.sha2(credentials.listing(certain), 256).alias("base_sha256"), credentials.listing(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the passages that stand in an earlier one, and what was removed."""
    return repeats.without_repeats(table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return page_text.with_main_text(table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark text."""
    return lexical.best_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def infilling_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with hashes of the result and of the text rebuilt from it."""
    return (infilling.rearranged(table(spark, tables, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(infilling.original(), 256).alias("restored_sha256")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    return vectors.largest_products(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)
