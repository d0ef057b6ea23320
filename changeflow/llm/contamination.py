"""Find benchmark passages in training documents, and drop the documents that hold them.

A benchmark item is cut into windows of ten consecutive words (a shorter item
is one window). Every window of a document would be ten lookups a word, so the
scan looks up only every fifth run of five words: a window of ten always covers
one of those whole. Where a run is known, the windows around it are compared
word for word. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .classes import ids_to_join

WINDOW = 10
#: More benchmark windows than this are looked up in several passes, so that what is broadcast stays small.
WINDOWS_AT_ONCE = 2_000_000
_SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of digits, letters A-Z and characters outside ASCII, in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SIGNS), "")


def _run_hash(words: Column, start: Column, length: int) -> Column:
    # lower() folds more than A-Z, so this finds too much, never too little.
    return F.xxhash64(F.lower(F.array_join(F.slice(words, start, length), " ")))


def _window(words: Column, start: Column, length: Column) -> Column:
    return F.translate(F.array_join(F.slice(words, start, length), " "), _CAPITALS, _SMALL)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct rows (item_id, length, window); items without words or with a null id have none."""
    items = benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("words")).where("size(words) > 0")
    return (items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
            .select("item_id", "length", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
            .select("item_id", "length", _window(F.col("words"), F.col("start"), F.col("length")).alias("window")).distinct())


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in benchmark windows.

    Returns doc_id, text_hash (xxhash64 of the text), n_words, n_hit (words
    inside any window), n_items, items_sha256 (of the item ids, sorted as
    strings and joined with commas; of an empty string for none) and
    contaminated. Rows equal in id and text give one row; null ids and null
    texts are kept, a null text having no words. Other columns are ignored.
    """
    windows = benchmark_windows(benchmark)
    n, shortest = windows.agg(F.count("*"), F.coalesce(F.min("length"), F.lit(WINDOW))).first()
    run = (shortest + 1) // 2
    passes = -(-n // WINDOWS_AT_ONCE) or 1
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    last = F.size("words") - run + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(run))).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.struct(i.alias("at"), _run_hash(F.col("words"), i, run).alias("run")))
    found = None
    for k in range(passes):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        split = F.split("window", " ")
        known = (own.select("length", split.alias("w"))
                 .select("length", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - run + 1), lambda i: _run_hash(F.col("w"), i, run))).alias("run"))
                 .groupBy("run").agg(F.collect_set("length").alias("lengths")))
        # Both tables are bounded by WINDOWS_AT_ONCE.
        near = (texts.select("*", F.explode(runs).alias("r")).select("*", "r.at", "r.run").drop("r").join(F.broadcast(known), "run")
                .select("doc_id", "text_hash", "words", "at", F.explode("lengths").alias("length"))
                .select("*", F.explode(F.sequence(F.greatest(F.col("at") + run - F.col("length"), F.lit(1)),
                                                  F.greatest(F.least(F.col("at"), F.size("words") - F.col("length") + 1), F.lit(1)))).alias("start"))
                .select("doc_id", "text_hash", "start", "length", _window(F.col("words"), F.col("start"), F.col("length")).alias("window")))
        hits = near.join(F.broadcast(own), ["length", "window"]).select("doc_id", "text_hash", "start", "length", "item_id", F.lit(None).cast("int").alias("n_words"))
        found = hits if found is None else found.union(hits)
    none = F.lit(None)
    found = found.union(texts.select("doc_id", "text_hash", none.cast("int"), none.cast("int"), none.cast("bigint"), F.size("words")))
    by_document = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return by_document.select("doc_id", "text_hash", "n_words", F.size(inside).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                              F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns and repeated rows as they are."""
    held = ids_to_join(benchmark_hits(documents, benchmark).where("contaminated").select(F.xxhash64("doc_id", "text_hash").alias("_held")), materialize)
    key = F.xxhash64(F.col("doc_id"), F.xxhash64("text"))
    return documents.join(held, key == F.col("_held"), "left_anti")
