"""Rank documents for queries by the words they share, with BM25 weights in whole numbers.

Only words that occur in a query matter for a score. Restricted to them, many
documents become equal: copies, and short texts above all. Documents with the
same word counts and the same length norm form a class, which is scored once;
the best classes are then expanded into their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize
from . import words as W
from .scratch import scratch

#: Queries are taken in blocks of about so many bytes of text, which bounds what tasks and the driver hold.
BLOCK_BYTES = 1 << 20
#: Classes are scored in groups whose count matrix has about so many cells.
CELLS = 1 << 22


def _bags(vocabulary: np.ndarray):
    """Each text's number of words, and its counts of the vocabulary's words as pairs of 32-bit numbers (word, count)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.groups(batches, "text"):
            hashes, offsets, _ = W.word_hashes(*W.flat_bytes(batch.column("text")))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == hashes)
            text = np.searchsorted(offsets, known, "right") - 1
            pair, count = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            text, word = np.divmod(pair, len(vocabulary))
            flat = np.column_stack([word, count]).astype(np.int32).tobytes()
            at = np.searchsorted(text, np.arange(batch.num_rows + 1)) * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array([flat[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())],
                names=["doc_id", "n", "bag"])
    return run


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and count of every entry."""
    bags = bags.to_pylist()
    pairs = np.frombuffer(b"".join(bags), np.int32).reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags]), pairs[:, 0], pairs[:, 1]


def _holders(size: int):
    """How many of a task's documents hold each word of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(_unpacked(batch.column("bag"))[1], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], names=["word", "df"])
    return run


def _best(weights: np.ndarray, k: int):
    """The k best classes of a task for each query; `weights` has a row for each word and a column for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One word adds less than a million times its weight. Floating-point sums are exact below 2^53.
        exact = weights.astype(np.float64 if weights.sum(axis=0).max(initial=0) * 10**6 < 2**53 else np.int64)
        query, score, first, name = (np.zeros(0, np.int64) for _ in range(4))
        least = np.ones(weights.shape[1], np.int64)
        step = max(1, CELLS // len(weights))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                row, word, count = _unpacked(batch.column("bag"))
                norm = batch.column("norm").to_numpy()[row]
                part = np.zeros((batch.num_rows, len(weights)), exact.dtype)
                part[row, word] = 1_000_000_000 * count // (1000 * count + 8 * norm)
                scores = (part @ exact).astype(np.int64)
                member, column = np.nonzero(scores >= least)
                query = np.append(query, column)
                score = np.append(score, scores[member, column])
                first = np.append(first, batch.column("first").to_numpy()[member])
                name = np.append(name, batch.column("class").to_numpy()[member])
                order = np.lexsort((first, -score, query))
                query, score, first, name = (x[order] for x in (query, score, first, name))
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                least[query[rank == k - 1]] = score[rank == k - 1]
                query, score, first, name = (x[rank < k] for x in (query, score, first, name))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, score, first, name)], names=["query", "score", "first", "class"])
    return run


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): for each query (item_id, text) its k highest-scoring documents.

    A word is a run of digits, letters and characters outside ASCII, A-Z in
    lower case. It weighs floor(1000 ln((2N+2)/(2df+1))), N being the documents
    with words and df those that hold it, and adds its weight times
    10^9 tf div (1000 tf + 8 m), where m is 25 + 75 n N div L for a document of n
    words and L words in all. Words that a query repeats count as often.
    Scores of 0 are left out, and equal scores go by ascending doc_id.

    Null and empty texts have no words. Documents without an id are left out,
    and rows that repeat a doc_id are separate documents. Of queries that
    repeat an item_id the smallest text counts, and those without an id are left out. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    queries = queries.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null")
    with scratch(spark, "ranked-search") as keep:
        queries = keep(queries, "queries")
        blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
        found = None
        for block in range(blocks):
            items = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
            hashes, offsets, _ = W.word_hashes(*W.flat_bytes(items.column("text").combine_chunks()))
            if len(hashes):
                ranked = _ranked(documents, items.column("item_id"), hashes, offsets, k, keep)
                found = ranked if found is None else found.union(ranked)
        if found is None:
            found = queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
        return materialize(found, "ranked-documents")


def _ranked(documents: DataFrame, item_ids: pa.ChunkedArray, hashes: np.ndarray, offsets: np.ndarray, k: int, keep) -> DataFrame:
    spark = documents.sparkSession
    vocabulary, word = np.unique(hashes, return_inverse=True)
    bags = keep(documents.mapInArrow(_bags(vocabulary), "doc_id long, n long, bag binary").where("n > 0"), "bags")
    texts, length = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in bags.mapInArrow(_holders(len(vocabulary)), "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).collect():
        held[row.word] = row.df
    weights = np.zeros((len(vocabulary), len(offsets) - 1), np.int64)
    np.add.at(weights, (word, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))), 1)
    weights *= np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in held])[:, None]

    bags = bags.where(F.octet_length("bag") > 0).select("doc_id", "bag", F.expr(f"25 + (75 * n * {texts}L) div {length}L").alias("norm"))
    # Grouping compares the counts in full; the hash only names a class.
    bags = bags.withColumn("class", F.xxhash64("bag", "norm"))
    classes = keep(bags.groupBy("class", "bag", "norm").agg(F.min("doc_id").alias("first")), "classes")
    ahead = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    best = keep(classes.mapInArrow(_best(weights, k), "query long, score long, first long, class long")
                .withColumn("place", F.row_number().over(ahead)).where(F.col("place") <= k).drop("place"), "best")
    named = F.broadcast(best.select("class", "first").distinct())
    chosen = classes.join(named, ["class", "first"], "left_semi")
    # Only so many documents of a class can be among the best, those with the smallest ids.
    members = (bags.join(named.select("class"), "class", "left_semi")
               .withColumn("place", F.row_number().over(Window.partitionBy("class", "bag", "norm").orderBy("doc_id"))).where(F.col("place") <= k))
    members = members.join(chosen, ["class", "bag", "norm"]).select("class", "first", "doc_id")
    names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(item_ids))), "item_id": item_ids}))
    return (best.join(members, ["class", "first"]).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
            .where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
