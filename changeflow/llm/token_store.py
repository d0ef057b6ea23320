"""Store documents as compressed token ids, and read them back.

A store is a Parquet table of segments. Each holds the ids of whole documents
in ascending doc_id order, cut into blocks that are compressed and checksummed
on their own (see `range_coder`), with the documents' ids and lengths beside
them. Spark commits the files, so a lost executor leaves no half-written part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import range_coder
from . import words as W
from .scratch import small_batches

#: So many new words are encoded at once: the tokenizer needs a hundred times the memory of its text.
WORDS_AT_ONCE = 2000
#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 1 << 21
SEGMENT = ("part int, segment int, doc_ids array<long>, lengths array<long>, ids binary, weights binary, "
           "blocks array<binary>, checksums array<long>")


class TextEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer cuts texts at every space that a non-space follows before it
    merges anything, so a text's ids are those of its words (each with the
    space before it) in a row. Texts where white space stands before a space
    are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int | None, remember: int = 300_000):
        self.tokenizer, self.end, self.remember = tokenizer, end_id, remember
        self.by_word = tokenizer.normalizer is None and "ByteLevel(add_prefix_space=False" in repr(tokenizer.pre_tokenizer)
        self.bytes = np.array([len(tokenizer.id_to_token(k) or "") for k in range(tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: set[str]) -> None:
        # Words that start with a space can be encoded in a row; the ids' lengths in bytes tell them apart again.
        inner, first = [w for w in words if w[:1] == " "], [w for w in words if w[:1] != " "]
        words = inner + first
        ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))
        texts = ["".join(inner[k:k + WORDS_AT_ONCE]) for k in range(0, len(inner), WORDS_AT_ONCE)] + first
        ids = np.concatenate([np.array(e.ids, np.uint32) for text in texts for e in self.tokenizer.encode_batch_fast([text], add_special_tokens=False)])
        stops = np.searchsorted(np.cumsum(self.bytes[ids]), ends, "right")
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + stops])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id after it, and the length of each."""
        tail = [] if self.end is None else [self.end]
        parts: list[np.ndarray | None] = [None] * len(texts)
        split: dict[int, list[str]] = {}
        for k, text in enumerate(texts):
            text = text or ""
            words = text.replace(" ", "\0 ").split("\0") if self.by_word and "\0" not in text else [" "]
            # A word that ends in white space would have been cut elsewhere in the whole text.
            if any(map(str.isspace, map(_last, words[:-1]))) or words == [" "] or "<|" in text:
                parts[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids + tail, np.uint32)
            else:
                split[k] = words
        if len(self.known) > self.remember:
            self._forget()
        fresh = set().union(*split.values()).difference(self.known)
        if fresh:
            self._learn(fresh)
        for k, words in split.items():
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
            ends = np.cumsum(lengths)
            ids = self.pool[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]
            parts[k] = np.append(ids, np.array(tail, np.uint32))
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.fromiter(map(len, parts), np.int64, len(parts))


def _last(word: str) -> str:
    return word[-1:]


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 2) -> None:
    """Encode every text and write the store to a new folder.

    A null text counts as empty and holds the end id alone. Rows with a null
    doc_id come first; rows that repeat a doc_id are all stored, in the order
    of their texts. Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, segment = TaskContext.get().partitionId(), 0
        encoder = TextEncoder(Tokenizer.from_str(definition.value), end_id)
        doc_ids, lengths, ids = [], [], []

        def close() -> pa.RecordBatch:
            every = np.concatenate(ids)
            values, weights = range_coder.frequencies(every)
            blocks, checks = range_coder.encode(every, values, weights)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())), "ids": [values.astype("<u4").tobytes()],
                "weights": [weights.astype("<u4").tobytes()], "blocks": pa.array([blocks], pa.list_(pa.binary())), "checksums": pa.array([checks], pa.list_(pa.int64()))})

        for batch in W.groups(batches, "text"):
            own, length = encoder.encode(batch.column("text").to_pylist())
            doc_ids += batch.column("doc_id").to_pylist()
            lengths.append(length)
            ids.append(own)
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield close()
                doc_ids, lengths, ids, segment = [], [], [], segment + 1
                pa.default_memory_pool().release_unused()
        if ids and doc_ids:
            yield close()
        pa.default_memory_pool().release_unused()  # the worker process lives on for other tasks

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    with small_batches(spark):
        ordered.mapInArrow(encoded, SEGMENT).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            values, weights = np.frombuffer(row["ids"], "<u4"), np.frombuffer(row["weights"], "<u4")
            yield row, range_coder.decode(row["blocks"], row["checksums"], sum(row["lengths"]), values, weights)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as rows (doc_id, token_ids); damaged blocks raise an error."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _decoded(batches):
            offsets = np.concatenate([[0], np.cumsum(row["lengths"])])
            for a in range(0, len(row["doc_ids"]), 1000):
                edges = offsets[a:a + 1001]
                own = pa.ListArray.from_arrays(pa.array((edges - edges[0]).astype(np.int32)), pa.array(ids[edges[0]:edges[-1]].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][a:a + 1000], pa.int64()), own], names=["doc_id", "token_ids"])

    return spark.read.parquet(path).mapInArrow(documents, "doc_id long, token_ids array<long>")


def stored_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole store back: one row (doc_id, start, n_tokens, ids_crc32) for each document.

    `start` counts the ids of all documents before it in the store; the CRC-32
    is of the document's ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _decoded(batches):
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            data = memoryview(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(np.full(len(ends), row["segment"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts), pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    stored = spark.read.parquet(path)
    segments = stored.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"))
    own = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.withColumn("own", F.coalesce(F.sum("n").over(own), F.lit(0))).join(parts, "part").select("part", "segment", (F.col("before") + F.col("own")).alias("first"))
    return (stored.mapInArrow(documents, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long").join(starts, ["part", "segment"])
            .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
