"""Remove passages that repeat within or across documents.

Every run of consecutive sentences with enough words is hashed; long sentences
count as several, cut at words that their neighbours determine. Of the places
where a run stands, the first one (in the smallest doc_id, then the earliest)
keeps its text; elsewhere all sentences that the run covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from . import words as W
from .classes import ids_to_join

#: A run is the shortest one from its first sentence on, or back from its last, that has so many words.
WORDS = 20
#: Longer sentences are cut. A repeated stretch of over 50 words loses at most 15 at either end to sentences
#: that run on into other text or to cuts that depend on it, so what is left always holds a run.
LONGEST = 15


def runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last (exclusive) sentence of every run; and the sentences' offsets and byte starts."""
    hashes, words, offsets, starts = W.passages(data, at, LONGEST, W.least_nearby)
    total = np.concatenate([[0], np.cumsum(words)])
    text = np.repeat(np.arange(len(at) - 1), np.diff(offsets))
    each = np.arange(len(hashes))
    last = np.searchsorted(total, total[:-1] + WORDS)
    onwards = last <= offsets[text + 1]
    first = np.searchsorted(total, total[1:] - WORDS, "right") - 1
    back = first >= offsets[text]
    spans = np.unique(np.concatenate([each[onwards] * (len(hashes) + 1) + last[onwards], first[back] * (len(hashes) + 1) + each[back] + 1]))
    first, last = np.divmod(spans, len(hashes) + 1)
    return W.span_hashes(hashes, first, last), first, last, offsets, starts


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.groups(batches, "text"):
        hashes, first, _, offsets, _ = runs(*W.flat_bytes(batch.column("text")))
        text = np.searchsorted(offsets, first, "right") - 1
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(hashes[fresh].view(np.int64)), batch.column("doc_id").take(pa.array(text[fresh]))], names=["run", "doc_id"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.groups(batches, "text"):
        data, at = W.flat_bytes(batch.column("text"))
        hashes, first, last, offsets, starts = runs(data, at)
        firsts = np.searchsorted(first, offsets)
        texts, removed, counts = [], [], []
        for k, elsewhere in enumerate(batch.column("elsewhere").to_pylist()):
            own = slice(firsts[k], firsts[k + 1])
            gone = np.isin(hashes[own].view(np.int64), np.array(elsewhere or [], np.int64))
            if gone.size:
                again = np.ones(gone.size, bool)
                again[np.unique(hashes[own], return_index=True)[1]] = False
                gone |= again
            n = offsets[k + 1] - offsets[k]
            cover = np.zeros(n + 1, np.int64)
            np.add.at(cover, first[own][gone] - offsets[k], 1)
            np.add.at(cover, last[own][gone] - offsets[k], -1)
            covered = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
            raw = data[at[k]:at[k + 1]]
            edges = np.append(starts[offsets[k]:offsets[k + 1]] - at[k], len(raw))
            change = np.flatnonzero(covered[1:] != covered[:-1])
            spans = edges[change].reshape(-1, 2)
            keep = np.ones(len(raw), bool)
            for a, b in spans:
                keep[a:b] = False
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)]) if len(spans) else np.zeros(1, int)
            texts.append(raw[keep].tobytes().decode())
            removed.append([{"start": int(characters[a]), "end": int(characters[b])} for a, b in spans])
            counts.append(int(covered.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                          pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                         names=["doc_id", "text", "n_removed", "removed"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row (doc_id, text, n_removed, removed) for each row of documents.

    `text` is what is left, `n_removed` the number of sentences or parts of long ones removed, and
    `removed` their spans in the whole text, in characters. Rows that repeat a
    doc_id count as one document and are cut alike. In a row with a null doc_id
    only repeats within the text itself are removed. A null text counts as
    empty, and other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(documents.where("doc_id is not null").mapInArrow(_distinct_runs, "run long, doc_id long"), "runs")
    shared = found.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("run", "first")
    shared = ids_to_join(shared, materialize)
    elsewhere = found.join(shared, "run").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("run").alias("elsewhere"))
    return documents.join(elsewhere, "doc_id", "left").mapInArrow(_cut, "doc_id long, text string, n_removed long, removed array<struct<start: long, end: long>>")
