"""Rearrange texts for fill-in-the-middle training: prefix, suffix and middle change places.

Cuts fall between tokens, a token being a word with the white space before it,
or the white space at the end of a text. Texts are cut into chunks where a
rolling hash of the last bytes says so, hence passages that texts share become
equal chunks. The places where words end in a chunk are found once and kept under the chunk's
content; adding up the chunks' counts tells how many tokens a text has and in
which chunk a cut lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words as W

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes that the rolling hash covers, and how many of its bits must be zero at a chunk's end (chunks of about 1 kB).
WINDOW, ZERO_BITS = 16, 10
#: Chunks are kept until their contents add up to so many bytes; then the collection starts anew.
REMEMBERED_BYTES = 16 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = W.mix(np.arange(1, 257, dtype=np.uint64))


def chunk_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where chunks start; every non-empty text starts a chunk, and `at` holds the texts' offsets."""
    if not len(data):
        return np.zeros(0, np.int64)
    rolling = W.span_hashes(_CODE[data], np.arange(len(data) - WINDOW + 1), np.arange(WINDOW, len(data) + 1))
    ends = np.flatnonzero(rolling >> np.uint64(64 - ZERO_BITS) == 0) + WINDOW
    starts = np.union1d(ends, at[:-1])
    return starts[starts < len(data)]


class WordEnds:
    """For each chunk the places, after its first byte, where white space follows a word."""

    def __init__(self, most_bytes: int = REMEMBERED_BYTES):
        self.known: dict[bytes, np.ndarray] = {}
        self.size, self.most_bytes = 0, most_bytes

    def of(self, chunk: bytes) -> np.ndarray:
        ends = self.known.get(chunk)
        if ends is None:
            space = _SPACE[np.frombuffer(chunk, np.uint8)]
            ends = np.flatnonzero(space[1:] & ~space[:-1]).astype(np.int32) + 1
            self.size += len(chunk)
            if self.size > self.most_bytes:
                self.known, self.size = {}, len(chunk)
            self.known[chunk] = ends
        return ends


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def _rearrange(seed: int, share: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordEnds()
        for batch in W.groups(batches, "text"):
            data, at = W.flat_bytes(batch.column("text"))
            starts = chunk_starts(data, at)
            stops = np.append(starts[1:], len(data))
            whole = data.tobytes()
            ends = [memory.of(whole[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
            # A word may also end just where a chunk starts, unless a text starts there.
            between = _SPACE[data[starts]] & ~_SPACE[data[starts - 1]] & ~np.isin(starts, at)
            total = np.append(0, np.cumsum(np.fromiter(map(len, ends), np.int64, len(ends)) + between))
            before = total[np.searchsorted(starts, at)]

            def cut(text: int, tokens: int, n: int) -> int:
                if tokens in (0, n):
                    return int(at[text + bool(tokens)])
                rank = before[text] + tokens
                chunk = int(np.searchsorted(total, rank)) - 1
                within = int(rank - total[chunk] - between[chunk])
                return int(starts[chunk] + (ends[chunk][within - 1] if within else 0))

            rows = []
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                a, b = int(at[k]), int(at[k + 1])
                n = int(before[k + 1] - before[k]) + (b > a)
                text, (first, second, chosen, order) = whole[a:b], _draws(seed, doc_id)
                if not text or chosen % 100 >= share or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc_id, n, "plain", None, None, text.decode()))
                    continue
                low, high = (cut(k, t, n) for t in sorted((first % (n + 1), second % (n + 1))))
                prefix, middle, suffix = whole[a:low].decode(), whole[low:high].decode(), whole[high:b].decode()
                form = "spm" if order % 100 < suffix_first else "psm"
                leading = [SUFFIX, suffix, PREFIX, prefix] if form == "spm" else [PREFIX, prefix, SUFFIX, suffix]
                rows.append((doc_id, n, form, len(prefix), len(middle), "".join([*leading, MIDDLE, middle])))
            columns = zip(*rows)
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def rearranged(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row (doc_id, n, form, prefix_chars, middle_chars, output) for each row of `documents`.

    `share` percent of the texts are rearranged, and `suffix_first` percent of
    those start with the suffix (form spm), the others with the prefix (psm).
    The seed and the doc_id alone decide which, and where the two cuts fall
    among the text's `n` tokens; rows that repeat a doc_id are decided alike.

    A null text counts as empty. Empty texts and texts that hold one of the
    marks stay as they are (form plain, lengths null), so `original` always
    gives the text back. A null doc_id is an id of its own; columns other than
    doc_id and text are ignored.
    """
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_rearrange(seed, share, suffix_first),
                        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"))


def original(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    part = F.split(F.col(output), "<[PSM]>", -1)
    places = {"spm": (2, 3, 1), "psm": (1, 3, 2)}
    joined = {name: F.concat(*[F.get(part, F.lit(k)) for k in order]) for name, order in places.items()}
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "spm", joined["spm"]).otherwise(joined["psm"])
