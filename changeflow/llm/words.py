"""Hash the words and word runs of many texts at once, on their UTF-8 bytes.

A word is a run of digits, letters A-Z (folded to lower case) and characters
outside ASCII. All functions take Arrow columns and work on flat numpy arrays
with one offset per text, so a batch of texts costs a fixed number of array
operations. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds memory; one longer text is a group of its own.
GROUP_BYTES = 1 << 19

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[0x41:0x5B] += np.uint64(32)
_CODE = mix(_FOLDED + np.uint64(1))
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the multiplier, or of its inverse, modulo 2^64."""
    if kind not in _powers or len(_powers[kind]) < n:
        base = np.full(max(n, GROUP_BYTES), _MULTIPLIER if kind == "up" else _INVERSE)
        base[0] = 1
        powers = np.multiply.accumulate(base)
        if n > 2 * GROUP_BYTES:
            return powers
        _powers[kind] = powers
    return _powers[kind][:n]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and each text's start (one more offset than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that `column` holds about GROUP_BYTES of text in each."""
    for batch in batches:
        _, offsets = flat_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + GROUP_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of marked bytes; a run never spans two texts."""
    n = len(marked)
    first, last = marked.copy(), marked.copy()
    first[1:] &= ~marked[:-1]
    last[:-1] &= ~marked[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = marked[edges]
    last[edges - 1] = marked[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for every span; equal contents hash equally wherever they stand."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power("up", len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the offsets of each text's words, and the byte position where each word starts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    starts, ends = runs(_LETTER[data], offsets)
    return span_hashes(_CODE[data], starts, ends), np.searchsorted(starts, offsets), starts


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `length` words in each text, with the texts' offsets.

    A text with fewer words, but at least one, has one shingle of all of them.
    """
    counts = np.diff(offsets)
    full = np.maximum(counts - length + 1, (counts > 0).astype(counts.dtype))
    where = np.zeros(len(full) + 1, np.int64)
    np.cumsum(full, out=where[1:])
    text = np.repeat(np.arange(len(full)), full)
    starts = np.arange(where[-1]) - where[text] + offsets[text]
    return span_hashes(words, starts, np.minimum(starts + length, offsets[text + 1])), where


def by_hash(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark about every twelfth word, chosen by its hash alone."""
    return words % np.uint64(12) == 0


def least_nearby(words: np.ndarray, offsets: np.ndarray, window: int = 8) -> np.ndarray:
    """Mark the word with the smallest hash, the first of equals, in every `window` consecutive words of a text.

    So many words never pass without a mark, and whether a word is marked
    depends only on the `window` - 1 words on either side.
    """
    marked = np.zeros(len(words), bool)
    if len(words) >= window:
        start = np.arange(len(words) - window + 1)
        within = start + window <= offsets[np.searchsorted(offsets, start, "right")]
        marked[(start + np.lib.stride_tricks.sliding_window_view(words, window).argmin(axis=1))[within]] = True
    return marked


def passages(data: np.ndarray, at: np.ndarray, longest: int = 25,
             ends: Callable[[np.ndarray, np.ndarray], np.ndarray] = by_hash) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into sentences and lines; return the passages' hashes, word counts, offsets and byte starts.

    A passage ends at a line break or at . ! ? before white space. One of more
    than `longest` words is also cut after the words that `ends` marks by their
    hashes, so equal passages are cut alike wherever they stand. Signs belong to the passage
    before them; a text without words has no passage.
    """
    hashes, offsets, starts = word_hashes(data, at)
    if not len(hashes):
        return hashes, np.zeros(0, np.int64), np.zeros(len(at), np.int64), starts
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    stop = (data == 0x2E) | (data == 0x21) | (data == 0x3F)
    stop[:-1] &= space[1:]
    breaks = np.flatnonzero(stop | (data == 0x0A))
    within = np.searchsorted(breaks, starts)
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = within[1:] != within[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(hashes)]] = True
    first = np.flatnonzero(fresh)
    long = np.repeat(np.diff(np.append(first, len(hashes))) > longest, np.diff(np.append(first, len(hashes))))
    fresh[1:] |= (long & ends(hashes, offsets))[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(hashes))
    return span_hashes(hashes, first, last), last - first, np.searchsorted(first, offsets), starts[first]
