"""Fingerprint texts so that two fingerprints tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table. Every paragraph's digest is
added to three cells; each cell holds a count, the digests' exclusive-or and
that of their checksums. Subtracting another text's table leaves only the
digests that the two don't share. A cell left with a single digest gives it
away; taking that out of its other cells frees the next. When this gets stuck,
the texts differ in too much for the table, and a larger one is tried.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import words as W

#: Cells in each third of a stored fingerprint.
CELLS = 8


@dataclass
class Digests:
    """The paragraph digests of several texts, one after another; a repeated paragraph has a digest for each time."""

    keys: np.ndarray
    offsets: np.ndarray

    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def some(self, chosen: np.ndarray) -> Digests:
        """Those of the chosen texts only."""
        sizes = np.diff(self.offsets)[chosen]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return Digests(self.keys[np.arange(offsets[-1]) + np.repeat(self.offsets[chosen] - offsets[:-1], sizes)], offsets)


def digests(texts: pa.Array) -> Digests:
    """Digest every paragraph: a line or sentence with the signs around it. Null counts as an empty text, which has none."""
    data, at = W.flat_bytes(texts)
    _, _, offsets, starts = W.passages(data, at)
    # The first passage starts with the text; a text of signs alone is one paragraph.
    starts = starts.copy()
    worded = np.diff(offsets) > 0
    starts[offsets[:-1][worded]] = at[:-1][worded]
    starts = np.sort(np.concatenate([starts, at[:-1][~worded & (np.diff(at) > 0)]]))
    ends = np.append(starts[1:], len(data))
    offsets = np.searchsorted(starts, at)
    keys = W.span_hashes(W.mix(data.astype(np.uint64)), starts, ends)
    text = np.repeat(np.arange(len(at) - 1), np.diff(offsets))
    order = np.lexsort((keys, text))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
    since = np.arange(len(keys)) - np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
    return Digests(W.mix(keys[order] + since.astype(np.uint64)), offsets)


def _places(keys: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """The three cells of each digest, one in each third of its text's table."""
    return np.stack([(text * 3 + k) * size + (W.mix(keys + np.uint64(k + 1)) & np.uint64(size - 1)).astype(np.int64) for k in range(3)])


def tables(found: Digests, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, digests and checksums in the cells of all texts' tables; size is a power of two."""
    n = (len(found.offsets) - 1) * 3 * size
    count, key, check = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for place in _places(found.keys, found.text(), size):
        np.add.at(count, place, 1)
        np.bitwise_xor.at(key, place, found.keys)
        np.bitwise_xor.at(check, place, W.mix(~found.keys))
    return count, key, check


def peel(count: np.ndarray, key: np.ndarray, check: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what subtracted tables hold: (text, digest, side) of each, side being 1 or -1; and which texts came out whole."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    pure = np.flatnonzero(np.abs(count) == 1)
    while len(pure):
        pure = pure[(np.abs(count[pure]) == 1) & (check[pure] == W.mix(~key[pure]))]
        text = pure // (3 * size)
        order = np.lexsort((key[pure], text))
        pure, text = pure[order], text[order]
        fresh = np.ones(len(pure), bool)
        fresh[1:] = (key[pure][1:] != key[pure][:-1]) | (text[1:] != text[:-1])
        text, own, side = text[fresh], key[pure][fresh], count[pure][fresh]
        out.append((text, own, side))
        places = _places(own, text, size)
        for place in places:
            np.subtract.at(count, place, side)
            np.bitwise_xor.at(key, place, own)
            np.bitwise_xor.at(check, place, W.mix(~own))
        pure = np.unique(places)
    left = (count != 0) | (key != 0)
    return *(np.concatenate(x) for x in zip(*out)), ~left.reshape(-1, 3 * size).any(axis=1)


def differences(old: Digests, new: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, digest, side) of every paragraph that only one version has: 1 for the old one, -1 for the new."""
    most = np.diff(old.offsets) + np.diff(new.offsets)
    waiting, size, out = np.arange(len(most)), CELLS, []
    while len(waiting):
        # Tables much too small for two unlike texts are passed over.
        now = waiting[most[waiting] <= 8 * size]
        a, b = tables(old.some(now), size), tables(new.some(now), size)
        text, key, side, whole = peel(a[0] - b[0], a[1] ^ b[1], a[2] ^ b[2], size)
        good = whole[text]
        out.append((now[text[good]], key[good], side[good]))
        waiting, size = np.setdiff1d(waiting, now[whole]), size * 2
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def likeness(old: Digests, new: Digests) -> np.ndarray:
    """The share of both versions' paragraphs that they have in common, from 0 to 1; two empty texts are alike."""
    text, _, side = differences(old, new)
    n = len(old.offsets) - 1
    gone, added = np.bincount(text[side > 0], minlength=n), np.bincount(text[side < 0], minlength=n)
    before = np.diff(old.offsets)
    return np.where(before + added > 0, (before - gone) / np.maximum(before + added, 1), 1.0)


def fingerprint_text(found: Digests) -> list[str]:
    """Each text's smallest table and number of paragraphs, as text; equal texts have equal fingerprints."""
    count, key, check = (x.reshape(-1, 3 * CELLS) for x in tables(found, CELLS))
    return [f"{n}:" + base64.b64encode(c.astype("<u2").tobytes() + k.astype("<u8").tobytes() + s.astype("<u2").tobytes()).decode()
            for n, c, k, s in zip(np.diff(found.offsets), count, key, check)]


def with_fingerprints(rows: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and compare them within each row.

    `texts` names the fingerprint column of each text column that gets one;
    `compared` names the column for the likeness of each pair of text columns.
    Columns that appear in neither stay as they are, and so do repeated rows.
    """
    used = list(dict.fromkeys([*texts, *(c for pair in compared.values() for c in pair)]))
    kept = [c for c in rows.columns if c not in used]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.groups(batches, used[0]):
            found = {c: digests(batch.column(c)) for c in used}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(fingerprint_text(found[c]), pa.string()) for c in texts),
                                              *(pa.array(likeness(found[a], found[b])) for a, b in compared.values())], names=[*kept, *texts.values(), *compared])

    schema = rows.select(*kept).schema
    for name in texts.values():
        schema = schema.add(name, "string")
    for name in compared:
        schema = schema.add(name, "double")
    return rows.select(*kept, *used).mapInArrow(fingerprinted, schema)
