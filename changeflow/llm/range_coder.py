"""Compress token ids with a context-mixing range coder, many blocks at a time.

The probability of the next id mixes three predictions: order 0, how often ids
occur in the segment; order 1 and order 2, the id that followed the last one or
two ids before, trusted more each time it comes true. All but the order-0 table
is learnt while coding and starts afresh in each block, so blocks decode on
their own. Blocks stand side by side in numpy arrays and advance together, one
id at a step.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
_SLOTS = 512
_SHARE_BITS = 6
#: Parts of 64 given to an order-1 and an order-2 prediction, by how often it held in a row.
_TRUST = np.array([[1, 6, 14, 22], [1, 12, 28, 38]], np.uint64)
_U = np.uint64


class CorruptBlock(ValueError):
    """A block's ids do not have the checksum stored with it."""


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their order-0 weights, at least 1 each, which sum to a power of two."""
    values, counts = np.unique(ids, return_counts=True)
    size = 1 << max(18, int(len(values)).bit_length() + 2)
    weights = 1 + counts * (size - len(values)) // max(len(ids), 1)
    if len(weights):
        weights[weights.argmax()] += size - weights.sum()
    return values.astype(np.uint32), weights.astype(np.uint32)


class _Mixer:
    """Order-0 to order-2 predictions for blocks that advance together; ids are given as ranks in the segment's table."""

    def __init__(self, weights: np.ndarray, blocks: int):
        self.weight = weights.astype(np.uint64)
        self.start = np.cumsum(self.weight) - self.weight
        self.scale = _U(int(self.weight.sum()))
        self.total_bits = int(self.scale).bit_length() - 1 + _SHARE_BITS
        self.home = np.arange(blocks) * _SLOTS
        # For each context: the id that followed it, times 4, and how often that held in a row.
        self.cells = np.zeros((2, blocks * _SLOTS), np.int32)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        one = self.last * 0x9E3779B1
        self.at = [self.home + ((x >> 15) & (_SLOTS - 1)) for x in (one, one + self.before * 0x85EBCA77)]
        self.cell = [cells.take(at) for cells, at in zip(self.cells, self.at)]
        self.guess = [cell >> 2 for cell in self.cell]
        self.held = [cell & 3 for cell in self.cell]
        parts = [table[held] for table, held in zip(_TRUST, self.held)]
        self.rest = _U(1 << _SHARE_BITS) - parts[0] - parts[1]
        self.bonus = [p * self.scale for p in parts]

    def span(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' shares of the range start, and how long they are."""
        start, size = self.start[ranks] * self.rest, self.weight[ranks] * self.rest
        for guess, bonus in zip(self.guess, self.bonus):
            start += bonus * (ranks > guess)
            size += bonus * (ranks == guess)
        return start, size

    def update(self, ranks: np.ndarray) -> None:
        for k in (0, 1):
            cell, held = self.cell[k], self.held[k]
            self.cells[k][self.at[k]] = np.where(self.guess[k] == ranks, cell + (held < 3), np.where(held > 0, cell - 1, ranks << 2))
        self.before, self.last = self.last, ranks


def encode(ids: np.ndarray, values: np.ndarray, weights: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Blocks of BLOCK_IDS ids (the last may be shorter) and the CRC-32 of each block's ids."""
    if not len(ids):
        return [], []
    blocks, steps = -(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids))
    checks = [zlib.crc32(ids[i:i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    ranks = np.zeros((steps, blocks), np.int32)
    for i in range(blocks):
        own = ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]
        ranks[:len(own), i] = np.searchsorted(values, own)
    mixer = _Mixer(weights, blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, n = np.zeros((blocks, steps * (mixer.total_bits + 1) // 32 + 4), np.uint32), np.zeros(blocks, np.int64)
    for step in ranks:
        step = step.astype(np.int64)
        mixer.predict()
        start, size = mixer.span(step)
        unit = width >> _U(mixer.total_bits)
        moved = low + unit * start
        over = np.flatnonzero(moved < low)
        place = n[over] - 1
        while len(over):  # carry into what is written already
            out[over, place] += np.uint32(1)
            more = out[over, place] == 0
            over, place = over[more], place[more] - 1
        low, width = moved, unit * size
        full = np.flatnonzero(width < _U(1 << 32))
        if len(full):
            out[full, n[full]] = low[full] >> _U(32)
            n[full] += 1
            low[full] <<= _U(32)
            width[full] <<= _U(32)
        mixer.update(step)
    rows = np.arange(blocks)
    # A last carry-free value inside the final range.
    out[rows, n], out[rows, n + 1] = low >> _U(32), low & _U(0xFFFFFFFF)
    return [out[i, :n[i] + 2].astype("<u4").tobytes() for i in range(blocks)], checks


def decode(blocks: list[bytes], checks: list[int], n_ids: int, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The ids behind some of a segment's blocks; n_ids is how many they hold, all but the last being full."""
    if not blocks:
        return np.zeros(0, np.uint32)
    steps = min(BLOCK_IDS, n_ids)
    longest = max(map(len, blocks)) // 4
    data = np.zeros((len(blocks), longest + steps), np.uint32)
    for row, block in zip(data, blocks):
        row[:len(block) // 4] = np.frombuffer(block, "<u4")
    mixer = _Mixer(weights, len(blocks))
    rank_at = np.repeat(np.arange(len(weights)), weights)
    rows, n = np.arange(len(blocks)), np.full(len(blocks), 2)
    code = data[:, 0].astype(np.uint64) << _U(32) | data[:, 1]
    width = np.full(len(blocks), 2**64 - 1, np.uint64)
    ranks = np.zeros((steps, len(blocks)), np.int32)
    for step in range(steps):
        mixer.predict()
        unit = width >> _U(mixer.total_bits)
        at = np.minimum(code // unit, _U((1 << mixer.total_bits) - 1))
        plain, found = at.copy(), np.full(len(blocks), -1)
        for guess, bonus in zip(mixer.guess, mixer.bonus):
            start, size = mixer.span(guess)
            found = np.where((at >= start) & (at - start < size), guess, found)
            plain -= bonus * ((at >= start + size) & (bonus > 0))
        known = found >= 0
        plain[known] = 0
        rank = np.where(known, found, rank_at[(plain // mixer.rest).astype(np.int64)])
        start, size = mixer.span(rank)
        code, width = code - unit * start, unit * size
        full = np.flatnonzero(width < _U(1 << 32))
        if len(full):
            code[full] = code[full] << _U(32) | data[full, n[full]]
            n[full] += 1
            width[full] <<= _U(32)
        mixer.update(rank)
        ranks[step] = rank
    ids = values[ranks.T.ravel()[:n_ids]]
    for i, check in enumerate(checks):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].astype("<u4").tobytes()) != check:
            raise CorruptBlock(f"block {i} is damaged")
    return ids
