"""Score text quality with a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature of a text and one for
each of a few pairs of features. Boosting visits the features in turn and adds
a shallow tree of one feature (later: of one pair) to that feature's table, so
no feature takes credit for another. Scoring adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words as W

FEATURES = ["log_words", "signs", "bars", "exclamations", "capitals", "digits", "word_length", "distinct_words",
            "repeated_neighbours", "repeated_shingles", "marks_per_word", "words_per_line", "short_lines", "spaces"]
#: At most so many labelled rows are used for training; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 6, 150, 0.2
#: Documents scored below this are rejected.
LEAST_SCORE = 0.3


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a null text counts as empty, and an empty one has zeros."""
    data, at = W.flat_bytes(texts)
    hashes, offsets, starts = W.word_hashes(data, at)
    shingles, shingles_at = W.shingle_hashes(hashes, offsets)

    def count(marked: np.ndarray, edges: np.ndarray = at) -> np.ndarray:
        total = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return total[edges[1:]] - total[edges[:-1]]

    def distinct(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        order = np.lexsort((values, text))
        values, text = values[order], text[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
        return count(fresh, edges)

    size, n = np.maximum(np.diff(at), 1), np.diff(offsets)
    letters = count(W._LETTER[data])
    upper, digits = count((data >= 0x41) & (data <= 0x5A)), count((data >= 0x30) & (data <= 0x39))
    spaces, breaks = count(data == 0x20), np.flatnonzero(data == 0x0A)
    lines = count(data == 0x0A) + 1
    marks = count((data == 0x2E) | (data == 0x2C) | (data == 0x3B) | (data == 0x3F))
    bars, exclamations = count(data == 0x7C), count(data == 0x21)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[offsets[:-1][n > 0]] = False
    line_edges = np.unique(np.concatenate([at, breaks]))
    words_in_line = np.diff(np.searchsorted(starts, line_edges))
    short = np.zeros(len(data) + 1, bool)
    short[line_edges[:-1]] = words_in_line < 3
    per_word = np.maximum(n, 1)
    return np.column_stack([
        np.log1p(n), (size - letters - spaces - lines + 1 - marks).clip(0) / size, bars / per_word, exclamations / per_word,
        upper / np.maximum(letters, 1), digits / np.maximum(letters, 1), letters / per_word, distinct(hashes, offsets) / per_word,
        count(again, offsets) / per_word, 1 - distinct(shingles, shingles_at) / np.maximum(np.diff(shingles_at), 1),
        marks / per_word, n / lines, count(short[:-1]) / lines, spaces / size]) * (n > 0)[:, None]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; `score` is the probability of label 1."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)]

    def score(self, features: np.ndarray) -> np.ndarray:
        bins, total = self.bins(features), np.full(len(features), self.start)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[_coarse(bins[i]), _coarse(bins[j])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1)


def _steps(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over one feature's bins: cut where it helps most, then cut each side again."""
    left = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if depth and len(slope) > 1:
        gains = _gain(*left) + _gain(slope.sum() - left[0], weight.sum() - left[1])
        if gains.max() > _gain(slope.sum(), weight.sum()) + 1e-9:
            cut = int(gains.argmax()) + 1
            return np.concatenate([_steps(slope[:cut], weight[:cut], depth - 1), _steps(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1))


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once, and how much it helps."""
    best, tree = -1.0, np.zeros_like(slope)
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    for i in range(len(s) - 1):
        for j in range(len(s) - 1):
            parts = [(t[i, j], t[i, -1] - t[i, j], t[-1, j] - t[i, j], t[-1, -1] - t[i, -1] - t[-1, j] + t[i, j]) for t in (s, w)]
            gain = sum(a * a / (b + 1) for a, b in zip(*parts))
            if gain > best:
                a, b, c, d = (x / (y + 1) for x, y in zip(*parts))
                best, tree = gain, np.block([[np.full((i + 1, j + 1), a), np.full((i + 1, len(s) - j - 1), b)],
                                             [np.full((len(s) - i - 1, j + 1), c), np.full((len(s) - i - 1, len(s) - j - 1), d)]])
    return best, tree


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Train on rows of features and labels 0 or 1; with no rows every score is 0.5."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not len(labels) or labels.min() == labels.max():
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(features), np.full(len(labels), model.start)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for own, table in zip(bins, model.tables):
            slope, weight = (np.bincount(own, x, BINS) for x in pull())
            step = RATE * _steps(slope, weight)
            table += step
            total += step[own]
    coarse = [_coarse(b) for b in bins]
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(bins)), 2)}
    tree = lambda cell: _quarters(*(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in pull()))
    gains = {pair: tree(cell)[0] for pair, cell in cells.items()}
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(ROUNDS // 5):
        for pair, table in model.pairs.items():
            step = RATE * tree(cells[pair])[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_quality(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on labelled documents that aren't held out, TRAINING_ROWS at most.

    Rows without an id, label or document are left out. Only features and
    labels come to the driver, never texts.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
              .where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    # The chosen labels are bounded by TRAINING_ROWS, so they fit on every executor.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", features("text").alias("features")).toPandas()
    rows = rows.iloc[np.lexsort(np.vstack([*rows["features"]]).T)] if len(rows) else rows
    return fit(np.vstack([np.zeros((0, len(FEATURES))), *rows["features"]]), rows["quality"].to_numpy(float))


def quality_score(text: str | Column, model: AdditiveModel) -> Column:
    """The probability, from 0 to 1, that a text is good; null and empty texts get a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [model.score(text_features(part.column("text"))) for part in W.groups(iter([batch]), "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def good_documents(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents whose score reaches `least`, with their columns and repeated rows as they are."""
    return documents.where(quality_score("text", train_quality(documents, labels)) >= least)


def scored_documents(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) for each document; predicted is 1 from a score of `least`."""
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_score("text", train_quality(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
