"""Ranked search, vector search and infilling against plain loops over small rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from changeflow.llm import infilling, lexical, vectors
from tests.llm.test_corpus_operators import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list, queries: dict, k: int) -> list:
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total = sum(sum(b.values()) for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    weight = lambda w: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[w] + 1)))
    out = []
    for item, text in queries.items():
        scores = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * len(bags) // total
            score = sum(weight(w) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in terms(text) if w in bag)
            scores += [(-score, i)] * (score > 0)
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_ranked_search_equals_a_loop_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical, "CELLS", 2000)
    docs = [(100 + k, prose(k % 30, 20 + k % 7) if k % 3 else prose(5, 12)) for k in range(150)] + ODD
    queries = {"a": prose(5, 30), "b": prose(7, 8) + " " + prose(7, 3), "c": "", "d": "nowhere", "e": None, "f": "LONG x X ü, some"}
    frame = spark.createDataFrame([*queries.items(), (None, "text"), ("a", prose(5, 30))], "item_id string, text string")
    for block in (1 << 20, 150):
        monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
        found = lexical.best_documents(documents(spark, docs), frame, 4)
        assert sorted(map(tuple, found.collect())) == ranked(docs, queries, 4)
    assert lexical.best_documents(documents(spark, {}), frame).count() == 0
    assert lexical.best_documents(documents(spark, docs), frame.limit(0)).count() == 0


def test_vector_search_equals_a_loop_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ROWS", 16)
    rng = np.random.default_rng(3)
    rows = {k: rng.normal(size=24).tolist() for k in range(200)}
    rows |= {k: rows[1] for k in range(200, 260)} | {300: None, 310: [1.0, None], 320: [float("nan")] * 24, 330: [float("inf")] * 24, 340: [], 341: [0.5], 350: [-0.0] * 24}
    frame = spark.createDataFrame([(k, v, "x") for k, v in [*rows.items(), (None, rows[2]), (7, rows[7])]], "vec_id long, embedding array<float>, score string")
    usable = {k: [math.floor(256 * float(np.float32(x))) for x in v] for k, v in rows.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (k for k in usable if k % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), k) for k, v in usable.items() if k != q)
        expected += [(q, r + 1, k, -s) for r, (s, k) in enumerate(scores[:5])]
    for queries in (4096, 7):
        monkeypatch.setattr(vectors, "QUERIES", queries)
        found = vectors.largest_products(frame, frame.vec_id % 10 == 0)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vectors.largest_products(frame.limit(0), frame.vec_id % 10 == 0).count() == 0


def test_bounds_never_lie_below_the_product():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(50, 19)) * 100, rng.normal(size=(60, 19)) * 100
    for segments in (1, 4, 16, 32):
        assert (vectors.summary(a, segments) @ vectors.summary(b, segments).T >= a @ b.T - 1e-6).all()


TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def infilled(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if h4 % 100 < 80:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_loop_over_tokens_and_can_be_undone(spark, monkeypatch):
    rng = np.random.default_rng(5)
    odd = ["".join(rng.choice(list("ab é 　\t\n\r語 .<"), rng.integers(0, 40))) for _ in range(400)]
    shared = prose(9, 3000)
    docs = [*ODD, *((10 + k, t) for k, t in enumerate(odd)), *((1000 + k, f"{prose(k, 50)} {shared}  ") for k in range(20)), (2000, "a <P> b"), (2001, "a < P> <M> b")]
    rows = infilling.rearranged(documents(spark, docs)).withColumn("text", infilling.original()).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter(infilled(*d) for d in docs)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t in docs)
    assert infilling.rearranged(documents(spark, {})).count() == 0
    # With chunks of a few bytes, cuts fall on every kind of chunk border.
    monkeypatch.setattr(infilling, "ZERO_BITS", 2)
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": t} for i, t in docs])
    rows = [tuple(r.values()) for part in infilling._rearrange(42, 50, 80)(iter([batch])) for r in part.to_pylist()]
    assert rows == [infilled(*d) for d in docs]


def test_remembered_chunks_stay_bounded():
    memory = infilling.WordEnds(most_bytes=100)
    for k in range(50):
        assert memory.of(f"word {k:03d}  end".encode()).tolist() == [4, 8]
        assert sum(map(len, memory.known)) <= 100
