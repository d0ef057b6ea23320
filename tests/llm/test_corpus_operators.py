"""Each operator against a brute-force version or an exact round trip, on small rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm import (contamination, credentials, mixing, page_text, quality, range_coder, repeats, revisions, token_store, url_rules)
from changeflow.llm import words as W
from changeflow.session import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, class_id string, n string"


def prose(seed: int, n: int) -> str:
    """Invented sentences of invented words."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeioubdklmnrst"), rng.integers(3, 8))) for _ in range(n)]
    return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words))


def documents(spark, texts: dict | list):
    """Rows with the documents' columns and two more that clash with names used inside operators."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "src", None, "x", "y") for i, t in rows], DOCUMENTS)


ODD = [(None, None), (None, "some text here"), (1, None), (2, ""), (3, "…!?"), (4, "x"), (4, "x"), (5, " \n\t "), (6, "long " * 30_000)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_weights(text: str) -> dict:
    w = words(text)
    return {tuple(w[k:k + 5]): len(set(w[k:k + 5])) for k in range(max(len(w) - 4, min(len(w), 1)))}


def plain_likeness(a: dict, b: dict) -> float:
    return sum(a[s] for s in a.keys() & b.keys()) / max(sum((a | b).values()), 1)


def test_benchmark_hits_match_a_plain_search(spark):
    items = [(1, prose(7, 30)), (2, "Short one"), (3, None), (4, "..."), (10, prose(8, 12)), (None, "lost")]
    held = items[0][1]
    texts = {20: prose(9, 50) + " " + held.upper() + " " + held, 21: "a short, ONE!", 22: "a short", 23: None, 24: " ".join(held.split()[:9]), 25: items[4][1], 26: "É " + prose(8, 12)}
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w and item else ():
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    expected = {}
    for doc_id, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected[doc_id] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.benchmark_hits(documents(spark, texts), benchmark).drop("text_hash").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    clean = contamination.without_benchmark_text(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [22, 23, 24]


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, int), np.array([7]), np.tile([3, 1, 2], 4000), rng.integers(0, 50_000, 9000), rng.zipf(1.3, 20_000) % 50_000):
        values, weights = range_coder.frequencies(ids)
        blocks, checks = range_coder.encode(ids, values, weights)
        assert (range_coder.decode(blocks, checks, len(ids), values, weights) == ids).all()
    second = range_coder.decode(blocks[1:2], checks[1:2], range_coder.BLOCK_IDS, values, weights)
    assert (second == ids[range_coder.BLOCK_IDS:2 * range_coder.BLOCK_IDS]).all()
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.decode([blocks[0][:40] + b"\0\1\2\3" + blocks[0][44:]], checks[:1], range_coder.BLOCK_IDS, values, weights)


def test_token_store_holds_what_the_tokenizer_gives(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Two  spaces, a\n line", "tail \n \nodd ", " lead", None, "", "don't\t stop ", prose(3, 200), "ß漢字 🙂 x", "a <|endoftext|> b", "nul\0 byte"]
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, dict(enumerate(texts))), path, file)
    tokenizer, start = Tokenizer.from_file(file), 0
    lengths = {r.doc_id: tuple(r)[1:] for r in token_store.stored_lengths(spark, path).collect()}
    stored = {r.doc_id: r.token_ids for r in token_store.read_tokens(spark, path).collect()}
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert stored[k] == ids
        assert lengths[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_new_words_reach_the_tokenizer_a_few_at_a_time():
    tokenizer, longest = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []

    class Watched:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            longest.append(sum(map(len, texts)))
            return tokenizer.encode_batch_fast(texts, **options)

    text = " ".join(f"word{k}" for k in range(30_000))
    ids, lengths = token_store.TextEncoder(Watched(), 2).encode([text, None])
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2, 2] and lengths.tolist() == [len(ids) - 1, 1]
    assert max(longest) < len(text) / 10


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["a", "x"], 100), (["a", "y"], 1000), (["b", "x"], 1000), (["c", "x"], 500)], "path array<string>, tokens long")
    found = {tuple(r.path): r.budget for r in mixing.leaf_budgets(leaves, 2, [{"c": 0.0}, {}], 1000, 1).collect()}
    assert found == pytest.approx({("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 500, ("c", "x"): 0})


def test_mix_fills_budgets_and_keeps_columns(spark):
    frame = documents(spark, {k: prose(k, 20) for k in range(60)}).withColumn("lang", F.when(F.col("doc_id") < 40, "en").otherwise("de"))
    mixed = mixing.mixed(frame, [F.col("lang")], [{}], epochs=2)
    rows = mixed.collect()
    assert mixed.columns == [*frame.columns, "epoch"] and sorted(map(str, rows)) == sorted(map(str, mixing.mixed(frame, [F.col("lang")], [{}], epochs=2).collect()))
    assert 28 <= sum(r.lang == "en" for r in rows) <= 32 and 28 <= sum(r.lang == "de" for r in rows) <= 33
    assert len({r.doc_id for r in rows if r.lang == "de"}) == 20


def test_model_learns_effects_and_interactions():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    labels = ((features[:, 0] > 0.7) | ((features[:, 1] > 0.5) ^ (features[:, 2] > 0.5))).astype(float)
    model = quality.fit(features[:4000], labels[:4000])
    assert ((model.score(features[4000:]) >= 0.5) == labels[4000:]).mean() > 0.95
    assert (1, 2) in model.pairs
    assert quality.fit(np.zeros((0, 4)), np.zeros(0)).score(features[:2]) == pytest.approx([0.5, 0.5])


def test_quality_on_held_out_documents(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels")]
    rows = quality.scored_documents(*tables).join(tables[1], "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_repeated_passages_are_cut_from_all_but_the_first(spark):
    passage = prose(40, 60)
    texts = {1: prose(41, 80) + ". " + passage + "\n" + prose(42, 50), 2: prose(43, 70) + ".\n" + passage + "\n" + prose(44, 40), 3: prose(45, 90), 4: None}
    rows = {r.doc_id: r for r in repeats.without_repeats(documents(spark, texts)).collect()}
    assert rows[1].text == texts[1] and rows[3].text == texts[3] and rows[4].text == ""
    assert passage.split(". ", 1)[1][:100] not in rows[2].text and prose(43, 70) in rows[2].text and prose(44, 40) in rows[2].text
    kept, at = "", 0
    for span in rows[2].removed:
        kept, at = kept + texts[2][at:span.start], span.end
    assert kept + texts[2][at:] == rows[2].text


@pytest.mark.parametrize("length", [5, 15, 16, 26, 60, 1000])
def test_every_repeated_stretch_of_over_50_words_holds_a_common_run(length):
    rng = np.random.default_rng(length)
    for variety in (2, 10, 5000):
        for _ in range(100):
            # Made-up words; the stretch starts and ends within sentences of the other text.
            before, stretch, after = ([f"w{w}" for w in rng.integers(0, variety, n)] for n in (2 * 40, 51, 2 * 40))
            stop = int(rng.integers(0, length))
            stretch = " ".join(w + "." * (k % length == stop and k < 50) for k, w in enumerate(stretch))
            texts = [" ".join([*(f"{side}{w}" for w in before[k::2]), stretch, *(f"{side}{w}" for w in after[k::2])]) for k, side in enumerate("ab")]
            found = [set(repeats.runs(*W.flat_bytes(pa.array([text])))[0].tolist()) for text in texts]
            assert found[0] & found[1]


def test_fingerprints_recover_the_differing_paragraphs():
    old = [prose(k, 300) for k in range(30)] + ["", "same\nsame\nsame", "?!"]
    new = [t.replace(t.split(". ")[3], "another sentence") for t in old[:20]] + [prose(k + 500, 300) for k in range(10)] + [None, "same\nsame", "?!"]
    a, b = (revisions.digests(pa.array(x, pa.string())) for x in (old, new))
    text, key, side = revisions.differences(a, b)
    for k in range(len(old)):
        x, y = (set(d.keys[d.offsets[k]:d.offsets[k + 1]].tolist()) for d in (a, b))
        assert set(key[(text == k) & (side == 1)].tolist()) == x - y and set(key[(text == k) & (side == -1)].tolist()) == y - x
        assert revisions.likeness(a, b)[k] == pytest.approx(len(x & y) / len(x | y) if x | y else 1)


def test_page_text_drops_template_and_asides(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu {0}</a></nav><article><h1>Head {0}</h1><p class=x>One &amp;\n  <b>two</b> {0}<br>more"
            "<p>a < b {0}<div>Same on all pages</div><div class='comment-list'>first! {0}</div></article><footer>{0}</footer><script>x('<p>no</p>')</script></body>")
    rows = [(k, "http://h.example/" + str(k), page.format(k)) for k in range(4)] + [(8, None, None), (9, "http://one.example/", "<p>Alone</p>loose <!-- no -->text")]
    found = {r.page_id: r.text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{k: f"Head {k}\nOne & two {k} more\na < b {k}" for k in range(4)}, 8: "", 9: "Alone\nloose text"}


def test_constant_notices_go_and_constant_headlines_stay(spark):
    """Paragraphs are aligned one by one, wherever the notice stands among them; copies of a page are no evidence."""
    page = "<article><h1>Weekly news</h1>{}</article>"
    texts = {k: [f"Story {k}.", f"More {k}."] for k in range(4)}
    rows = [(k, "http://h.example/", page.format("".join(f"<p>{t}</p>" for t in [*parts[:k % 3], "All rights reserved.", *parts[k % 3:]]))) for k, parts in texts.items()]
    rows += [(10 + k, "http://copies.example/", page.format("<p>Only story</p>")) for k in range(5)]
    found = {r.page_id: r.text for r in page_text.with_main_text(spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")).collect()}
    assert found == {**{k: "\n".join(["Weekly news", *parts]) for k, parts in texts.items()}, **{10 + k: "Weekly news\nOnly story" for k in range(5)}}
    assert page_text.with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<div class='content-sidebar-wrap'><article>Story</article><div class=sidebar>Links</div></div>", "Story"),
    ("<div class='has-sidebar'><p>Story</p><div class='sidebar-left'>Links</div><div id=ad-300x250>Buy</div></div>", "Story"),
    ("<div class='sidebar wrap'><div><main>Story</main></div></div>", "Story"),
    ("<div><p>Story</p></div><div id=comments><article class=comment>First!</article></div>", "Story"),
    ("<article>Story<div class=related><article>Other</article></div></article>", "Story"),
    ("<p class='share-price'>Story</p><div class='site-footer'>Imprint</div>", "Story"),
])
def test_names_exclude_asides_but_no_wrappers(html, text):
    assert page_text.main_text(html, None, None) == text


def test_depth_of_a_page_has_no_limit():
    html = "<div>" * 20_000 + "<p>deep {}</p>"
    shape = page_text.parse(html).shape()
    assert page_text.align(shape, shape + "<p>") == {k: k for k in range(20_002)}
    assert page_text.main_text(html.format(1), shape, [0]) == "deep 1"


def test_weak_credentials_need_their_counterpart():
    # All of these credentials are made up for the test.
    key = "Ab3" + "dEfGh1" * 6 + "Z"
    kinds = lambda text: [kind for _, kind, _ in credentials.find_spans(text)]
    assert kinds("password = hunter22 token: abc PASSWD:'1234567'") == ["assign", "assign"]
    assert kinds(f"{key}") == [] and kinds("user: anna") == [] and kinds("see https://db.example:99/x") == []
    assert kinds(f"user: anna then {key} at https://db.example") == ["login", "key", "endpoint"]
    assert kinds(f"user: anna {'word ' * 60} {key}") == []
    assert kinds("AKIA" + "A1" * 8 + " " + "0f" * 12) == ["access", "hex"]
    assert credentials.redacted("x token=abcdef y", credentials.find_spans("x token=abcdef y")) == "x [assign] y"


def test_longest_url_rule_wins(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/": "block", "a.org/x": "allow"}
    urls = ["HTTP://Example.NET/en/1?q#f", "http://x.net/", "http://x.net", "http://notexample.net/en/", "ftp://b.a.org/xyz", "http://a.org/y", "http://free.com/net/", None, "a.net/", "http://x.net/", ""]
    rows = url_rules.judged(spark.createDataFrame([(k, url, "z") for k, url in enumerate(urls)], "page_id long, url string, rule string"), rules).collect()
    assert [(r.rule, r.verdict) for r in sorted(rows)] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("net/", "block"), ("a.org/x", "allow"), ("org/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), ("net/", "block"), (None, "allow")]
