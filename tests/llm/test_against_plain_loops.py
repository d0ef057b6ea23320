"""Url rules and credentials against plain loops over random inputs."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from changeflow.llm import queries, url_rules


def plain_verdict(url: str | None, rules: dict[str, str]) -> tuple[str | None, str]:
    """The longest rule that fits; of equally long ones, that with the longer host."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule in rules:
        own, slash, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            fits.append(rule)
    best = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
    return best, rules.get(best, "allow")


def random_urls(n: int) -> list[str | None]:
    rng = random.Random(3)
    names = [f"site{k}" for k in range(40)]

    def one() -> str:
        host = ".".join([*rng.sample(["www", "News", "a"], rng.randrange(3)), rng.choice(names), rng.choice(["com", "org", "NET"])])
        path = "".join("/" + rng.choice(["en", "de", "x", "shop"]) for _ in range(rng.randrange(4)))
        return rng.choice(["http://", "https://", ""]) + host + path + rng.choice(["", "/", "?q=/en/", "#top", "/é"])
    return [None, "", "://", *(one() for _ in range(n))]


def test_verdicts_equal_a_plain_search(spark):
    urls, rng = random_urls(1500), random.Random(4)
    rules = {f"site{k}.{end}/{path}": rng.choice(["block", "allow"]) for k in range(40) for end in ("com", "org", "net")
             for path in ("", "en/", "de", "shop/x") if rng.random() < 0.6}
    rules |= {"com/": "block", "org/en/": "block"}
    rows = url_rules.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {k: plain_verdict(url, rules) for k, url in enumerate(urls)}


def test_a_cascade_of_several_levels_is_exact(spark):
    universe = spark.range(20_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b"))
    listed = spark.range(0, 20_000, 7).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b"))
    filters = url_rules.cascade(listed, universe)
    keys = universe.toPandas()
    passed, through = [0] * len(keys), range(len(keys))
    for one in filters:
        held = one.holds(keys.a.to_numpy()[list(through)], keys.b.to_numpy()[list(through)])
        through = [k for k, ok in zip(through, held) if ok]
        for k in through:
            passed[k] += 1
    expected = {tuple(r) for r in listed.collect()}
    assert len(filters) > 2
    assert {pair for pair, n in zip(zip(keys.a, keys.b), passed) if n % 2} == expected


PATTERNS = [("assign", r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[aA][pP][iI]_?[kK][eE][yY]|[tT][oO][kK][eE][nN])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
            ("access", "AKIA[A-Z0-9]+", 20, 0), ("hex", "[0-9a-f]+", 24, 0)]


def plain_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Every kind searched from each position in turn, going on after a match, kept or not."""
    found = []
    for rank, (kind, pattern, least, group) in enumerate(PATTERNS):
        at = 0
        while at < len(text):
            match = re.compile(pattern).match(text, at)
            if match and len(match[group]) >= least:
                found.append((at, rank, kind, match.end()))
            at = match.end() if match else at + 1
    return sorted(found)


def test_credentials_equal_a_plain_search(spark, scratch):
    # All of these credentials are made up for the test.
    rng = random.Random(5)
    pieces = ["password", "passWD", "Secret", "token", "API_KEY", "apikey", "\"", "'", " ", "  ", ":", "=", "==", "abc", "hunter22", "AKIA", "AKIA" + "B7" * 8,
              "AKIAAKIA", "0f" * 6, "deadbeef", "ſecret", "é", "\n", "token=token=abcdef", "user: anna", "x" * 5]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(800))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.credential_report(spark, scratch).collect()}
    for k, text in enumerate(texts):
        spans = plain_spans(text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert [rows[k].n_assign, rows[k].n_access, rows[k].n_hex] == counts, text
        assert rows[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert set(filter(None, listed.split(","))) <= set(rows[k].spans.split(",")), text
