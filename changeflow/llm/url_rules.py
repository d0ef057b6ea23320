"""Judge urls by rules, looked up in cascades of Bloom filters.

A Bloom filter that holds the listed keys also lets some others through. The
cascade's next filter holds exactly those of the corpus's keys that were let
through wrongly, the one after it the listed keys that this one catches by
mistake, and so on until nothing is left. The number of filters that a key
passes then tells whether it is listed, without error for every key of the
corpus, and urls are judged without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.common import materialize
from . import words as W

#: Cascades are sent to every executor, so a larger one is refused.
LARGEST_BYTES = 1 << 29
_PAGE_BITS = 8 * 4096
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomFilter:
    """A bit array in which every key sets `hashes` bits."""

    level: int
    hashes: int
    pages: int
    bits: np.ndarray | None = None

    def places(self, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
        a, b = W.mix(a.view(np.uint64) + np.uint64(self.level)), b.view(np.uint64) | np.uint64(1)
        return [W.mix(a + np.uint64(k) * b) % np.uint64(self.pages * _PAGE_BITS) for k in range(self.hashes)]

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.ones(len(a), bool)
        for place in self.places(a, b):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def _filled(keys: DataFrame, level: int, n: int, wrong: float) -> BloomFilter:
    """A filter of the n keys (a, b), with a share `wrong` of others let through; tasks fill pages that Spark merges."""
    hashes = max(1, math.ceil(-math.log2(wrong)))
    own = BloomFilter(level, hashes, math.ceil(n * hashes / math.log(2) / _PAGE_BITS) or 1)
    if own.pages * _PAGE_BITS // 8 > LARGEST_BYTES:
        raise ValueError(f"{n} keys need a filter of more than {LARGEST_BYTES} bytes; split the list")

    @F.arrow_udf("array<long>")
    def places(a: pa.Array, b: pa.Array) -> pa.Array:
        found = np.stack(own.places(a.to_numpy(), b.to_numpy()), axis=1).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1, dtype=np.int32) * hashes), pa.array(found.ravel()))

    place = F.col("place") + 1
    pages = (keys.select(F.explode(places("a", "b")).alias("place"))
             .groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    own.bits = np.zeros(own.pages * _PAGE_BITS // 8, np.uint8)
    for page, bits in pages.toLocalIterator():
        own.bits[(page - 1) * 4096:page * 4096] = np.frombuffer(bits, np.uint8)
    return own


def cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that together tell listed keys from all others in the universe; both are distinct keys (a, b)."""
    inside, outside = listed, universe.join(listed, ["a", "b"], "left_anti")
    n, others = inside.count(), outside.count()
    filters: list[BloomFilter] = []
    wrong = min(0.5, max(n, 1) * math.sqrt(0.5) / max(others, 1))
    while n:
        filters.append(_filled(inside, len(filters), n, wrong))
        sent = listed.sparkSession.sparkContext.broadcast(filters[-1])

        @F.arrow_udf("boolean")
        def holds(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(sent.value.holds(a.to_numpy(), b.to_numpy()))

        inside, outside = materialize(outside.where(holds("a", "b")), "keys"), inside
        n, wrong = inside.count(), 0.5
    return filters


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null and for a url without ://."""
    url = F.col(url) if isinstance(url, str) else url
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _CAPITALS, _SMALL), F.regexp_extract(text, parts, 2)


def judged(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to pages.

    `rules` maps host/path-start to a verdict, such as {"example.com/ads/":
    "block"}. A rule fits its host and all subdomains when the url's path
    starts with the rule's. The longest rule that fits wins; of two equally
    long ones, that with the longer host. Where none fits, rule is null and the
    verdict is `otherwise`. Rows stay as they are, repeated ones too; input
    columns with the names of added ones are replaced.
    """
    spark = pages.sparkSession
    host, path = url_parts(url)
    pages = pages.withColumns({"host": host, "path": path})
    lengths = sorted({len(rule) - len(rule.split("/")[0]) for rule in rules})
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.char_length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    # Every rule that could fit a url, as text: each end of the host with each start of the path.
    keys = F.flatten(F.transform(ends, lambda end: F.transform(starts, lambda start: F.concat(end, start)))) if rules else F.array().cast("array<string>")
    hashed = lambda key: (F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b"))
    universe = materialize(pages.select(F.explode(keys).alias("key")).select(*hashed("key")).distinct(), "keys")
    cascades = {}
    for verdict in sorted(set(rules.values())):
        own = spark.createDataFrame([(rule,) for rule, given in rules.items() if given == verdict], "key string")
        cascades[verdict] = cascade(own.select(*hashed("key")).distinct(), universe)
    sent = spark.sparkContext.broadcast(cascades)

    kept = [c for c in pages.columns if c not in ("rule", "verdict")]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, x, y, longest = (column.flatten() for column in batch.columns[-4:])
            x, y, longest = (column.to_numpy(zero_copy_only=False) for column in (x, y, longest))
            given = np.full(len(x), None, object)
            for verdict, filters in sent.value.items():
                passing, passed = np.arange(len(x)), np.zeros(len(x), int)
                for own in filters:
                    passing = passing[own.holds(x[passing], y[passing])]
                    passed[passing] += 1
                given[passed % 2 == 1] = verdict
            row = np.repeat(np.arange(batch.num_rows), batch.columns[-4].value_lengths().to_numpy(zero_copy_only=False))
            fits = np.flatnonzero(np.not_equal(given, None))
            fits = fits[np.argsort(longest[fits], kind="stable")]
            at, verdict = np.full(batch.num_rows, -1), np.full(batch.num_rows, otherwise, object)
            at[row[fits]], verdict[row[fits]] = fits, given[fits]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], keys.take(pa.array(at, mask=at < 0)).cast(pa.string()), pa.array(verdict, pa.string())],
                                             names=[*kept, "rule", "verdict"])

    length = F.transform(keys, lambda k: F.char_length(k).cast("long") * 2**20 + F.instr(k, "/"))
    asked = pages.select(*kept, keys, F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(k, F.lit(1))), length)
    schema = T.StructType([*pages.select(*kept).schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return asked.toDF(*kept, "_keys", "_a", "_b", "_length").mapInArrow(verdicts, schema)
