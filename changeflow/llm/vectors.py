"""Find for each query vector the vectors with the largest inner products, exactly.

Vectors are cut into segments. The mean and the deviation of a segment bound
from below how far two vectors can be apart, and so their inner product from
above. A pair is looked at in few segments first, then in more, and its inner
product is computed only if no bound has shown that it can't be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize
from .scratch import scratch

#: Number of segments, coarse to fine.
LEVELS = (4, 16, 32)
#: Query vectors that one pass over the data takes along, and vectors that are compared with them at once.
QUERIES, ROWS = 4096, 256


def whole_numbers(vector: str, scale: int) -> Column:
    """The components as whole numbers floor(scale * x); null for a vector with a missing or infinite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("long")))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; short ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width or 1, int(sizes.max(initial=0)))), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted so that distances of summaries never exceed those of the vectors.

    Summaries are as long as their vectors, so an inner product of summaries is
    never less than that of the vectors either.
    """
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:]) if b > a]
    root = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.column_stack([p.mean(axis=1) for p in parts]) * root, np.column_stack([p.std(axis=1) for p in parts]) * root])


class Best:
    """The k best (score, ids) found so far for each query; equal scores go by their smallest id."""

    def __init__(self, queries: int, k: int):
        self.k, self.query, self.score, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, k), np.int64)
        self.least = np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = np.append(self.query, query), np.append(self.score, score), np.vstack([self.ids, ids])
        order = np.lexsort((ids[:, 0], -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        self.query, self.score, self.ids = (x[rank < self.k] for x in (query, score, ids))


def survivors(queries: list[np.ndarray], rows: list[np.ndarray], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) whose bound reaches the query's least score at every level."""
    query, row = np.nonzero(queries[0] @ rows[0].T >= least[:, None])
    for q, r in zip(queries[1:], rows[1:]):
        reached = np.einsum("ij,ij->i", q[query], r[row]) >= least[query]
        query, row = query[reached], row[reached]
    return query, row


def _search(queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, summaries, width = Best(len(queries), k), [summary(queries, s) for s in LEVELS], queries.shape[1]
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                rows = matrix(batch.column("vector"), width)[:, :width]
                ids = np.full((len(rows), k), np.iinfo(np.int64).max)
                found = matrix(batch.column("ids"))
                ids[:, :found.shape[1]] = np.where(np.arange(found.shape[1]) < np.diff(batch.column("ids").offsets.to_numpy())[:, None], found, ids[:, :found.shape[1]])
                levels = [summary(rows, s) for s in LEVELS]
                for first in range(0, len(queries), ROWS):
                    part = slice(first, first + ROWS)
                    # Bounds are floating-point numbers; a little slack keeps their errors harmless.
                    least = best.least[part] - 1e-9 * np.abs(best.least[part]) - 1.0
                    query, row = survivors([s[part] for s in summaries], levels, least)
                    score = np.einsum("ij,ij->i", queries[part][query], rows[row])
                    good = score >= best.least[part][query]
                    best.add(query[good] + first, score[good], ids[row[good]])
        filled = best.ids != np.iinfo(np.int64).max
        each = filled.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(best.query, each)), pa.array(np.repeat(best.score, each)), pa.array(best.ids[filled])],
                                         names=["query", "score", "vec_id"])
    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each query row of `vectors` (vec_id, embedding) its k best others.

    The score is the inner product of the vectors' components as whole numbers,
    floor(scale * x), in 64 bits. Equal scores go by ascending vec_id.

    Equal vectors are searched for and compared once. Shorter vectors count as ending
    in zeros. Vectors that are null or hold a null or non-finite component take
    no part, nor do rows without an id; rows that repeat an id are one vector if
    they are equal in whole numbers and several otherwise, none of which is compared with its own id. Other columns are ignored.
    """
    with scratch(vectors.sparkSession, "vector-search") as keep:
        rows = keep(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"), whole_numbers("embedding", scale).alias("vector"))
                    .where("vector is not null"), "vectors")
        # A query's own row may be among the best, so one more is looked for.
        most = k + 1
        ahead = Window.partitionBy("vector").orderBy("vec_id")
        classes = keep(rows.withColumn("place", F.dense_rank().over(ahead)).where(F.col("place") <= most)
                       .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "classes")
        asked = rows.where("asks").select("vec_id", "vector").distinct()
        named = keep(asked.select("vector").distinct().withColumn("name", F.xxhash64("vector")), "queries")
        passes = -(-named.count() // QUERIES)
        found = None
        for turn in range(passes):
            part = named.where(F.pmod("name", F.lit(passes)) == turn).toArrow()
            names = part.column("name").combine_chunks()
            best = classes.mapInArrow(_search(matrix(part.column("vector")), most), "query long, score long, vec_id long")
            numbers = vectors.sparkSession.createDataFrame(pa.table({"query": pa.array(np.arange(len(names))), "name": names}))
            best = keep(_ahead(best, "query", most).join(F.broadcast(numbers), "query").select("name", "vec_id", "score"), "best")
            found = best if found is None else found.union(best)
        if found is None:
            found = named.select("name", F.col("name").alias("vec_id"), F.col("name").alias("score"))
        pairs = asked.select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("name")).join(found, "name").where("vec_id <> query_id")
        return materialize(_ahead(pairs, "query_id", k).select("query_id", "rank", "vec_id", "score"), "largest-products")


def _ahead(pairs: DataFrame, query: str, k: int) -> DataFrame:
    """The first k rows of each query, with their rank."""
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
