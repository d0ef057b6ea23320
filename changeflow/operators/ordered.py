"""Order-dependent operators that stay parallel when one key is very hot.

A running total or "previous row" per key is naturally a window partitioned
by the key, which sends all of a key's rows to one task; a key holding a
third of the log would then be a third of the job in one task. These
operators cut each key's history into ranges of the order column (buckets),
run the window inside `(key, bucket)`, and add what the earlier buckets
contribute from a small per-bucket table. The result equals the plain window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_buckets

BUCKET = "_bucket"


#: Pieces of similar row count that an order column is cut into before each gets its equal-width ranges.
PIECES = 32


@dataclass(frozen=True)
class SeqBuckets:
    """Ranges over `[low, high]` of an order column, numbered from 0.

    `starts` are where the pieces begin, `low` first; each piece is cut into
    equally wide ranges. Without them the whole column is one piece.
    """

    low: int
    high: int
    count: int
    starts: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, column: str = "seq", count: int | None = None) -> "SeqBuckets":
        """Bounds and pieces from one small aggregate over the column (a pruned scan).

        Pieces follow the data's quantiles, so gaps and outlying values don't
        crowd the rows into a few buckets.
        """
        n = max(1, count or default_buckets(df.sparkSession))
        pieces = min(n, PIECES)
        low, high, quantiles = df.agg(F.min(column), F.max(column), F.percentile_approx(column, [i / pieces for i in range(pieces)])).first()
        if low is None:
            return cls(0, 0, n)
        return cls(int(low), int(high), n, tuple(sorted({int(low), *map(int, quantiles)})))

    def column(self, column: str | Column = "seq") -> Column:
        """Bucket number of each row; monotone in the order column."""
        c = F.col(column) if isinstance(column, str) else column
        starts = self.starts or (self.low,)
        each = self.count // len(starts)

        def place(first: int, last: int) -> Column:
            if last - first > 1:
                middle = (first + last) // 2
                return F.when(c < starts[middle], place(first, middle)).otherwise(place(middle, last))
            end = starts[last] if last < len(starts) else self.high + 1
            width = max(1, -(-(end - starts[first]) // each))
            return F.floor((c - F.lit(starts[first])) / F.lit(width)) + F.lit(first * each)

        return F.least(F.greatest(place(0, len(starts)), F.lit(0)), F.lit(self.count - 1)).cast("int")


def running_sums(df: DataFrame, keys: list[str], order: list[str], values: dict[str, Column],
                 bucket: Column, opening: DataFrame | None = None, also: str | None = None) -> DataFrame:
    """Add, for each name in `values`, the inclusive running sum of its column
    per `keys` in `order`. `bucket` must be monotone in `order`; keys not null.
    `opening` has the sums (`keys` and the names in `values`) to start from.
    Its column `also` is handed to all rows of its key; null where it has none.
    """
    extra = [also] if also else []
    d = df.withColumn(BUCKET, bucket)
    inner = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = d
    for name, v in values.items():
        within = within.withColumn(f"_in_{name}", F.sum(v).over(inner))
    totals = d.groupBy(*keys, BUCKET).agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()])
    if opening is not None:
        totals = totals.unionByName(opening.select(*keys, F.lit(-1).alias(BUCKET), *[F.col(n).alias(f"_t_{n}") for n in values], *extra),
                                    allowMissingColumns=True)
    earlier = (Window.partitionBy(*keys).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, BUCKET, *[
        F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_c_{n}") for n in values],
        *[F.max(c).over(earlier).alias(c) for c in extra])
    out = within.join(carry, [*keys, BUCKET])
    sums = [(F.col(f"_in_{n}") + F.col(f"_c_{n}")).alias(n) for n in values]
    return out.select(*[c for c in df.columns if c not in values], *sums, *extra)


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                   bucket: Column) -> DataFrame:
    """Add `out`: `value` of the row just before this one in the key's order.

    `order` is a single column, unique within a key; null for a key's first row.
    """
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    within = (d.withColumn("_prev_in", F.lag(value).over(w))
               .withColumn("_first", F.row_number().over(w) == 1))
    lasts = d.groupBy(*keys, BUCKET).agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    carry = lasts.select(*keys, BUCKET,
                         F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in")).alias(out)
    return within.join(carry, [*keys, BUCKET]).select(*[c for c in df.columns if c != out], prev)


def newest_before(df: DataFrame, keys: list[str], newest: Column, order: list[str], out: str, bucket: Column,
                  opening: DataFrame | None = None) -> DataFrame:
    """Add `out`: the largest `newest` among the rows before this one in the key's order.

    `newest` is a struct that leads with what decides. `opening` (`keys` and
    `out`) counts as an earlier row of its key; null where there is none.
    """
    d = df.withColumn(BUCKET, bucket).withColumn("_item", newest)
    before = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tops = d.groupBy(*keys, BUCKET).agg(F.max("_item").alias("_top"))
    if opening is not None:
        tops = tops.unionByName(opening.select(*keys, F.lit(-1).alias(BUCKET), F.col(out).alias("_top")))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*keys, BUCKET, F.max("_top").over(earlier).alias("_carry"))
    return (d.withColumn("_in", F.max("_item").over(before)).join(carry, [*keys, BUCKET])
            .select(*df.columns, F.greatest("_in", "_carry").alias(out)))


def global_position(df: DataFrame, order: str, buckets: SeqBuckets,
                    out: str = "position") -> tuple[DataFrame, int]:
    """Add `out`, the 0-based place of each row in the total order of `order`.

    Returns the frame and its number of rows. Rows are counted per bucket
    (one small aggregate: at most `buckets.count` numbers reach the
    driver), the counts become starting offsets, and each bucket numbers its
    own rows. The offsets are passed back as one text literal that the
    optimizer folds into a constant array, so no table is shipped and no
    join is planned.
    """
    d = df.withColumn(BUCKET, buckets.column(order))
    counts = {r[BUCKET]: r["n"] for r in d.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, run = [], 0
    for i in range(buckets.count):
        offsets.append(run)
        run += counts.get(i, 0)
    starts = F.split(F.lit(",".join(str(o) for o in offsets)), ",").cast("array<bigint>")
    w = Window.partitionBy(BUCKET).orderBy(order)
    placed = (d.withColumn(out, F.element_at(starts, F.col(BUCKET) + 1) + F.row_number().over(w) - 1)
              .drop(BUCKET))
    return placed, run
