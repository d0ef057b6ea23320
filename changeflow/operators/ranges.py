"""Which records of a log were applied, kept as ranges of offsets for each partition.

A log without gaps needs few ranges, however long it is. In a log whose offsets have
gaps, such as a compacted one, each record may be a range of its own, so the work
here grows with the ranges and never with pairs of ranges and records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "log_partition int, first bigint, last bigint"
#: Offsets that are handled together, so that a partition is spread over tasks.
PAGE = 1 << 16


def _touching_joined(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Join ranges that overlap or follow each other without a gap."""
    ahead = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("_apart", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(0)))
    return (apart.withColumn("_group", F.sum("_apart").over(ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*keys, "_group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_group"))


def as_ranges(records: DataFrame, page: int = PAGE) -> DataFrame:
    """The offsets of `records` as ranges (log_partition, first, last), none of them longer than a page."""
    single = records.select("log_partition", F.col("log_offset").alias("first"), F.col("log_offset").alias("last"),
                            F.floor(F.col("log_offset") / page).alias("_page"))
    return _touching_joined(single, ["log_partition", "_page"]).drop("_page")


def each_once(records: DataFrame, page: int = PAGE) -> DataFrame:
    """The records without those that repeat a partition and offset.

    Rows are sorted once after one shuffle; an aggregate over whole records would sort them before it too.
    """
    paged = records.withColumn("_page", F.floor(F.col("log_offset") / page))
    before = F.lag("log_offset").over(Window.partitionBy("log_partition", "_page").orderBy("log_offset"))
    return paged.withColumn("_before", before).where("_before is null or _before < log_offset").select(*records.columns)


def with_applied(ranges: DataFrame, records: DataFrame, page: int = PAGE) -> DataFrame:
    """The ranges (log_partition, first, last) after applying `records` (log_partition, log_offset)."""
    return _touching_joined(ranges.unionByName(as_ranges(records, page)), ["log_partition"])


def not_applied(records: DataFrame, ranges: DataFrame, page: int = PAGE) -> DataFrame:
    """The records whose offset lies in none of the ranges, which may overlap; rows that repeat a record stay.

    A first small job looks for ranges near the records. There are none where records arrive in order.
    """
    span = records.groupBy("log_partition").agg(F.min("log_offset").alias("_low"), F.max("log_offset").alias("_high"))
    near = (ranges.join(F.broadcast(span), "log_partition").where("last >= _low and first <= _high")
            .select("log_partition", F.greatest("first", "_low").alias("first"), F.least("last", "_high").alias("last")))
    if not near.limit(1).count():
        return records
    pages = near.withColumn("_page", F.explode(F.sequence(F.floor(F.col("first") / page), F.floor(F.col("last") / page))))
    offsets = records.select("log_partition", F.col("log_offset").alias("first"), F.lit(None).cast("bigint").alias("last"),
                             F.floor(F.col("log_offset") / page).alias("_page"))
    # In the order of offsets, a record is inside a range if one that began at or before it reaches it.
    upto = Window.partitionBy("log_partition", "_page").orderBy("first", F.col("last").desc_nulls_last())
    reached = F.max("last").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (pages.unionByName(offsets).withColumn("_reached", reached).where("last is null and _reached >= first")
              .select("log_partition", F.col("first").alias("log_offset")))
    return records.join(inside, ["log_partition", "log_offset"], "left_anti").select(*records.columns)
