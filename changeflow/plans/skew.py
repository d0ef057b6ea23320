"""Key skew report over the keyed logs.

Before running keyed jobs on a new log it helps to know how concentrated
its keys are: a key holding a large share of the records decides how the
job must be cut. This report lists, per log, the keys with the most
records and their share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.logs import distinct_records
from .common import log

LOGS = ("text_lines", "color_votes", "bank_txns", "profile_changes", "purchase_events")


def top_keys(records: DataFrame, name: str, k: int) -> DataFrame:
    """The `k` keys with most records (null key included) and their share of the log.

    Counting combines map-side; the top-k is taken per task and merged; the
    total is one scalar aggregate.
    """
    counts = records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc_nulls_first()).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("records")).alias("neg"), F.col("key").isNotNull().alias("has_key"), F.col("key"),
        F.col("records")))).alias("top"))
    rows = ranked.select(F.posexplode("top").alias("i", "row"))
    return rows.select(
        F.lit(name).alias("log"), (F.col("i") + 1).cast("int").alias("rank"), F.col("row.key").alias("key"),
        F.col("row.records").alias("records"), (F.col("row.records") / total).alias("share"))


def hot_keys(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Per log, the `k` keys holding the most distinct records, with their share."""
    parts = [top_keys(distinct_records(log(spark, tables, name).select("seq", "key")), name, k) for name in LOGS]
    return reduce(DataFrame.unionByName, parts)


HOT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS log, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share FROM (
      SELECT key, count(*) AS records, sum(count(*)) OVER () AS total,
             row_number() OVER (ORDER BY count(*) DESC, key ASC NULLS FIRST) AS rank
      FROM (SELECT DISTINCT seq, key FROM {name}) GROUP BY key) WHERE rank <= 5"""
    for name in LOGS)
