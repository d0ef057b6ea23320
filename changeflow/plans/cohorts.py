"""Retention: how many of each week's new users come back to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_week
from .common import log, materialize
from .enrichment import PROFILES, PURCHASES


def signup_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Per sign-up week and week since, the cohort's `users` and how many of them bought.

    A user signs up with their first profile, and stays in the cohort after
    deleting it. Purchases before that don't count. Each user's purchases are
    first reduced to one row a week, so a busy buyer costs no more in the join than any other.
    """
    given = F.col("key").isNotNull() & F.col("value").isNotNull()
    users = log(spark, tables, PROFILES).where(given).groupBy("key").agg(F.min("log_time").alias("joined"))
    active = (log(spark, tables, PURCHASES).where(given)
              .groupBy("key", utc_week("log_time").alias("bought")).agg(F.max("log_time").alias("last")))
    buyers = active.join(users, "key").where(F.col("last") >= F.col("joined"))
    cohort = utc_week("joined").alias("cohort")
    week = (F.datediff("bought", utc_week("joined")) / 7).cast("int").alias("week")
    # Sizes and buyers are summed together, so that a first week without buyers has a row too.
    sizes = users.groupBy(cohort).agg(F.count(F.lit(1)).alias("users"))
    per_week = buyers.groupBy(cohort, week).agg(F.count(F.lit(1)).alias("buyers"))
    weeks = per_week.unionByName(sizes.select("cohort", F.lit(0).alias("week"), F.lit(0).cast("bigint").alias("buyers")))
    table = weeks.groupBy("cohort", "week").agg(F.sum("buyers").alias("buyers")).join(sizes, "cohort")
    return materialize(table.select("cohort", "week", "users", "buyers"), "signup_cohorts")


# Reference SQL (DuckDB dialect) over views named `profile_changes` and `purchase_events`.
SIGNUP_COHORTS_SQL = r"""
WITH u AS (SELECT key, min(log_time) AS joined FROM profile_changes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key),
c AS (SELECT key, joined, CAST(date_trunc('week', joined) AS DATE) AS cohort FROM u),
b AS (SELECT c.cohort, CAST((CAST(date_trunc('week', p.log_time) AS DATE) - c.cohort) // 7 AS INTEGER) AS week, c.key
      FROM c JOIN purchase_events p ON p.key = c.key AND p.value IS NOT NULL AND p.log_time >= c.joined),
w AS (SELECT cohort, week, key FROM b UNION ALL SELECT cohort, 0, NULL FROM c)
SELECT cohort, week, (SELECT count(*) FROM c WHERE c.cohort = w.cohort) AS users, count(DISTINCT key) AS buyers
FROM w GROUP BY cohort, week
"""
