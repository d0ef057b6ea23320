"""Enriching a fact log from a lookup log of upserts and deletions.

Two readings of "the user's profile" are offered:

* lookup joins use the table as it stands after the whole lookup log (a
  backfill that loads the table to its end before reading any fact);
* as-of joins use, for each fact, the newest lookup record with a smaller
  `seq` (what a live stream sees when each fact arrives). A deletion there
  means no profile; later changes never revise a fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordered import BUCKET
from .tables import current_table


def render(purchase: Column, profile: Column) -> Column:
    """`Purchase: <purchase>, User: <profile>`, with `null` for a missing profile."""
    return F.concat(F.lit("Purchase: "), purchase, F.lit(", User: "), F.coalesce(profile, F.lit("null")))


def lookup_join(facts: DataFrame, lookup_log: DataFrame, how: str = "left") -> DataFrame:
    """Join facts `(seq, key, value)` to the final state of the lookup log.

    Returns `seq, key, purchase, profile, value`. The join is left to the
    planner: the adaptive executor broadcasts the table when its measured
    size is under the broadcast threshold and otherwise shuffles both sides,
    splitting skewed keys.
    """
    table = current_table(lookup_log, value_name="profile")
    joined = facts.select("seq", "key", F.col("value").alias("purchase")).join(table, "key", how)
    return joined.select("seq", "key", "purchase", "profile",
                         render(F.col("purchase"), F.col("profile")).alias("value"))


def asof_profiles(facts: DataFrame, lookup_log: DataFrame, bucket: Column) -> DataFrame:
    """Each fact with the newest lookup record of its key that arrived before it.

    Returns `seq, key, purchase, found, profile`: `found` is false when no
    earlier lookup record exists, and `profile` is null when there is none or
    it is a deletion.

    Both logs are unioned and each row carries the lookup record in force.
    Inside `(key, bucket)` a window takes the last lookup record so far; the
    record in force at a bucket's start comes from a small per-bucket table.
    `bucket` must be monotone in `seq` and computable on both logs.
    """
    # On an equal seq the fact comes first (`_side` 0), as only earlier lookup records count.
    lk = lookup_log.where(F.col("key").isNotNull()).select(
        "seq", "key", F.lit(None).cast("string").alias("purchase"),
        F.struct(F.col("value").alias("v")).alias("version"), F.lit(1).alias("_side"))
    fx = facts.select("seq", "key", F.col("value").alias("purchase"),
                      F.lit(None).cast("struct<v:string>").alias("version"), F.lit(0).alias("_side"))
    rows = lk.unionByName(fx).withColumn(BUCKET, bucket)
    so_far = (Window.partitionBy("key", BUCKET).orderBy("seq", "_side")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.withColumn("_here", F.last("version", ignorenulls=True).over(so_far))

    last_per_bucket = (rows.where(F.col("version").isNotNull())
                       .groupBy("key", BUCKET)
                       .agg(F.max_by("version", "seq").alias("_last")))
    fact_buckets = rows.where(F.col("version").isNull()).select("key", BUCKET).distinct()
    earlier = (Window.partitionBy("key").orderBy(BUCKET, "_is_lookup")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (last_per_bucket.withColumn("_is_lookup", F.lit(1))
             .unionByName(fact_buckets.withColumn("_last", F.lit(None).cast("struct<v:string>"))
                          .withColumn("_is_lookup", F.lit(0)))
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
             .where(F.col("_is_lookup") == 0)
             .select("key", BUCKET, "_carry"))

    in_force = F.coalesce(F.col("_here"), F.col("_carry"))
    return (within.where(F.col("version").isNull())
            .join(carry, ["key", BUCKET], "left")
            .select("seq", "key", "purchase",
                    in_force.isNotNull().alias("found"),
                    in_force.getField("v").alias("profile")))


def asof_join(facts: DataFrame, lookup_log: DataFrame, bucket: Column, how: str = "left") -> DataFrame:
    """Facts enriched with the profile in force at their arrival.

    Returns `seq, key, purchase, profile, value`; `how="inner"` keeps only
    facts with a profile.
    """
    matched = asof_profiles(facts, lookup_log, bucket)
    if how == "inner":
        matched = matched.where(F.col("profile").isNotNull())
    return matched.select("seq", "key", "purchase", "profile",
                          render(F.col("purchase"), F.col("profile")).alias("value"))
