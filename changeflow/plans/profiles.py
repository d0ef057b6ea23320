"""Jobs on the history of profiles: versions, purchases that wait for a sign-up, and erasure after a deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import asof_join, render
from ..operators.ordered import BUCKET, SeqBuckets, previous_value, running_sums
from .common import log, materialize, written_once
from .enrichment import ASOF_PROFILE_LEFT_SQL, PROFILES, PURCHASES, PURCHASES_SQL, purchases, shared_buckets


def profile_versions(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Every profile each user had, numbered, with the seq it began and ended at.

    A profile sent again unchanged stays one version. `to_seq` is null for the
    profile in force at the end of the log.
    """
    profiles = log(spark, tables, PROFILES).where(F.col("key").isNotNull()).select("seq", "key", "value")
    bucket = SeqBuckets.of(profiles, "seq", buckets).column("seq")
    # A change is a record that differs from the one before it; a deletion is one too.
    changes = (previous_value(profiles, ["key"], "seq", "value", "before", bucket)
               .where(~F.col("value").eqNullSafe(F.col("before"))).select("seq", "key", "value"))
    changes = materialize(changes, "profile_changes")
    numbered = running_sums(changes, ["key"], ["seq"], {"version": F.col("value").isNotNull().cast("bigint")}, bucket)
    # Seen from the end of the log, the next change is the previous one.
    ended = previous_value(numbered.withColumn("back", -F.col("seq")), ["key"], "back", "seq", "to_seq", -bucket)
    return ended.where(F.col("value").isNotNull()).select("key", "version", F.col("value").alias("profile"), F.col("seq").alias("from_seq"), "to_seq")


def profile_or_next(facts: DataFrame, profiles: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """Each fact with the profile in force when it arrived or, without one, the next that its key gets.

    Returns `seq, key, purchase, got`, where `got` is a struct of the profile
    record's `seq` and `value`, or null. Windows run inside `(key, bucket)`;
    what other buckets hold comes from a table with one row for each of them.
    """
    record = F.struct("seq", "value")
    changes = profiles.where(F.col("key").isNotNull()).select("seq", "key", F.lit(None).cast("string").alias("purchase"), record.alias("change"))
    # On an equal seq the fact comes first.
    waiting = facts.select("seq", "key", F.col("value").alias("purchase"), F.lit(None).cast("struct<seq: bigint, value: string>").alias("change"))
    rows = (changes.unionByName(waiting).withColumn(BUCKET, buckets.column("seq"))
            .withColumn("given", F.when(F.col("change.value").isNotNull(), F.col("change"))))
    inside = Window.partitionBy("key", BUCKET).orderBy("seq", F.col("change").isNotNull())
    within = (rows.withColumn("last", F.last("change", True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next", F.first("given", True).over(inside.rowsBetween(0, Window.unboundedFollowing)))
              .where(F.col("change").isNull()))
    ends = rows.groupBy("key", BUCKET).agg(F.max("change").alias("latest"), F.min("given").alias("earliest"))
    along = Window.partitionBy("key").orderBy(BUCKET)
    others = ends.select("key", BUCKET, F.last("latest", True).over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.first("earliest", True).over(along.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    in_force = F.coalesce("last", "before")
    return (within.join(others, ["key", BUCKET])
            .select("seq", "key", "purchase", F.when(in_force["value"].isNotNull(), in_force).otherwise(F.coalesce("next", "after")).alias("got")))


def purchase_enrichment_deferred(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Purchases with the buyer's profile; those made without one take the next profile that arrives."""
    profiles, raw = log(spark, tables, PROFILES), log(spark, tables, PURCHASES)
    found = profile_or_next(purchases(raw), profiles, shared_buckets(profiles, raw, buckets))
    value = F.when(F.col("got").isNotNull(), render(F.col("purchase"), F.col("got.value")))
    return found.select("seq", "key", "purchase", F.col("got.value").alias("profile"), F.col("got.seq").alias("profile_seq"), value.alias("value"))


def without_deleted_profiles(enriched: DataFrame, profiles: DataFrame) -> DataFrame:
    """The enriched purchases `seq, key, erased, value`, with profiles blanked that their user deleted afterwards."""
    deleted = profiles.where(F.col("key").isNotNull() & F.col("value").isNull()).groupBy("key").agg(F.max("seq").alias("deleted_seq"))
    # A profile was in force at the purchase, so a later deletion is later than the profile too.
    erased = F.col("profile").isNotNull() & F.coalesce(F.col("deleted_seq") > F.col("seq"), F.lit(False))
    return (enriched.join(deleted, "key", "left").withColumn("erased", erased)
            .select("seq", "key", "erased", render(F.col("purchase"), F.when(~F.col("erased"), F.col("profile"))).alias("value")))


def erase_deleted_profiles(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Write the enriched purchase log, then replace it with one free of deleted profiles.

    The first log is removed once the cleaned one is complete, so no copy of an
    erased profile is left.
    """
    profiles, raw = log(spark, tables, PROFILES), log(spark, tables, PURCHASES)
    enriched = asof_join(purchases(raw), profiles, shared_buckets(profiles, raw, buckets).column("seq"))
    with written_once(enriched, "enriched_purchases") as first:
        return materialize(without_deleted_profiles(first, profiles), "cleaned_purchases")


# Reference SQL (DuckDB dialect) over views named `profile_changes` and `purchase_events`.
PROFILE_VERSIONS_SQL = r"""
WITH p AS (SELECT seq, key, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS before
           FROM profile_changes WHERE key IS NOT NULL),
c AS (SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS to_seq FROM p WHERE value IS DISTINCT FROM before)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY seq) AS version, value AS profile, seq AS from_seq, to_seq
FROM c WHERE value IS NOT NULL
"""

DEFERRED_ENRICHMENT_SQL = (
    "WITH b AS (" + PURCHASES_SQL + "), p AS (SELECT seq, key, value FROM profile_changes WHERE key IS NOT NULL), "
    "l AS (SELECT b.seq, b.key, b.value AS purchase, p.seq AS s, p.value AS v FROM b ASOF LEFT JOIN p ON b.key = p.key AND b.seq > p.seq), "
    "n AS (SELECT b.seq, p.seq AS s, p.value AS v FROM b ASOF LEFT JOIN (SELECT * FROM p WHERE value IS NOT NULL) p ON b.key = p.key AND b.seq <= p.seq), "
    "g AS (SELECT l.seq, l.key, purchase, CASE WHEN l.v IS NULL THEN n.v ELSE l.v END AS profile, "
    "CASE WHEN l.v IS NULL THEN n.s ELSE l.s END AS profile_seq FROM l JOIN n USING (seq)) "
    "SELECT *, 'Purchase: ' || purchase || ', User: ' || profile AS value FROM g")

ERASED_PROFILES_SQL = (
    "WITH d AS (SELECT key, max(seq) AS gone FROM profile_changes WHERE key IS NOT NULL AND value IS NULL GROUP BY key), "
    "e AS (SELECT a.*, profile IS NOT NULL AND coalesce(gone > seq, false) AS erased FROM (" + ASOF_PROFILE_LEFT_SQL + ") a LEFT JOIN d USING (key)) "
    "SELECT seq, key, erased, CASE WHEN erased THEN 'Purchase: ' || purchase || ', User: null' ELSE value END AS value FROM e")
