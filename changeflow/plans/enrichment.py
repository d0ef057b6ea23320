"""Purchase-enrichment jobs: purchases joined to a log of profile upserts and deletions.

Purchases are records of the purchase log (copies of a `seq` counted once)
with both key and value present. Profile records with a null key are
ignored; a null value deletes the key; keys match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import asof_join, asof_profiles, lookup_join
from ..operators.aggregates import count_by_key
from ..operators.ordered import SeqBuckets, previous_value
from ..operators.tables import compact, current_table
from ..session import new_run_dir
from ..sources.logs import LOG_DDL, distinct_records
from .incremental import Position, append_after_position, committed_log
from .common import log, materialize

PROFILES = "profile_changes"
PURCHASES = "purchase_events"


def purchases(raw: DataFrame) -> DataFrame:
    """Distinct purchase records with key and value present."""
    return distinct_records(raw.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                            .select("seq", "key", "value"))


def shared_buckets(profiles: DataFrame, purchase_log: DataFrame, buckets: int | None) -> SeqBuckets:
    """Seq buckets over both logs, which share one seq order."""
    both = profiles.select("seq").unionByName(purchase_log.select("seq"))
    return SeqBuckets.of(both, "seq", buckets)


def read_keyed_log(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase log with its envelope, one row per record, from the earliest record.

    The records are landed in a log of their own with a saved position (see
    `land_new_records`): this first run starts from the earliest record, and
    a later run against the same target adds only what arrived since.
    """
    target = new_run_dir(spark, "read_keyed_log")
    land_new_records(spark, log(spark, tables, PURCHASES), target)
    return landed_records(spark, target)


def land_new_records(spark: SparkSession, raw: DataFrame, target: str) -> Position:
    """Append the distinct records after the target's saved position, with their envelope."""
    return append_after_position(spark, raw, target, distinct_records)


def landed_records(spark: SparkSession, target: str) -> DataFrame:
    """The records landed so far by `land_new_records`."""
    return committed_log(spark, target, LOG_DDL)


def purchases_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Number of purchases per user key."""
    return count_by_key(purchases(log(spark, tables, PURCHASES)))


def current_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Users that currently have a profile, with it."""
    return current_table(log(spark, tables, PROFILES), value_name="profile")


def compact_profile_log(spark: SparkSession, tables: str) -> DataFrame:
    """The profile log compacted to its newest record per key, deletions kept; written out."""
    return materialize(compact(log(spark, tables, PROFILES)), "compact_profile_log")


def profiles_as_of(spark: SparkSession, tables: str, upto_seq: int | None = None) -> DataFrame:
    """The profile table as it stood after the record at `upto_seq`.

    By default the point is halfway between the log's first and last seq.
    """
    profiles = log(spark, tables, PROFILES)
    if upto_seq is None:
        row = profiles.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        upto_seq = 0 if row["lo"] is None else (int(row["lo"]) + int(row["hi"])) // 2
    return current_table(profiles, value_name="profile", upto_seq=upto_seq, keep_seq=True)


def lookup_join_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases with the final profile of their user; purchases without one are dropped."""
    return lookup_join(purchases(log(spark, tables, PURCHASES)), log(spark, tables, PROFILES), "inner")


def lookup_join_left(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase with the final profile of its user, or `null`."""
    return lookup_join(purchases(log(spark, tables, PURCHASES)), log(spark, tables, PROFILES), "left")


def _asof(spark: SparkSession, tables: str, how: str, buckets: int | None) -> DataFrame:
    profiles, raw = log(spark, tables, PROFILES), log(spark, tables, PURCHASES)
    b = shared_buckets(profiles, raw, buckets)
    return asof_join(purchases(raw), profiles, b.column("seq"), how)


def asof_join_inner(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Purchases with the profile their user had when they arrived; those without one dropped."""
    return _asof(spark, tables, "inner", buckets)


def asof_join_left(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Every purchase with the profile its user had when it arrived, or `null`."""
    return _asof(spark, tables, "left", buckets)


def unmatched_purchases(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Purchases that found no live profile at purchase time: `no_profile` or `deleted`."""
    profiles, raw = log(spark, tables, PROFILES), log(spark, tables, PURCHASES)
    b = shared_buckets(profiles, raw, buckets)
    m = asof_profiles(purchases(raw), profiles, b.column("seq"))
    return (m.where(F.col("profile").isNull())
             .select("seq", "key", "purchase",
                     F.when(F.col("found"), F.lit("deleted")).otherwise(F.lit("no_profile")).alias("reason")))


def write_enrichment(left: DataFrame, name: str) -> DataFrame:
    """Write the left-join log and the inner-join log from one read of purchases.

    The left join is computed once and written as the left log; the inner log
    is the subset whose profile exists, read back from the written left log,
    so purchases are read and joined only once.
    """
    left_out = materialize(left.select("seq", "key", "purchase", "profile", "value"), f"{name}-left")
    inner = left_out.where(F.col("profile").isNotNull())
    inner_out = materialize(inner, f"{name}-inner")
    return (left_out.select("seq", F.lit("left").alias("sink"), "key", "value")
            .unionByName(inner_out.select("seq", F.lit("inner").alias("sink"), "key", "value")))


def purchase_enrichment_live(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Inner and left enrichment logs, each purchase seeing the profile at its arrival."""
    return write_enrichment(_asof(spark, tables, "left", buckets), "purchase_enrichment_live")


def purchase_enrichment_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill of both enrichment logs against the profile table loaded to its end."""
    profiles = log(spark, tables, PROFILES)
    left = lookup_join(purchases(log(spark, tables, PURCHASES)), profiles, "left")
    return write_enrichment(left, "purchase_enrichment_replay")



# Reference SQL (DuckDB dialect) over views named `profile_changes` and
# `purchase_events`.
PURCHASES_SQL = ("SELECT DISTINCT seq, key, value FROM purchase_events "
                 "WHERE key IS NOT NULL AND value IS NOT NULL")

KEYED_LOG_SQL = ("SELECT DISTINCT seq, log_partition, log_offset, CAST(log_time AS TIMESTAMP) AS log_time, "
                 "key, value FROM purchase_events")

PURCHASE_COUNTS_SQL = "SELECT key, count(*) AS count FROM (" + PURCHASES_SQL + ") GROUP BY key"

COMPACTED_PROFILES_SQL = ("SELECT seq, key, value FROM profile_changes WHERE key IS NOT NULL "
                          "QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1")

CURRENT_PROFILES_SQL = ("SELECT key, value AS profile FROM (" + COMPACTED_PROFILES_SQL + ") "
                        "WHERE value IS NOT NULL")

PROFILES_AT_MIDPOINT_SQL = (
    "SELECT key, value AS profile, seq FROM (SELECT seq, key, value FROM profile_changes "
    "WHERE key IS NOT NULL AND seq <= (SELECT (min(seq) + max(seq)) // 2 FROM profile_changes) "
    "QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1) WHERE value IS NOT NULL")

FINAL_PROFILE_LEFT_SQL = (
    "SELECT p.seq, p.key, p.value AS purchase, c.profile, "
    "'Purchase: ' || p.value || ', User: ' || coalesce(c.profile, 'null') AS value "
    "FROM (" + PURCHASES_SQL + ") p LEFT JOIN (" + CURRENT_PROFILES_SQL + ") c USING (key)")

FINAL_PROFILE_INNER_SQL = "SELECT * FROM (" + FINAL_PROFILE_LEFT_SQL + ") WHERE profile IS NOT NULL"

ASOF_MATCH_SQL = (
    "SELECT p.seq, p.key, p.value AS purchase, pr.seq IS NOT NULL AS found, pr.value AS profile "
    "FROM (" + PURCHASES_SQL + ") p ASOF LEFT JOIN "
    "(SELECT seq, key, value FROM profile_changes WHERE key IS NOT NULL) pr "
    "ON p.key = pr.key AND p.seq > pr.seq")

ASOF_PROFILE_LEFT_SQL = ("SELECT seq, key, purchase, profile, "
                         "'Purchase: ' || purchase || ', User: ' || coalesce(profile, 'null') AS value "
                         "FROM (" + ASOF_MATCH_SQL + ")")

ASOF_PROFILE_INNER_SQL = "SELECT * FROM (" + ASOF_PROFILE_LEFT_SQL + ") WHERE profile IS NOT NULL"

UNMATCHED_PURCHASES_SQL = ("SELECT seq, key, purchase, CASE WHEN found THEN 'deleted' ELSE 'no_profile' END AS reason "
                           "FROM (" + ASOF_MATCH_SQL + ") WHERE profile IS NULL")

LIVE_ENRICHMENT_SQL = ("SELECT seq, 'left' AS sink, key, value FROM (" + ASOF_PROFILE_LEFT_SQL + ") "
                       "UNION ALL SELECT seq, 'inner' AS sink, key, value FROM (" + ASOF_PROFILE_INNER_SQL + ")")

REPLAY_ENRICHMENT_SQL = ("SELECT seq, 'left' AS sink, key, value FROM (" + FINAL_PROFILE_LEFT_SQL + ") "
                         "UNION ALL SELECT seq, 'inner' AS sink, key, value FROM (" + FINAL_PROFILE_INNER_SQL + ")")


def profile_history(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Per user: how often the profile changed, was deleted and came back after a deletion.

    Returns `key, changes, deletions, recreations, first_seq, last_seq,
    has_profile`. A re-creation is a non-null record whose previous record
    (in seq order) was a deletion; the previous record is found with the
    bucketed operator, so very active users do not end up in one task.
    """
    profiles = log(spark, tables, PROFILES).where(F.col("key").isNotNull()).select("seq", "key", "value")
    b = SeqBuckets.of(profiles, "seq", buckets)
    marked = profiles.withColumn("deleted", F.col("value").isNull())
    with_prev = previous_value(marked, ["key"], "seq", "deleted", "prev_deleted", b.column("seq"))
    return with_prev.groupBy("key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("deleted")).alias("deletions"),
        F.count_if(~F.col("deleted") & F.coalesce(F.col("prev_deleted"), F.lit(False))).alias("recreations"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (~F.max_by("deleted", "seq")).alias("has_profile"))


PROFILE_HISTORY_SQL = r"""
WITH p AS (SELECT seq, key, value IS NULL AS deleted,
                  lag(value IS NULL) OVER (PARTITION BY key ORDER BY seq) AS prev_deleted
           FROM profile_changes WHERE key IS NOT NULL)
SELECT key, count(*) AS changes, count(*) FILTER (WHERE deleted) AS deletions,
       count(*) FILTER (WHERE NOT deleted AND coalesce(prev_deleted, false)) AS recreations,
       min(seq) AS first_seq, max(seq) AS last_seq, NOT arg_max(deleted, seq) AS has_profile
FROM p GROUP BY key
"""


RESTATED_ENRICHMENT_SQL = r"""
WITH b AS (SELECT DISTINCT seq, log_time, key, value FROM purchase_events WHERE key IS NOT NULL AND value IS NOT NULL),
m AS (SELECT b.seq, b.key, b.value, arg_max({'v': p.value}, {'t': p.log_time, 's': p.seq}).v AS profile,
             (arg_max({'v': p.value}, {'t': p.log_time, 's': p.seq}) FILTER (p.seq < b.seq)).v AS known
      FROM b LEFT JOIN profile_changes p
        ON p.key = b.key AND (p.log_time < b.log_time OR p.log_time = b.log_time AND p.seq < b.seq)
      GROUP BY ALL)
SELECT seq, key, profile, 'Purchase: ' || value || ', User: ' || coalesce(profile, 'null') AS value,
       profile IS DISTINCT FROM known AS restated
FROM m
"""
