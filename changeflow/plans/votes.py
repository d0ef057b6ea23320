"""Preference-tally jobs over a log of `user,color` votes.

A vote is valid when its whole value is two ASCII word fields joined by one
comma and its color, lowercased, is allowed. Each user's newest valid vote is
their current choice; invalid votes never replace an earlier valid one, so
validation happens before "latest" is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.votes import ALLOWED_COLORS, is_allowed_color, is_well_formed, vote_color, vote_user
from ..operators.ordered import SeqBuckets, previous_value, running_sums
from ..session import new_run_dir
from .common import log, materialize
from .incremental import (Position, append_after_position, committed_log, current_result,
                          run_incremental)

VOTES = "color_votes"

NULL_VALUE = "null_value"
BAD_FORMAT = "bad_format"
COLOR_NOT_ALLOWED = "color_not_allowed"


def well_formed(votes: DataFrame) -> DataFrame:
    """Rows whose whole value is `word,word` in ASCII word characters."""
    return votes.where(is_well_formed("value"))


def rekeyed(votes: DataFrame, *others: str) -> DataFrame:
    """Well-formed votes as `seq, user, color`, both fields lowercased, and any `others` columns; any color."""
    return well_formed(votes).select("seq", vote_user("value").alias("user"),
                                     vote_color("value").alias("color"), *others)


def valid(votes: DataFrame, colors=ALLOWED_COLORS, others: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned vote stream `seq, user, color` and any `others` columns, colors limited to the allowed ones."""
    return rekeyed(votes, *others).where(is_allowed_color("color", colors))


def rejects(votes: DataFrame, colors=ALLOWED_COLORS) -> DataFrame:
    """Every vote the tally ignores: `seq, value, reason`."""
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(~is_well_formed("value"), F.lit(BAD_FORMAT))
              .when(~is_allowed_color(vote_color("value"), colors), F.lit(COLOR_NOT_ALLOWED)))
    return votes.select("seq", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_votes(cleaned: DataFrame) -> DataFrame:
    """Each user's current color and the `seq` of that vote."""
    latest = cleaned.groupBy("user").agg(F.max_by(F.struct("seq", "color"), "seq").alias("_v"))
    return latest.select("user", F.col("_v.color").alias("color"), F.col("_v.seq").alias("seq"))


def tally(cleaned: DataFrame) -> DataFrame:
    """Users per current color; a color that had voters but lost them all stays at 0.

    One keyed aggregate per user yields the current color and the (at most
    a handful of) colors the user ever chose; a second, tiny one counts per
    color. Both combine map-side, so very active voters cost nothing extra.
    """
    per_user = cleaned.groupBy("user").agg(F.max_by("color", "seq").alias("current"),
                                          F.collect_set("color").alias("chosen"))
    marks = per_user.select(F.explode("chosen").alias("color"),
                            (F.col("color") == F.col("current")).cast("bigint").alias("is_current"))
    return marks.groupBy("color").agg(F.sum("is_current").cast("bigint").alias("count"))


def tally_changes(cleaned: DataFrame, bucket_of) -> DataFrame:
    """The tally change each valid vote causes, in seq order.

    For a vote by a user with an earlier vote: a `step` 0 row with the old
    color's count after retraction; then always a `step` 1 row with the new
    color's count after the addition. `bucket_of(column_name)` gives the
    seq bucket, used to split hot users and colors over many tasks.
    """
    with_prev = previous_value(cleaned, ["user"], "seq", "color", "prev", bucket_of("seq"))
    deltas = with_prev.select(
        "seq",
        F.explode(F.array(
            F.struct(F.lit(0).alias("step"), F.col("prev").alias("color"), F.lit(-1).alias("delta")),
            F.struct(F.lit(1).alias("step"), F.col("color").alias("color"), F.lit(1).alias("delta")),
        )).alias("d")).select("seq", "d.step", "d.color", "d.delta").where(F.col("color").isNotNull())
    counted = running_sums(deltas, ["color"], ["seq", "step"], {"count": F.col("delta")}, bucket_of("seq"))
    return counted.select("seq", F.col("step").cast("int").alias("step"), "color", "count")


def vote_pattern_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Vote records whose whole value is two ASCII word fields joined by a comma, unchanged."""
    return well_formed(log(spark, tables, VOTES)).select("seq", "value")


def rekey_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed votes as `(user, color)` keyed by the lowercased user."""
    return rekeyed(log(spark, tables, VOTES))


def valid_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed votes for an allowed color."""
    return valid(log(spark, tables, VOTES))


def vote_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine table of ignored votes with the reason."""
    return materialize(rejects(log(spark, tables, VOTES)), "vote_rejects")


def latest_vote_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's current color."""
    return latest_votes(valid(log(spark, tables, VOTES)))


def preference_tally(spark: SparkSession, tables: str) -> DataFrame:
    """Users per current favorite color, written as a keyed table."""
    return materialize(tally(valid(log(spark, tables, VOTES))), "preference_tally")


def preference_tally_changelog(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Retract-then-add tally changes for every valid vote, written append-only."""
    votes = log(spark, tables, VOTES)
    b = SeqBuckets.of(votes, "seq", buckets)
    return materialize(tally_changes(valid(votes), b.column), "preference_tally_changelog")


STAGED_SCHEMA = "seq bigint, key string, value string"


def stage_valid_votes(spark: SparkSession, votes: DataFrame, staging: str) -> Position:
    """First job: append the valid votes after its saved position to the staging log, keyed by user."""
    return append_after_position(
        spark, votes, staging,
        lambda sel: valid(sel).select("seq", F.col("user").alias("key"), F.col("color").alias("value")))


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The committed part of the staging log: `seq, key, value` keyed by user."""
    return committed_log(spark, staging, STAGED_SCHEMA)


def _staged_latest(staged: DataFrame, after: int | None, upto: int) -> DataFrame:
    sel = staged.where(F.col("seq") <= F.lit(upto))
    if after is not None:
        sel = sel.where(F.col("seq") > F.lit(after))
    return latest_votes(sel.select("seq", F.col("key").alias("user"), F.col("value").alias("color")))


def _merge_latest(existing: DataFrame, update: DataFrame) -> DataFrame:
    both = existing.select("user", "color", "seq").unionByName(update.select("user", "color", "seq"))
    return latest_votes(both)


def update_choice_table(spark: SparkSession, staging: str, table: str) -> Position:
    """Second job: upsert each user's newest staged color after its saved position into `table`."""
    return run_incremental(spark, read_staging(spark, staging), table, _staged_latest, _merge_latest)


def staged_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Stage cleaned votes as a log keyed by user, then read it back as the current-choice table.

    Two jobs, each with its own saved position: the first appends new valid
    votes to the staging log, the second reads the staged records after its
    position and upserts each user's newest color into its table. Run again,
    each picks up only what arrived since.
    """
    votes = log(spark, tables, VOTES)
    staging = new_run_dir(spark, "staged_votes-log")
    table = new_run_dir(spark, "staged_votes-table")
    stage_valid_votes(spark, votes, staging)
    update_choice_table(spark, staging, table)
    return current_result(spark, table).select("user", "color")


def vote_history(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Per user: valid votes, how often the color changed from one to the next, and the first and last vote's seq."""
    votes = log(spark, tables, VOTES)
    bucket = SeqBuckets.of(votes, "seq", buckets).column("seq")
    with_prev = previous_value(valid(votes), ["user"], "seq", "color", "prev", bucket)
    return with_prev.groupBy("user").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("color") != F.col("prev")).alias("changes"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def preference_trend(spark: SparkSession, tables: str) -> DataFrame:
    """The color tally at the end of every UTC day with a valid vote, late votes counted on their own day.

    A user's votes are first reduced to one a day, so the window over a user
    holds no more rows than the log has days.
    """
    votes = log(spark, tables, VOTES)
    dated = votes.where(is_well_formed("value")).select("seq", utc_date("log_time").alias("day"), vote_user("value").alias("user"), vote_color("value").alias("color"))
    daily = dated.where(is_allowed_color("color")).groupBy("user", "day").agg(F.max(F.struct("seq", "color")).alias("vote"))
    by_day = Window.partitionBy("user").orderBy("day")
    held = daily.withColumn("now", F.max("vote").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    held = held.select("day", F.col("now.color").alias("now"), F.lag("now.color").over(by_day).alias("before"))
    change = lambda color, delta: F.struct(color.alias("color"), F.lit(delta).alias("delta"))
    moves = held.select("day", F.inline(F.array(change(F.col("now"), 1), change(F.col("before"), -1), *[change(F.lit(c), 0) for c in sorted(ALLOWED_COLORS)])))
    net = moves.where(F.col("color").isNotNull()).groupBy("day", "color").agg(F.sum("delta").alias("delta"))
    return net.select("day", "color", F.sum("delta").over(Window.partitionBy("color").orderBy("day")).alias("count"))


# Reference SQL (DuckDB dialect) over a view named `color_votes`.
WELL_FORMED_VOTES_SQL = r"""
SELECT seq, value FROM color_votes WHERE regexp_full_match(value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
"""

REKEYED_VOTES_SQL = ("SELECT seq, lower(split_part(value, ',', 1)) AS user, lower(split_part(value, ',', 2)) AS color "
                     "FROM (" + WELL_FORMED_VOTES_SQL + ")")

VALID_VOTES_SQL = "SELECT * FROM (" + REKEYED_VOTES_SQL + ") WHERE color IN ('green', 'red', 'blue')"

VOTE_REJECTS_SQL = r"""
SELECT seq, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT regexp_full_match(value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+') THEN 'bad_format'
            ELSE 'color_not_allowed' END AS reason
FROM color_votes
WHERE value IS NULL OR NOT regexp_full_match(value, '[A-Za-z0-9_]+,[A-Za-z0-9_]+')
   OR lower(split_part(value, ',', 2)) NOT IN ('green', 'red', 'blue')
"""

LATEST_VOTES_SQL = ("SELECT user, color, seq FROM (" + VALID_VOTES_SQL + ") "
                    "QUALIFY row_number() OVER (PARTITION BY user ORDER BY seq DESC) = 1")

STAGED_CHOICES_SQL = "SELECT user, color FROM (" + LATEST_VOTES_SQL + ")"

COLOR_TALLY_SQL = ("SELECT color, count(*) FILTER (WHERE latest) AS count FROM ("
                   "SELECT color, row_number() OVER (PARTITION BY user ORDER BY seq DESC) = 1 AS latest "
                   "FROM (" + VALID_VOTES_SQL + ")) GROUP BY color")

TALLY_CHANGES_SQL = r"""
WITH p AS (SELECT seq, color, lag(color) OVER (PARTITION BY user ORDER BY seq) AS prev
           FROM (""" + VALID_VOTES_SQL + r""")),
d AS (SELECT seq, 0 AS step, prev AS color, -1 AS delta FROM p WHERE prev IS NOT NULL
      UNION ALL SELECT seq, 1 AS step, color, 1 AS delta FROM p)
SELECT seq, CAST(step AS INTEGER) AS step, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY seq, step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM d
"""

VOTE_HISTORY_SQL = (
    "SELECT user, count(*) AS votes, count(*) FILTER (WHERE color <> prev) AS changes, min(seq) AS first_seq, max(seq) AS last_seq "
    "FROM (SELECT *, lag(color) OVER (PARTITION BY user ORDER BY seq) AS prev FROM (" + VALID_VOTES_SQL + ")) GROUP BY user")

DAILY_TALLY_SQL = (
    "WITH v AS (SELECT user, color, seq, CAST(CAST(log_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day "
    "FROM (" + VALID_VOTES_SQL + ") JOIN (SELECT seq, log_time FROM color_votes) USING (seq)), "
    "d AS (SELECT DISTINCT day FROM v), "
    "e AS (SELECT d.day, user, arg_max(color, seq) AS color FROM d JOIN v ON v.day <= d.day GROUP BY d.day, user) "
    "SELECT d.day, c.color, count(e.user) AS count FROM d CROSS JOIN (VALUES ('green'), ('red'), ('blue')) c(color) "
    "LEFT JOIN e ON e.day = d.day AND e.color = c.color GROUP BY d.day, c.color")
