"""Account-balance jobs over a log of JSON transactions.

A record is good when key and value are present and the value is a JSON
object with `amount` and `time` (see `functions.txn_json` for the
coercions); others go to a rejects table with a reason. Records repeating a
`seq` are one record. Per account the jobs keep the number of transactions,
their summed amount and the time text of the last to arrive (largest seq,
not the latest time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import txn_json
from ..operators.aggregates import count_sum_last, merge_count_sum_last
from ..operators.ordered import SeqBuckets, global_position, previous_value, running_sums
from ..sources.logs import distinct_records
from .common import log, materialize, spread, written_once

TXNS = "bank_txns"

# A usable local date-time: yyyy-MM-ddTHH:mm, optionally :ss and a fraction.
USABLE_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"


def parse(txns: DataFrame, *others: str) -> DataFrame:
    """One row per distinct record with `reason` (null when good), `name`, `amount`, `time` and any `others` columns.

    JSON is parsed before de-duplication, so the shuffle carries the compact
    typed fields rather than the raw text (the raw value is kept for
    rejects only); copies of a record parse identically.
    """
    typed = txn_json.with_txn_fields(spread(txns).select("seq", "key", "value", *others))
    typed = typed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return distinct_records(typed)


def good(parsed: DataFrame) -> DataFrame:
    """Good records as `seq, key, name, amount, time`."""
    return parsed.where(F.col("reason").isNull()).select("seq", "key", "name", "amount", "time")


def bad(parsed: DataFrame) -> DataFrame:
    """Records that are not good, as stored, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")


def balances(good_txns: DataFrame) -> DataFrame:
    """`key, count, balance, time` plus `last_seq`; map-side combining absorbs hot accounts."""
    return count_sum_last(good_txns, "key", "amount", "time")


def txn_json_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed transactions; records that are not good are written to the rejects table."""
    txn_rejects(spark, tables)
    return good(parse(log(spark, tables, TXNS)))


def txn_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine table of transaction records that cannot be applied."""
    return materialize(bad(parse(log(spark, tables, TXNS))), "txn_rejects")


def account_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Per account: transactions, summed amount, time of the last to arrive; written as a table.

    The parsed records are reused for the rejects and the balances.
    """
    with written_once(parse(log(spark, tables, TXNS)), "parsed_txns") as parsed:
        materialize(bad(parsed), "txn_rejects")
        return materialize(balances(good(parsed)).drop("last_seq"), "account_balances")


def balance_json_export(spark: SparkSession, tables: str) -> DataFrame:
    """Final balances as a keyed log whose value is `{"count":..,"balance":..,"time":".."}`."""
    b = balances(good(parse(log(spark, tables, TXNS))))
    return materialize(b.select("key", F.to_json(F.struct("count", "balance", "time")).alias("value")),
                       "balance_json_export")


def txn_json_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Each good transaction re-exported with a canonical compact JSON value.

    Field order is name, amount, time; a missing or non-string name is omitted.
    """
    g = good(parse(log(spark, tables, TXNS)))
    return materialize(g.select("seq", "key", F.to_json(F.struct("name", "amount", "time")).alias("value")),
                       "txn_json_publish")


def account_balance_changelog(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Each account's count, balance and time after every good transaction, written append-only."""
    txns = log(spark, tables, TXNS)
    b = SeqBuckets.of(txns, "seq", buckets)
    g = good(parse(txns))
    run = running_sums(g, ["key"], ["seq"], {"count": F.lit(1), "balance": F.col("amount")},
                       b.column("seq"))
    return materialize(run.select("seq", "key", "count", "balance", "time"), "account_balance_changelog")


def balance_changelog_wire(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """The balance changelog as a keyed log: after every good transaction, the account's
    `{"count":..,"balance":..,"time":".."}` as compact JSON, with the transaction's seq."""
    txns = log(spark, tables, TXNS)
    b = SeqBuckets.of(txns, "seq", buckets)
    run = running_sums(good(parse(txns)), ["key"], ["seq"], {"count": F.lit(1), "balance": F.col("amount")},
                       b.column("seq"))
    return materialize(run.select("seq", "key", F.to_json(F.struct("count", "balance", "time")).alias("value")),
                       "balance_changelog_wire")


def customer_balance_fold(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Per account: totals, last time, and the lowest and highest running balance.

    Running balances are bucketed prefix sums, then reduced with an ordinary
    keyed aggregate, so no account is folded in a single task.
    """
    txns = log(spark, tables, TXNS)
    b = SeqBuckets.of(txns, "seq", buckets)
    g = good(parse(txns))
    run = running_sums(g, ["key"], ["seq"], {"running": F.col("amount")}, b.column("seq"))
    return run.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("bigint").alias("balance"),
        F.max_by("time", "seq").alias("time"),
        F.min("running").alias("min_balance"),
        F.max("running").alias("max_balance"))


def late_time_txns(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """Good transactions whose time is earlier than the account's previous good transaction's."""
    txns = log(spark, tables, TXNS)
    b = SeqBuckets.of(txns, "seq", buckets)
    g = good(parse(txns)).select("seq", "key", "time")
    with_prev = previous_value(g, ["key"], "seq", "time", "prev_time", b.column("seq"))

    def usable(c):
        return F.when(F.col(c).rlike(USABLE_TIME), F.col(c).try_cast("timestamp_ntz"))

    return (with_prev.where(usable("time") < usable("prev_time"))
            .select("seq", "key", "time", "prev_time"))


def balance_batch_updates(spark: SparkSession, tables: str, records_per_batch: int = 10_000,
                          buckets: int | None = None) -> DataFrame:
    """Per arrival batch of records, the newest balance of each account changed in it."""
    txns = log(spark, tables, TXNS)
    b = SeqBuckets.of(txns, "seq", buckets)
    with written_once(parse(txns), "parsed_txns") as parsed:
        placed, total = global_position(parsed, "seq", b)
        batched = placed.withColumn("batch", (F.floor(F.col("position") / records_per_batch) + 1)
                                    .cast("bigint"))
        per_batch = (batched.where(F.col("reason").isNull())
                     .groupBy("batch", "key")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
                          F.max_by("time", "seq").alias("time")))
        nb = max(1, -(-total // records_per_batch))
        bb = SeqBuckets(1, nb, min(nb, spark.sparkContext.defaultParallelism * 4))
        run = running_sums(per_batch, ["key"], ["batch"], {"count": F.col("n"), "balance": F.col("amt")},
                           bb.column("batch"))
        return materialize(run.select("batch", "key", "count", "balance", "time"), "balance_batch_updates")


def balances_between(txns: DataFrame, after: int | None, upto: int | None) -> DataFrame:
    """Balances (with `last_seq`) of the records with `after < seq <= upto`."""
    sel = txns
    if after is not None:
        sel = sel.where(F.col("seq") > F.lit(after))
    if upto is not None:
        sel = sel.where(F.col("seq") <= F.lit(upto))
    return balances(good(parse(sel)))


def merge_balances(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert new balances into an existing balances table (both with `last_seq`)."""
    return merge_count_sum_last(existing, update, "key", "time")


# Reference SQL (DuckDB dialect) over a view named `bank_txns`: the same
# validation and coercions written with DuckDB's JSON functions.
TYPED_TXNS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, key, value FROM bank_txns),
j AS (SELECT seq, key, value,
             CASE WHEN key IS NULL THEN 'null_key'
                  WHEN value IS NULL THEN 'null_value'
                  WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'bad_json'
                  WHEN NOT json_exists(value, '$.amount') THEN 'missing_amount'
                  WHEN NOT json_exists(value, '$.time') THEN 'missing_time' END AS reason
      FROM r)
SELECT seq, key, value, reason,
       CASE WHEN reason IS NULL AND json_type(value, '$.name') = 'VARCHAR'
            THEN json_extract_string(value, '$.name') END AS name,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN coalesce(CAST(trunc(TRY_CAST(json_extract_string(value, '$.amount') AS DECIMAL(38, 18))) AS BIGINT), 0)
            WHEN json_type(value, '$.amount') = 'VARCHAR'
              THEN coalesce(CAST(trunc(TRY_CAST(trim(json_extract_string(value, '$.amount'), E' \t\n\r') AS DECIMAL(38, 18))) AS BIGINT), 0)
            WHEN json_type(value, '$.amount') = 'BOOLEAN'
              THEN CASE WHEN json_extract(value, '$.amount')::VARCHAR = 'true' THEN 1 ELSE 0 END
            ELSE 0 END AS amount,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN json_type(value, '$.time') = 'VARCHAR' THEN json_extract_string(value, '$.time')
            WHEN json_type(value, '$.time') = 'NULL' THEN 'null'
            ELSE json_extract(value, '$.time')::VARCHAR END AS time
FROM j
"""

GOOD_TXNS_SQL = ("SELECT seq, key, name, CAST(amount AS BIGINT) AS amount, time FROM (" + TYPED_TXNS_SQL
                 + ") WHERE reason IS NULL")

TXN_REJECTS_SQL = "SELECT seq, key, value, reason FROM (" + TYPED_TXNS_SQL + ") WHERE reason IS NOT NULL"

ACCOUNT_BALANCES_SQL = ("SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance, "
                        "arg_max(time, seq) AS time FROM (" + GOOD_TXNS_SQL + ") GROUP BY key")

BALANCE_CHANGELOG_SQL = (
    "SELECT seq, key, count(*) OVER w AS count, CAST(sum(amount) OVER w AS BIGINT) AS balance, time FROM ("
    + GOOD_TXNS_SQL + ") WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)")

BALANCE_JSON_SQL = ("SELECT key, '{\"count\":' || count || ',\"balance\":' || balance || ',\"time\":' "
                    "|| to_json(time) || '}' AS value FROM (" + ACCOUNT_BALANCES_SQL + ")")

CANONICAL_TXN_JSON_SQL = (
    "SELECT seq, key, '{' || CASE WHEN name IS NOT NULL THEN '\"name\":' || to_json(name) || ',' ELSE '' END "
    "|| '\"amount\":' || amount || ',\"time\":' || to_json(time) || '}' AS value FROM (" + GOOD_TXNS_SQL + ")")

BALANCE_FOLD_SQL = (
    "SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance, arg_max(time, seq) AS time, "
    "CAST(min(running) AS BIGINT) AS min_balance, CAST(max(running) AS BIGINT) AS max_balance FROM ("
    "SELECT *, sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running FROM ("
    + GOOD_TXNS_SQL + ")) GROUP BY key")

LATE_TIMES_SQL = r"""
WITH p AS (SELECT seq, key, time, lag(time) OVER (PARTITION BY key ORDER BY seq) AS prev_time
           FROM (""" + GOOD_TXNS_SQL + r""")),
u AS (SELECT *,
        CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
             THEN TRY_CAST(time AS TIMESTAMP) END AS t,
        CASE WHEN regexp_full_match(prev_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
             THEN TRY_CAST(prev_time AS TIMESTAMP) END AS pt
      FROM p)
SELECT seq, key, time, prev_time FROM u WHERE t < pt
"""

BALANCE_BATCH_UPDATES_SQL = r"""
WITH t AS (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 10000 + 1 AS batch FROM (""" + TYPED_TXNS_SQL + r""")),
per AS (SELECT batch, key, count(*) AS n, sum(amount) AS amt, arg_max(time, seq) AS time
        FROM t WHERE reason IS NULL GROUP BY batch, key)
SELECT CAST(batch AS BIGINT) AS batch, key,
       CAST(sum(n) OVER w AS BIGINT) AS count, CAST(sum(amt) OVER w AS BIGINT) AS balance, time
FROM per WINDOW w AS (PARTITION BY key ORDER BY batch ROWS UNBOUNDED PRECEDING)
"""

BALANCE_CHANGELOG_JSON_SQL = ("SELECT seq, key, '{\"count\":' || count || ',\"balance\":' || balance "
                              "|| ',\"time\":' || to_json(time) || '}' AS value FROM (" + BALANCE_CHANGELOG_SQL + ")")
