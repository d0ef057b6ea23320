"""Streaming jobs over folders of log files or any other stream of log records.

Every job takes its source(s), an output folder and a checkpoint folder. A source
is a folder of log files, or a streaming DataFrame with the log envelope, such as
`sources.logs.read_kafka_log` gives. A job starts a streaming query and returns it. With `available_now=True`
(the default) the query processes what has arrived and stops; run it again
with the same checkpoint to continue with new records only. Otherwise it
keeps running on `processing_time`.

Outputs are exactly-once: each micro-batch writes into a `batch_id` partition
that a replayed batch overwrites (see `sources.sinks`), or uses the file sink,
whose commit log is tied to the checkpoint. Jobs that emit a row for every record carry
their totals in tables (see `carried`); others keep keyed state in the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import txn_json
from ..functions.text import tokens
from ..operators.aggregates import merge_count_sum_last
from ..operators.joins import asof_join, render
from ..operators.ordered import SeqBuckets, newest_before, running_sums
from ..operators.tables import current_table
from ..operators.valid_time import time_buckets, valid_values
from ..plans import balances as balance_plans
from ..plans import votes as vote_plans
from ..plans.accounts import notices, unusual, with_history
from ..sources.logs import read_log, read_log_stream
from ..sources.sinks import write_batch
from .carried import BACKLOG, Carried, saved_state

BatchHook = Callable[[int, str], None]

#: Names under which jobs carry their totals: the color tally, and the balances of accounts.
TALLY_STATE, BALANCE_STATE = "Counts", "bank-balance-agg"


def _start(df: DataFrame, writer, checkpoint: str, available_now: bool, processing_time: str,
           state_partitions: int | None) -> StreamingQuery:
    """Start a query; `state_partitions` sets how many partitions its keyed state has.

    A query copies the session's settings when it starts and its checkpoint
    keeps the partition count from then on, so the setting is applied only
    around `start` and matters only for a new checkpoint. Size it to the
    cluster's cores; Spark's default of 200 is too many for a small stream
    and too few for a large one.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    if not state_partitions:
        return writer.start()
    conf = df.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    before = conf.get(key)
    conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set(key, before)


def _append_files(df: DataFrame, output: str, checkpoint: str, available_now: bool,
                  processing_time: str, state_partitions: int | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(df, w, checkpoint, available_now, processing_time, state_partitions)


def _per_batch(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str,
               available_now: bool, processing_time: str, state_partitions: int | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink)
    return _start(df, w, checkpoint, available_now, processing_time, state_partitions)


def _fan_out(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
             hook: BatchHook | None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that writes one micro-batch to several outputs.

    The batch is cached once and each output is an idempotent per-batch
    write; a failure between writes replays the batch, overwriting whatever
    was written for it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        shared = len(outputs) > 1
        if shared:
            batch.persist()
        try:
            for name, (path, select) in outputs.items():
                write_batch(select(batch), path, batch_id)
                if hook:
                    hook(batch_id, name)
        finally:
            if shared:
                batch.unpersist()
    return sink


def _records(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    return read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger) if isinstance(source, str) else source


def _with_carried(step: Callable[[DataFrame, Carried], dict[str, DataFrame]], outputs: dict[str, str], checkpoint: str,
                  hook: BatchHook | None = None, backlog: DataFrame | None = None,
                  fields: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that gives `step` the batch's new records and the carried tables, and writes the outputs it returns.

    `fields` parses the records first (see `Carried.new_records`).

    A `backlog` of log records is worked off first, in one batch run by the same
    `step`; the stream then goes on from its totals and need not read it. Give it when a job is first started.
    Giving the same one again writes the same rows in place.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        carried = Carried(batch.sparkSession, checkpoint, batch_id)
        try:
            for name, rows in step(carried.new_records(batch, fields), carried).items():
                write_batch(rows, outputs[name], batch_id)
                if hook:
                    hook(batch_id, name)
        finally:
            carried.release()

    if backlog is not None:
        write(backlog, BACKLOG)
    return write


def _lines_tokens(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("value").isNotNull())
                 .select("seq", F.posexplode(tokens("value")).alias("pos", "word")))


def word_count_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Word counts kept up to date; each batch writes the counts that changed.

    The current table is `sources.sinks.latest_by_batch(output, ["word"])`.
    """
    lines = _records(spark, source, max_files_per_trigger)
    counts = _lines_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    sink = _fan_out({"counts": (output, lambda b: b)}, None)
    return _per_batch(counts, sink, checkpoint, "update", available_now, processing_time, state_partitions)


def word_count_changelog_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """A word's running count after each occurrence, written once per token.

    Counts are carried from batch to batch, and each batch's tokens are numbered
    in buckets of its order, so a frequent word is spread over tasks.
    """
    schema = "word string, count bigint"

    def step(lines: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        words, counts = carried.cached(_lines_tokens(lines)), carried.table("counts", ["word"], schema)
        new = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        carried.save("counts", ["word"], _added(counts, new, ["word"]), schema)
        return {"changes": running_sums(words, ["word"], ["seq", "pos"], {"count": F.lit(1)}, SeqBuckets.of(lines).column("seq"), counts)}

    lines = _records(spark, source, max_files_per_trigger)
    return _per_batch(lines, _with_carried(step, {"changes": output}, checkpoint), checkpoint, "append", available_now, processing_time,
                      state_partitions)


def _added(totals: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The totals of the keys in `new`, with `new` added."""
    sums = [c for c in new.columns if c not in keys]
    both = totals.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("_new").alias("_new")).where("_new").drop("_new")


def _valid_votes(votes: DataFrame) -> DataFrame:
    return vote_plans.valid(votes)


_CHOICES, _TALLY = "user string, newest struct<seq: bigint, color: string>", "color string, count bigint"


def _placed_votes(records: DataFrame) -> DataFrame:
    """Valid votes with their place in the log."""
    return vote_plans.valid(records, others=("log_partition", "log_offset"))


def _saved_tally(carried: Carried, tally: DataFrame, changes: DataFrame) -> DataFrame:
    changed = _added(tally, changes.groupBy("color").agg(F.sum("delta").alias("count")), ["color"])
    return carried.save(TALLY_STATE, ["color"], changed, _TALLY)


def _tally_step(votes: DataFrame, carried: Carried) -> DataFrame:
    """The colors that a batch's votes changed, with their counts, zeros included.

    A user's newest vote takes the color back that they had before the batch; the votes between
    the two cancel out. Votes are first reduced to one row for each user and color, so a busy
    user costs no more than others. A vote that arrives after a later vote of its user changes nothing.
    """
    choices, tally = carried.table("choices", ["user"], _CHOICES), carried.table(TALLY_STATE, ["color"], _TALLY)
    latest = votes.groupBy("user", "color").agg(F.max("seq").alias("seq")).join(choices, "user", "left")
    latest = latest.where(F.col("newest").isNull() | (F.col("newest.seq") < F.col("seq")))
    users = latest.groupBy("user").agg(F.max(F.struct("seq", "color")).alias("now"), F.max("newest").alias("before"), F.collect_set("color").alias("colors"))
    users = carried.once(users)
    carried.save("choices", ["user"], users.select("user", F.col("now").alias("newest")), _CHOICES)
    steps = F.concat(F.transform("colors", lambda color: F.struct(color.alias("color"), (color == F.col("now.color")).cast("int").alias("delta"))),
                     F.array(F.struct(F.col("before.color").alias("color"), F.lit(-1).alias("delta"))))
    return _saved_tally(carried, tally, users.select(F.inline(steps)).where(F.col("color").isNotNull()))


def _tally_changes_step(votes: DataFrame, carried: Carried) -> DataFrame:
    """The changes to the tally that a batch's votes cause.

    Each vote takes its user's newest earlier color back. Users' choices and the
    tally are carried; both are continued in buckets of the order, so that neither a busy user
    nor a color with all votes gathers in one task. A vote that arrives after
    a later vote of its user changes nothing.
    """
    bucket = SeqBuckets.of(votes).column("seq")
    choices, tally = carried.table("choices", ["user"], _CHOICES), carried.table(TALLY_STATE, ["color"], _TALLY)
    votes = newest_before(votes.select("seq", "user", "color"), ["user"], F.struct("seq", "color"), ["seq"], "newest", bucket, choices)
    votes = carried.once(votes.where(F.col("newest").isNull() | (F.col("newest.seq") < F.col("seq"))))
    carried.save("choices", ["user"], votes.groupBy("user").agg(F.max(F.struct("seq", "color")).alias("newest")), _CHOICES)
    steps = F.array(F.struct(F.lit(0).alias("step"), F.col("newest.color").alias("color"), F.lit(-1).alias("delta")),
                    F.struct(F.lit(1).alias("step"), F.col("color").alias("color"), F.lit(1).alias("delta")))
    changes = votes.select("seq", F.inline(steps)).where(F.col("color").isNotNull())
    _saved_tally(carried, tally, changes)
    return running_sums(changes, ["color"], ["seq", "step"], {"count": F.col("delta")}, bucket, tally).select("seq", "step", "color", "count")


def preference_tally_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str = "1 minute", state_partitions: int | None = None,
                            on_batch_written: BatchHook | None = None, backlog: DataFrame | None = None) -> StreamingQuery:
    """The color tally, retracting a user's old color when they vote again.

    Each batch writes the colors that changed, zeros included.
    """
    sink = _with_carried(lambda votes, carried: {"tally": _tally_step(votes, carried)}, {"tally": output}, checkpoint, on_batch_written, backlog, _placed_votes)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


def preference_tally_changelog_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                                      max_files_per_trigger: int | None = None, available_now: bool = True,
                                      processing_time: str = "1 minute", state_partitions: int | None = None,
                                      on_batch_written: BatchHook | None = None, backlog: DataFrame | None = None) -> StreamingQuery:
    """Retract-then-add tally changes per vote, written once each."""
    sink = _with_carried(lambda votes, carried: {"changes": _tally_changes_step(votes, carried)}, {"changes": output}, checkpoint, on_batch_written, backlog,
                         _placed_votes)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


_BALANCES = "key string, count bigint, balance bigint, time string, last_seq bigint"


def _typed_txns(records: DataFrame) -> DataFrame:
    """Parsed transactions; only those that are not good keep their text."""
    typed = txn_json.with_txn_fields(records.select("log_partition", "log_offset", F.unix_micros("log_time").alias("clock"), "seq", "key", "value"))
    return typed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def _balances_after(txns: DataFrame, accounts: DataFrame, bucket: Column) -> DataFrame:
    """Good transactions with their account's `count`, `balance` and `time` after each, going on from `accounts`.

    Only a time from before the batch can belong to a later record.
    """
    opening = accounts.withColumn("newest", F.struct(F.col("last_seq").alias("seq"), "time"))
    run = running_sums(txns, ["key"], ["seq"], {"count": F.lit(1), "balance": F.col("amount")}, bucket, opening, also="newest")
    time = F.when(F.col("newest.seq") > F.col("seq"), F.col("newest.time")).otherwise(F.col("time"))
    return run.withColumn("time", time).drop("newest")


def _accounts_of(new: DataFrame, carried: Carried) -> DataFrame:
    """The carried balances of the accounts in `new`, which has one row for each."""
    return carried.table(BALANCE_STATE, ["key"], _BALANCES).join(new.select("key"), "key", "left_semi")


def _save_balances(carried: Carried, accounts: DataFrame, new: DataFrame) -> DataFrame:
    """Add a batch's own balances `new` to those that its accounts had before; returns the sums as carried on."""
    return carried.save(BALANCE_STATE, ["key"], merge_count_sum_last(accounts, new, "key", "time"), _BALANCES)


def account_balances_stream(spark: SparkSession, source: str | DataFrame, output: str, rejects: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str = "1 minute", state_partitions: int | None = None,
                            on_batch_written: BatchHook | None = None, backlog: DataFrame | None = None) -> StreamingQuery:
    """Account balances, exactly once: every record applied once, records sent again ignored.

    Each batch writes the balances that changed (`key, count, balance, time`)
    and the rejected records. A record that arrives late counts, but its time
    doesn't replace a later one. The current table is `sources.sinks.latest_by_batch(output, ["key"])`.
    """
    def step(parsed: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        new = carried.cached(balance_plans.balances(balance_plans.good(parsed)))
        changed = _save_balances(carried, _accounts_of(new, carried), new)
        return {"balances": changed.drop("last_seq"), "rejects": balance_plans.bad(parsed)}

    sink = _with_carried(step, {"balances": output, "rejects": rejects}, checkpoint, on_batch_written, backlog, _typed_txns)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


def account_balance_changelog_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                                     max_files_per_trigger: int | None = None, available_now: bool = True,
                                     processing_time: str = "1 minute", state_partitions: int | None = None,
                                     on_batch_written: BatchHook | None = None) -> StreamingQuery:
    """An account's count, balance and time after every good transaction, written once each.

    The time is that of the record with the largest seq so far.
    """
    def step(parsed: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        good = balance_plans.good(parsed).drop("name")
        new = carried.cached(balance_plans.balances(good))
        accounts = carried.once(_accounts_of(new, carried))
        _save_balances(carried, accounts, new)
        after = _balances_after(good, accounts, SeqBuckets.of(parsed).column("seq"))
        return {"changes": after.select("seq", "key", "count", "balance", "time")}

    sink = _with_carried(step, {"changes": output}, checkpoint, on_batch_written, fields=_typed_txns)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


def txn_ingest_stream(spark: SparkSession, source: str | DataFrame, output: str, rejects: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str = "1 minute", state_partitions: int | None = None,
                      on_batch_written: BatchHook | None = None) -> StreamingQuery:
    """Typed transactions and rejects, each record written once to exactly one of them."""
    def step(parsed: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        return {"typed": balance_plans.good(parsed), "rejects": balance_plans.bad(parsed)}

    sink = _with_carried(step, {"typed": output, "rejects": rejects}, checkpoint, on_batch_written, fields=_typed_txns)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


_HISTORY = "key string, count bigint, total decimal(38,0), squares decimal(38,0)"


def unusual_transactions_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                processing_time: str = "1 minute", state_partitions: int | None = None,
                                on_batch_written: BatchHook | None = None, backlog: DataFrame | None = None) -> StreamingQuery:
    """Transactions far outside their account's usual amounts, once each (see `plans.accounts.unusual`).

    Accounts' histories are built from the `backlog` in one batch run and carried
    on by the stream. Unusual records of the backlog are written too.
    """
    def step(parsed: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        txns = balance_plans.good(parsed)
        history = carried.once(carried.table("history", ["key"], _HISTORY).join(txns.select("key"), "key", "left_semi"))
        new = with_history(txns).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("count", "total", "squares")])
        carried.save("history", ["key"], _added(history, new, ["key"]), _HISTORY)
        return {"unusual": unusual(txns, SeqBuckets.of(parsed).column("seq"), history)}

    sink = _with_carried(step, {"unusual": output}, checkpoint, on_batch_written, backlog, _typed_txns)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


_NOTICES = "key string, from_seq bigint, to_seq bigint, opened bigint, count bigint, balance bigint, time string"


def balance_notices_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                           every_seconds: int = 3600, max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str = "1 minute", state_partitions: int | None = None,
                           on_batch_written: BatchHook | None = None) -> StreamingQuery:
    """Each account's newest balance, at most once every `every_seconds`.

    An account's first transaction opens a notice, which takes in those that
    follow and is sent when its time is over. Time is the log's own clock, the largest
    `log_time` so far in any record, so an account without further
    transactions gets its notice too. Records must arrive in seq order. Notices
    that still wait are in `waiting_notices`.
    """
    wait = every_seconds * 1_000_000

    def step(parsed: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        before = carried.last_rows("clock", "clock bigint").agg(F.max("clock")).first()[0]
        now = parsed.agg(F.greatest(F.max("clock"), F.lit(before).cast("bigint"))).first()[0]
        carried.append("clock", spark.createDataFrame([(now,)], "clock bigint"))

        new = carried.cached(balance_plans.balances(balance_plans.good(parsed)))
        accounts, waiting = carried.once(_accounts_of(new, carried)), carried.last_rows("waiting", _NOTICES)
        _save_balances(carried, accounts, new)
        times = parsed.select("seq", "key", "amount", F.when(F.col("reason").isNull(), F.col("time")).alias("time"), "clock")
        times = newest_before(times, [], F.struct("clock"), ["seq"], "earlier", SeqBuckets.of(parsed).column("seq"))
        txns = times.where(F.col("time").isNotNull()).withColumn("clock", F.greatest("clock", "earlier.clock", F.lit(before).cast("bigint")))
        all_notices = carried.once(notices(txns, waiting, accounts, wait))
        over = F.col("opened") + wait <= now
        carried.append("waiting", all_notices.where(~over))
        return {"notices": all_notices.where(over).drop("opened")}

    sink = _with_carried(step, {"notices": output}, checkpoint, on_batch_written, fields=_typed_txns)
    return _per_batch(_records(spark, source, max_files_per_trigger), sink, checkpoint, "append", available_now, processing_time, state_partitions)


def waiting_notices(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The notices that `balance_notices_stream` has opened and not yet sent."""
    return saved_state(spark, checkpoint).last_rows("waiting", _NOTICES).drop("opened")


def saved_totals(spark: SparkSession, words_checkpoint: str, votes_checkpoint: str, txns_checkpoint: str) -> DataFrame:
    """Current totals of the word, color and balance streams from the state below their checkpoints: `job, key, count, balance, time`.

    Word counts lie in Spark's state store; the color tally and the balances are carried tables.
    """
    words = spark.read.format("statestore").load(words_checkpoint).select(F.col("key.word").alias("key"), F.col("value.count").alias("count"))
    colors = saved_state(spark, votes_checkpoint).table(TALLY_STATE, ["color"], _TALLY).withColumnRenamed("color", "key")
    accounts = saved_state(spark, txns_checkpoint).table(BALANCE_STATE, ["key"], _BALANCES).drop("last_seq")
    jobs = {"word-count": words, "favorite-color": colors, "bank-balance": accounts}
    named = [totals.select(F.lit(job).alias("job"), "*") for job, totals in jobs.items()]
    return named[2].unionByName(named[0], allowMissingColumns=True).unionByName(named[1], allowMissingColumns=True)


def current_profiles_stream(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """The current profile table: each batch upserts changed keys, a null profile deleting.

    The newest record per key is a streaming aggregate; read the table with
    `sources.sinks.latest_by_batch(output, ["key"])` and drop null profiles.
    """
    profiles = _records(spark, source, max_files_per_trigger)
    newest = (profiles.where(F.col("key").isNotNull())
              .groupBy("key").agg(F.max_by(F.struct("seq", "value"), "seq").alias("_r"))
              .select("key", F.col("_r.value").alias("profile")))
    sink = _fan_out({"profiles": (output, lambda b: b)}, None)
    return _per_batch(newest, sink, checkpoint, "update", available_now, processing_time, state_partitions)


_VERSIONS = "seq bigint, key string, value string"


def _both_logs(spark: SparkSession, profiles_source: str | DataFrame, purchases_source: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    """Profile changes and purchases as one stream.

    Both logs number their partitions from 0; those of purchases are counted down from -1 to tell them apart.
    """
    profiles = _records(spark, profiles_source, max_files_per_trigger).where(F.col("key").isNotNull())
    purchases = _records(spark, purchases_source, max_files_per_trigger).withColumn("log_partition", -1 - F.col("log_partition"))
    return profiles.unionByName(purchases)


def purchase_enrichment_stream(spark: SparkSession, profiles_source: str | DataFrame, purchases_source: str | DataFrame,
                               left_output: str, inner_output: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               processing_time: str = "1 minute", state_partitions: int | None = None,
                               on_batch_written: BatchHook | None = None) -> StreamingQuery:
    """Purchases enriched with the profile current at their arrival, from both logs as streams.

    Every version of a profile is carried, so a purchase that arrives late is
    joined to the version of its own time. Each batch writes the left-join rows
    and the inner-join rows.
    """
    def step(records: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        changes = records.where(F.col("log_partition") >= 0).select("seq", "key", "value")
        buys = records.where((F.col("log_partition") < 0) & F.col("key").isNotNull() & F.col("value").isNotNull())
        versions = carried.rows("versions", _VERSIONS).unionByName(changes)
        carried.append("versions", changes)
        enriched = asof_join(buys, versions.join(buys.select("key"), "key", "left_semi"), SeqBuckets.of(records).column("seq"))
        enriched = enriched.select("seq", "key", "value", "profile")
        return {"left": enriched, "inner": enriched.where(F.col("profile").isNotNull())}

    sink = _with_carried(step, {"left": left_output, "inner": inner_output}, checkpoint, on_batch_written)
    return _per_batch(_both_logs(spark, profiles_source, purchases_source, max_files_per_trigger), sink, checkpoint, "append",
                      available_now, processing_time, state_partitions)


_TIMED = "seq bigint, log_time timestamp, key string, value string"


def restated_enrichment_stream(spark: SparkSession, profiles_source: str | DataFrame, purchases_source: str | DataFrame,
                               output: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               processing_time: str = "1 minute", state_partitions: int | None = None,
                               on_batch_written: BatchHook | None = None) -> StreamingQuery:
    """Purchases with the profile valid at their own time, corrected when a profile change arrives late.

    Every purchase is written with its batch. A late change writes again, under
    the same `seq`, the purchases of its user that come after it in time. Read the
    log with `sources.sinks.latest_by_batch(output, ["seq"])`. `restated` tells
    whether the profile differs from the one known when the purchase arrived.
    """
    def step(records: DataFrame, carried: Carried) -> dict[str, DataFrame]:
        columns = ["seq", "log_time", "key", "value"]
        changes = records.where(F.col("log_partition") >= 0).select(*columns)
        buys = records.where((F.col("log_partition") < 0) & F.col("key").isNotNull() & F.col("value").isNotNull()).select(*columns)
        versions = carried.rows("versions", _TIMED).unionByName(changes)
        # No purchase before the earliest change is concerned, so the scan passes over files that hold only such.
        earliest = changes.agg(F.min(F.unix_micros("log_time"))).first()[0]
        written = carried.rows("purchases", _TIMED).where(F.col("log_time") >= F.timestamp_micros(F.lit(earliest).cast("bigint")))
        since = changes.groupBy("key").agg(F.min(F.struct("log_time", "seq")).alias("since"))
        concerned = written.join(since, "key").where(F.struct("log_time", "seq") > F.col("since")).select(*columns)
        carried.append("versions", changes)
        carried.append("purchases", buys)
        due = carried.once(buys.unionByName(concerned))
        versions = carried.once(versions.join(due.select("key"), "key", "left_semi"))
        found = valid_values(due, versions, time_buckets(due, versions), carried.once)
        return {"enriched": found.select("seq", "key", F.col("valid").alias("profile"), render(F.col("value"), F.col("valid")).alias("value"), "restated")}

    sink = _with_carried(step, {"enriched": output}, checkpoint, on_batch_written)
    return _per_batch(_both_logs(spark, profiles_source, purchases_source, max_files_per_trigger), sink, checkpoint, "append",
                      available_now, processing_time, state_partitions)


def enrichment_refreshed_lookup(spark: SparkSession, profiles_path: str, purchases_source: str | DataFrame,
                                output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Purchases joined to the profile table re-read at every batch.

    A static lookup side would be fixed when the query starts; reading the
    profile log inside each batch lets later batches see newer profiles.
    Writes `seq, key, purchase, profile, value` per batch.
    """
    buys = _records(spark, purchases_source, max_files_per_trigger)
    clean = buys.where(F.col("key").isNotNull() & F.col("value").isNotNull()) \
        .select("seq", "key", F.col("value").alias("purchase"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table = current_table(read_log(batch.sparkSession, profiles_path), value_name="profile")
        joined = (batch.dropDuplicates(["seq"]).join(table, "key", "left")
                  .select("seq", "key", "purchase", "profile",
                          render(F.col("purchase"), F.col("profile")).alias("value")))
        write_batch(joined, output, batch_id)

    return _per_batch(clean, sink, checkpoint, "append", available_now, processing_time, state_partitions)


def staging_stream(spark: SparkSession, source: str | DataFrame, staging: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """First job of the staged tally: append cleaned votes, keyed by user, to a staging log."""
    votes = _records(spark, source, max_files_per_trigger)
    staged = _valid_votes(votes).select("seq", F.col("user").alias("key"), F.col("color").alias("value"))
    return _append_files(staged, staging, checkpoint, available_now, processing_time, state_partitions)


def staged_choices_stream(spark: SparkSession, staging: str, output: str, checkpoint: str,
                          available_now: bool = True, processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Second job: read the staging log as an upsert table of each user's current color."""
    staged = spark.readStream.schema("seq bigint, key string, value string").parquet(staging)
    table = (staged.groupBy("key").agg(F.max_by("value", "seq").alias("color"))
             .select(F.col("key").alias("user"), "color"))
    sink = _fan_out({"choices": (output, lambda b: b)}, None)
    return _per_batch(table, sink, checkpoint, "update", available_now, processing_time, state_partitions)
