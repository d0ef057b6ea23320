"""Streaming jobs on small made-up logs that arrive as files, with stops and restarts.

Each test delivers a few files, runs the job to completion (available-now
trigger), delivers more, and restarts from the same checkpoint; the final
output must equal the batch result, with nothing applied twice.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators.ranges import RANGES, each_once, not_applied, with_applied
from changeflow.plans import balances, votes, words
from changeflow.sources.logs import LOG_SCHEMA
from changeflow.sources.sinks import BATCH_COLUMN, compact_batches, latest_by_batch, read_batches, write_batch
from changeflow.streaming import jobs
from changeflow.streaming.carried import Carried

from .compare import diff
from .conftest import write_log

LINES = [[(1, None, "the cat"), (2, None, "The dog")], [(3, None, "the  end "), (4, None, None)],
         [(5, None, "CAT cat"), (6, None, "")]]


def _deliver(spark, folder, name, chunks):
    for rows in chunks:
        write_log(spark, folder, name, rows, mode="append", as_file=False)


def _run(query):
    query.awaitTermination()


def test_word_count_stream_survives_restart(spark, scratch):
    src, out, ck = f"{scratch}/lines", f"{scratch}/out", f"{scratch}/ck"
    _deliver(spark, scratch, "lines", LINES[:2])
    _run(jobs.word_count_stream(spark, src, out, ck, max_files_per_trigger=1))
    _deliver(spark, scratch, "lines", LINES[2:])
    _run(jobs.word_count_stream(spark, src, out, ck, max_files_per_trigger=1))
    got = {r.word: r["count"] for r in latest_by_batch(spark, out, ["word"]).collect()}
    write_log(spark, scratch, "text_lines", [r for chunk in LINES for r in chunk])
    expected = {r.word: r["count"] for r in words.count_words(words.log(spark, scratch, "text_lines")).collect()}
    assert got == expected == {"the": 3, "cat": 3, "dog": 1, "": 2, "end": 1}


def test_word_changelog_stream_appends_each_row_once(spark, scratch):
    src, out, ck = f"{scratch}/lines", f"{scratch}/out", f"{scratch}/ck"
    _deliver(spark, scratch, "lines", LINES[:1])
    _run(jobs.word_count_changelog_stream(spark, src, out, ck, max_files_per_trigger=1))
    _deliver(spark, scratch, "lines", LINES[1:])
    _run(jobs.word_count_changelog_stream(spark, src, out, ck, max_files_per_trigger=1))
    _run(jobs.word_count_changelog_stream(spark, src, out, ck, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "pos", "word", "count").collect())
    assert got == [(1, 0, "the", 1), (1, 1, "cat", 1), (2, 0, "the", 2), (2, 1, "dog", 1),
                   (3, 0, "the", 3), (3, 1, "", 1), (3, 2, "end", 1), (5, 0, "cat", 2), (5, 1, "cat", 3),
                   (6, 0, "", 2)]


VOTES = [[(1, None, "ana,blue"), (2, None, "ben,green")], [(3, None, "ANA,Red"), (4, None, "cy,red")],
         [(5, None, "ben,yellow"), (9, None, "cy,red")]]


def test_tally_streams_retract_across_restart(spark, scratch):
    src = f"{scratch}/votes"
    _deliver(spark, scratch, "votes", VOTES[:2])
    _run(jobs.preference_tally_stream(spark, src, f"{scratch}/t", f"{scratch}/ck1", max_files_per_trigger=1))
    _run(jobs.preference_tally_changelog_stream(spark, src, f"{scratch}/c", f"{scratch}/ck2",
                                                max_files_per_trigger=1))
    _deliver(spark, scratch, "votes", VOTES[2:])
    _run(jobs.preference_tally_stream(spark, src, f"{scratch}/t", f"{scratch}/ck1", max_files_per_trigger=1))
    _run(jobs.preference_tally_changelog_stream(spark, src, f"{scratch}/c", f"{scratch}/ck2",
                                                max_files_per_trigger=1))
    tally = {r.color: r["count"] for r in latest_by_batch(spark, f"{scratch}/t", ["color"]).collect()}
    assert tally == {"blue": 0, "green": 1, "red": 2}
    changes = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/c").select("seq", "step", "color", "count")
                     .collect())
    assert changes == [(1, 1, "blue", 1), (2, 1, "green", 1), (3, 0, "blue", 0), (3, 1, "red", 1),
                       (4, 1, "red", 2), (9, 0, "red", 1), (9, 1, "red", 2)]


# Made-up transactions; the chunk lists repeat some records on purpose.
TXNS = [
    [(1, "A", '{"amount":5,"time":"t1"}'), (2, "B", '{"amount":"7.9","time":"t2"}'), (2, "B", '{"amount":"7.9","time":"t2"}')],
    [(3, "A", '{"amount":-2,"time":"t3"}'), (4, None, '{"amount":1,"time":"t4"}'), (5, "A", "not json")],
    [(1, "A", '{"amount":5,"time":"t1"}'), (6, "B", '{"amount":true,"time":null}'), (7, "C", '{"time":"t7"}')],
    [(8, "A", '{"amount":10,"time":"t0"}')],
]


class FailOnce:
    def __init__(self, batch_id):
        self.batch_id, self.fired = batch_id, False

    def __call__(self, batch_id, output):
        if batch_id == self.batch_id and not self.fired:
            self.fired = True
            raise RuntimeError("stop injected between two writes of a batch")


def test_balances_exactly_once_with_failure_and_replays(spark, scratch):
    src, out, rej, ck = f"{scratch}/txns", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/ck"

    def start(hook=None):
        return jobs.account_balances_stream(spark, src, out, rej, ck, max_files_per_trigger=1,
                                            on_batch_written=hook)

    _deliver(spark, scratch, "txns", TXNS[:2])
    _run(start())
    _deliver(spark, scratch, "txns", TXNS[2:3])
    hook = FailOnce(batch_id=2)
    with pytest.raises(Exception):
        start(hook).awaitTermination()
    assert hook.fired
    _run(start())
    _deliver(spark, scratch, "txns", TXNS[3:])
    _run(start())
    got = sorted(tuple(r) for r in latest_by_batch(spark, out, ["key"]).select("key", "count", "balance", "time")
                 .collect())
    assert got == [("A", 3, 13, "t0"), ("B", 2, 8, "null")]
    rejects = read_batches(spark, rej)
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [(4, "null_key"), (5, "bad_json"),
                                                                    (7, "missing_amount")]
    write_log(spark, scratch, "bank_txns", [r for chunk in TXNS for r in chunk])
    batch = sorted(tuple(r) for r in balances.account_balances(spark, scratch).collect())
    assert got == batch


def test_ingest_stream_writes_each_record_once(spark, scratch):
    src, out, rej, ck = f"{scratch}/txns", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/ck"
    _deliver(spark, scratch, "txns", TXNS[:2])
    _run(jobs.txn_ingest_stream(spark, src, out, rej, ck, max_files_per_trigger=1))
    _deliver(spark, scratch, "txns", TXNS[2:])
    _run(jobs.txn_ingest_stream(spark, src, out, rej, ck, max_files_per_trigger=1))
    typed = read_batches(spark, out).drop(BATCH_COLUMN)
    seqs = [r.seq for r in typed.collect()] + [r.seq for r in read_batches(spark, rej).collect()]
    assert sorted(seqs) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert sorted(r.amount for r in typed.collect()) == [-2, 1, 5, 7, 10]


def test_enrichment_stream_equals_live_batch(spark, scratch):
    profiles = [[(20, "user-7", "City=Bern")], [(24, "user-8", "City=Oslo"), (31, "user-7", "City=Graz")],
                [(36, "user-7", None), (41, "user-7", "City=Linz"), (42, "user-8", None)]]
    purchases = [[(12, "user-7", "Desk Fan (1)"), (22, "user-7", "Kettle (2)")], [(26, "user-8", "Rug (1)"), (34, "user-7", "Mug (6)")],
                 [(38, "user-7", "Shelf (1)"), (44, "user-7", "Chair (4)"), (44, "user-7", "Chair (4)"), (21, "user-9", "Vase (1)")]]

    def start():
        return jobs.purchase_enrichment_stream(spark, f"{scratch}/prof", f"{scratch}/buys", f"{scratch}/left",
                                               f"{scratch}/inner", f"{scratch}/ck", max_files_per_trigger=1)

    for i in range(3):
        _deliver(spark, scratch, "prof", profiles[i:i + 1])
        _deliver(spark, scratch, "buys", purchases[i:i + 1])
        if i != 1:
            _run(start())
    left = {r.seq: r.value for r in read_batches(spark, f"{scratch}/left").collect()}
    inner = sorted(r.seq for r in read_batches(spark, f"{scratch}/inner").collect())
    assert left == {12: "Purchase: Desk Fan (1), User: null", 22: "Purchase: Kettle (2), User: City=Bern", 26: "Purchase: Rug (1), User: City=Oslo",
                    34: "Purchase: Mug (6), User: City=Graz", 38: "Purchase: Shelf (1), User: null", 44: "Purchase: Chair (4), User: City=Linz",
                    21: "Purchase: Vase (1), User: null"}
    assert inner == [22, 26, 34, 44]


def test_late_purchase_gets_the_profile_of_its_own_time(spark, scratch):
    start = lambda: jobs.purchase_enrichment_stream(spark, f"{scratch}/prof", f"{scratch}/buys", f"{scratch}/left", f"{scratch}/inner", f"{scratch}/ck")
    _deliver(spark, scratch, "prof", [[(1, "u", "first"), (5, "u", "second"), (8, "u", None)]])
    _deliver(spark, scratch, "buys", [[(9, "u", "cup")]])
    _run(start())
    _deliver(spark, scratch, "buys", [[(3, "u", "mug"), (6, "u", "pen"), (9, "u", "cup"), (2, None, "ink")]])
    _run(start())
    rows = read_batches(spark, f"{scratch}/left").collect()
    assert sorted((r.seq, r.profile) for r in rows) == [(3, "first"), (6, "second"), (9, None)]


def test_late_transaction_counts_once(spark, scratch):
    src, out, rej, ck = f"{scratch}/txns", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/ck"
    txn = lambda seq, amount: (seq, "ACC-0000000003", f'{{"amount":{amount},"time":"t{seq}"}}')
    for rows in ([txn(10, 5)], [txn(7, 3)], [txn(10, 5), txn(7, 3)]):
        _deliver(spark, scratch, "txns", [rows])
        _run(jobs.account_balances_stream(spark, src, out, rej, ck))
    assert [tuple(r) for r in latest_by_batch(spark, out, ["key"]).select("count", "balance", "time").collect()] == [(2, 8, "t10")]


def test_current_profiles_stream_applies_deletes(spark, scratch):
    chunks = [[(1, "u1", "A"), (2, "u2", "B")], [(3, "u1", None), (4, None, "X")], [(5, "u1", "A3"), (6, "u2", None)]]
    _deliver(spark, scratch, "prof", chunks[:2])
    _run(jobs.current_profiles_stream(spark, f"{scratch}/prof", f"{scratch}/out", f"{scratch}/ck",
                                      max_files_per_trigger=1))
    mid = latest_by_batch(spark, f"{scratch}/out", ["key"]).where(F.col("profile").isNotNull())
    assert {r.key: r.profile for r in mid.collect()} == {"u2": "B"}
    _deliver(spark, scratch, "prof", chunks[2:])
    _run(jobs.current_profiles_stream(spark, f"{scratch}/prof", f"{scratch}/out", f"{scratch}/ck",
                                      max_files_per_trigger=1))
    final = latest_by_batch(spark, f"{scratch}/out", ["key"]).where(F.col("profile").isNotNull())
    assert {r.key: r.profile for r in final.collect()} == {"u1": "A3"}


def test_staged_vote_jobs_keep_their_own_progress(spark, scratch):
    def run_both():
        _run(jobs.staging_stream(spark, f"{scratch}/votes", f"{scratch}/stage", f"{scratch}/ck1"))
        _run(jobs.staged_choices_stream(spark, f"{scratch}/stage", f"{scratch}/out", f"{scratch}/ck2"))

    _deliver(spark, scratch, "votes", VOTES[:2])
    run_both()
    _deliver(spark, scratch, "votes", VOTES[2:])
    run_both()
    got = {r.user: r.color for r in latest_by_batch(spark, f"{scratch}/out", ["user"]).collect()}
    assert got == {"ana": "red", "ben": "green", "cy": "red"}
    staged = spark.read.parquet(f"{scratch}/stage")
    assert staged.count() == votes.valid(staged.sparkSession.createDataFrame(
        [r for chunk in VOTES for r in chunk], "seq long, key string, value string")).count() == 5


def test_refreshed_lookup_sees_newer_profiles_in_later_batches(spark, scratch):
    prof, buys, out, ck = f"{scratch}/prof", f"{scratch}/buys", f"{scratch}/out", f"{scratch}/ck"

    def run():
        _run(jobs.enrichment_refreshed_lookup(spark, prof, buys, out, ck, max_files_per_trigger=1))

    _deliver(spark, scratch, "prof", [[(1, "u1", "First=A"), (2, "u2", "First=B")]])
    _deliver(spark, scratch, "buys", [[(3, "u1", "tea"), (4, "u2", "jam"), (5, "u3", "pen")]])
    run()
    _deliver(spark, scratch, "prof", [[(6, "u1", "First=A2"), (7, "u2", None), (8, "u3", "First=C")]])
    _deliver(spark, scratch, "buys", [[(9, "u1", "cup"), (10, "u2", "mug"), (11, "u3", "ink")]])
    run()
    got = {r.seq: (r[BATCH_COLUMN], r.value) for r in read_batches(spark, out).collect()}
    assert got[3][1] == "Purchase: tea, User: First=A"
    assert got[5][1] == "Purchase: pen, User: null"
    assert got[9][1] == "Purchase: cup, User: First=A2"
    assert got[10][1] == "Purchase: mug, User: null"
    assert got[11][1] == "Purchase: ink, User: First=C"
    assert got[3][0] < got[9][0]


def test_hot_color_votes_equal_the_batch_changelog_after_a_failure(spark, scratch):
    """All votes but a few are for one color; a run fails after its first write, and records are sent again."""
    rows = [(k, None, f"u{k * 7 % 23},{'red' if k % 9 else 'Blue'}") for k in range(1, 160)]
    _deliver(spark, scratch, "votes", [rows[:60]])
    start = lambda hook=None: jobs.preference_tally_changelog_stream(spark, f"{scratch}/votes", f"{scratch}/c", f"{scratch}/ck", on_batch_written=hook)
    _run(start())
    _deliver(spark, scratch, "votes", [rows[40:]])
    with pytest.raises(Exception):
        start(FailOnce(batch_id=1)).awaitTermination()
    _run(start())
    write_log(spark, scratch, "color_votes", rows)
    changes = lambda df: sorted(tuple(r) for r in df.select("seq", "step", "color", "count").collect())
    assert changes(read_batches(spark, f"{scratch}/c")) == changes(votes.preference_tally_changelog(spark, scratch))


def test_balance_changelog_counts_late_records_once(spark, scratch):
    txn = lambda seq, amount: (seq, "A", f'{{"amount":{amount},"time":"t{seq}"}}')
    for rows in ([txn(1, 5), txn(10, 5)], [txn(7, 3), txn(10, 5), txn(12, 1)], [txn(7, 3), txn(1, 5)]):
        _deliver(spark, scratch, "txns", [rows])
        _run(jobs.account_balance_changelog_stream(spark, f"{scratch}/txns", f"{scratch}/out", f"{scratch}/ck"))
    rows = read_batches(spark, f"{scratch}/out").select("seq", "count", "balance", "time").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 5, "t1"), (7, 3, 13, "t10"), (10, 2, 10, "t10"), (12, 4, 14, "t12")]


def test_compacted_batches_read_the_same(spark, scratch):
    schema, rows = "key string, n bigint", [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), ("b", None)], [("a", 4)]]
    for k, batch in enumerate(rows):
        write_batch(spark.createDataFrame(batch, schema), scratch, k)
    table = lambda **upto: sorted(map(tuple, latest_by_batch(spark, scratch, ["key"], schema, **upto).collect()))
    expected = {k: table(before=k) for k in (1, 2, 3, 4)}
    assert expected[3] == [("a", 2), ("b", None), ("c", 3)]
    for upto in (1, 2, 1):
        compact_batches(spark, scratch, ["key"], schema, upto=upto)
        assert {k: table(before=k) for k in expected} == expected and table() == expected[4]
    # A compaction that fails before its last write leaves a folder that nothing reads.
    write_batch(spark.createDataFrame([("x", 0)], schema), f"{scratch}/_compacted/upto=3", 0)
    assert table() == expected[4]
    compact_batches(spark, scratch, ["key"], schema)
    assert table() == expected[4]


def test_applied_ranges_follow_a_plain_set(spark):
    rng, applied, ranges = random.Random(3), set(), spark.createDataFrame([], RANGES)
    for _ in range(5):
        sent = [(rng.randrange(2), rng.randrange(60)) for _ in range(25)]
        records = spark.createDataFrame(sent, "log_partition int, log_offset bigint")
        new = not_applied(records, ranges, page=8).distinct().collect()
        assert {tuple(r) for r in new} == set(sent) - applied
        applied |= set(sent)
        rows = with_applied(ranges, records, page=8).collect()
        ranges = spark.createDataFrame(rows, RANGES)
        assert {(r.log_partition, x) for r in rows for x in range(r.first, r.last + 1)} == applied
        assert all((r.log_partition, r.last + 1) not in applied for r in rows)


def _txn(seq, key, amount):
    """A made-up transaction."""
    return seq, key, f'{{"amount":{amount},"time":"t{seq}"}}'


def test_a_stream_goes_on_from_its_backlog(spark, scratch):
    """The backlog is worked off in one batch run; records of it that arrive again count no second time."""
    rng = random.Random(5)
    rows = [_txn(k, rng.choice("AAB"), rng.randint(-9, 9)) for k in range(1, 60)]
    write_log(spark, scratch, "bank_txns", rows)
    log = words.log(spark, scratch, "bank_txns")
    start = lambda **first: jobs.account_balances_stream(spark, f"{scratch}/txns", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/ck", **first)
    _deliver(spark, scratch, "txns", [rows[30:40]])
    _run(start(backlog=log.where("seq <= 35")))
    _deliver(spark, scratch, "txns", [rows[:5] + rows[40:]])
    _run(start())
    table = lambda df: sorted(map(tuple, df.select("key", "count", "balance", "time").collect()))
    expected = table(balances.account_balances(spark, scratch))
    assert table(latest_by_batch(spark, f"{scratch}/out", ["key"])) == expected
    assert table(jobs.saved_state(spark, f"{scratch}/ck").table(jobs.BALANCE_STATE, ["key"], jobs._BALANCES)) == expected


def notices_plainly(rows, wait):
    clock, totals, current, out = None, {}, {}, []
    for seq, _, _, time, key, value in rows:
        clock = max(clock or time, time)
        if key is None:
            continue
        count, balance = totals.get(key, (0, 0))
        totals[key] = count + 1, balance + int(value.split(":")[1].split(",")[0])
        if key not in current or clock >= current[key][0] + wait:
            current[key] = [clock, key, seq]
            out.append(current[key])
        current[key][3:] = [seq, *totals[key], f"t{seq}"]
    return sorted((tuple(n[1:]) for n in out), key=lambda n: n[1])


def test_notices_at_most_once_an_hour(spark, scratch):
    """Made-up transactions every few minutes, some stamped late, in runs of any length."""
    rng, at, rows = random.Random(2), dt.datetime(2026, 1, 1), []
    for seq in range(1, 240):
        at += dt.timedelta(minutes=rng.choice([0, 1, 5, 20, 60]))
        _, key, value = _txn(seq, rng.choice(["A", "A", "A", "B", "C", None]), rng.randint(-9, 9))
        rows.append((seq, 0, seq, at - dt.timedelta(minutes=rng.choice([0, 0, 0, 90])), key, value))
    rows.append((240, 0, 240, at, "D", _txn(240, "D", 1)[2]))
    for part in (rows[:100], rows[100:103], rows[103:]):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/txns")
        _run(jobs.balance_notices_stream(spark, f"{scratch}/txns", f"{scratch}/out", f"{scratch}/ck"))
    sent, waiting = read_batches(spark, f"{scratch}/out").drop(BATCH_COLUMN), jobs.waiting_notices(spark, f"{scratch}/ck")
    columns = ["key", "from_seq", "to_seq", "count", "balance", "time"]
    assert "D" in {r.key for r in waiting.collect()} and sent.count() > 50
    assert [tuple(r) for r in sent.unionByName(waiting).select(*columns).orderBy("from_seq").collect()] == notices_plainly(rows, dt.timedelta(hours=1))


def test_totals_can_be_read_from_saved_state(spark, scratch):
    def run(first, end):
        for name, chunks in (("lines", LINES), ("votes", VOTES), ("txns", TXNS)):
            _deliver(spark, scratch, name, chunks[first:end])
        _run(jobs.word_count_stream(spark, f"{scratch}/lines", f"{scratch}/o1", f"{scratch}/c1"))
        _run(jobs.preference_tally_stream(spark, f"{scratch}/votes", f"{scratch}/o2", f"{scratch}/c2"))
        _run(jobs.account_balances_stream(spark, f"{scratch}/txns", f"{scratch}/o3", f"{scratch}/o4", f"{scratch}/c3"))
        return {tuple(r) for r in jobs.saved_totals(spark, *[f"{scratch}/c{i}" for i in (1, 2, 3)]).select("job", "key", "count", "balance", "time").collect()}

    assert ("favorite-color", "blue", 1, None, None) in run(0, 1)
    assert run(1, 3) == {("word-count", w, n, None, None) for w, n in {"the": 3, "cat": 3, "dog": 1, "": 2, "end": 1}.items()} | {
        ("favorite-color", c, n, None, None) for c, n in {"blue": 0, "green": 1, "red": 2}.items()} | {
        ("bank-balance", "A", 2, 3, "t3"), ("bank-balance", "B", 2, 8, "null")}


def test_a_batch_saves_only_its_own_offsets(spark, scratch):
    """Saved progress grows with the log, not with the log times its batches."""
    for k in range(4):
        write_log(spark, scratch, "txns", [_txn(100 * k + 2 * n, "A", 1) for n in range(20)], mode="append", as_file=False)
        _run(jobs.txn_ingest_stream(spark, f"{scratch}/txns", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/ck"))
    assert read_batches(spark, f"{scratch}/ck/carried/applied", RANGES).count() == 80


def test_repeated_records_are_dropped_with_one_sort(spark):
    """Whole records are sorted once, after their shuffle, and copies of an offset in another partition stay."""
    rows = [(k % 3, k // 3, f"v{k}") for k in range(90)]
    once = each_once(spark.createDataFrame(rows + rows[:40] + rows[:5], "log_partition int, log_offset bigint, value string"), page=7)
    assert sorted(map(tuple, once.collect())) == sorted(rows)
    plan = once._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan and plan.count("Window") == 1


def test_a_stream_shuffles_no_transactions_to_find_their_accounts(spark, scratch, monkeypatch):
    """The carried balances are looked up with one row for each account of the batch, however busy it is."""
    looked_up, accounts_of = [], jobs._accounts_of
    monkeypatch.setattr(jobs, "_accounts_of", lambda new, carried: looked_up.append(new.count()) or accounts_of(new, carried))
    _deliver(spark, scratch, "txns", [[_txn(k, "AB"[k % 2], 1) for k in range(1, 60)]])
    _run(jobs.account_balances_stream(spark, f"{scratch}/txns", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/ck"))
    assert looked_up == [2]


def test_a_busy_voter_costs_the_tally_one_row(spark, scratch, monkeypatch):
    kept, once = [], Carried.once

    def counted(self, rows):
        rows = once(self, rows)
        kept.append(rows.count())
        return rows

    monkeypatch.setattr(Carried, "once", counted)
    _deliver(spark, scratch, "votes", [[(i, None, f"ana,{'red' if i % 2 else 'blue'}") for i in range(1, 51)]])
    _run(jobs.preference_tally_stream(spark, f"{scratch}/votes", f"{scratch}/t", f"{scratch}/ck"))
    assert {tuple(r) for r in latest_by_batch(spark, f"{scratch}/t", ["color"]).collect()} == {("red", 0), ("blue", 1)} and kept == [1]
