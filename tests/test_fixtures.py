"""End-to-end jobs on small hand-built logs with known answers."""

from __future__ import annotations

from changeflow.plans import balances, enrichment, incremental, votes, words

from .conftest import write_log


def test_word_changelog_numbers_every_occurrence(spark, scratch):
    write_log(spark, scratch, "text_lines", [(4, "feed-2", "rain, Wind rain"), (9, None, None), (11, None, "WIND  rain,"), (30, None, "wind")])
    rows = sorted(tuple(r) for r in words.word_count_changelog(spark, scratch, buckets=3).collect())
    assert rows == [(4, 0, "rain,", 1), (4, 1, "wind", 1), (4, 2, "rain", 1),
                    (11, 0, "wind", 2), (11, 1, "", 1), (11, 2, "rain,", 2), (30, 0, "wind", 3)]


def test_word_count_edges(spark, scratch):
    write_log(spark, scratch, "text_lines", [(1, None, ""), (2, "feed-1", " "), (3, None, " a"), (4, None, "a  b"),
                                             (5, None, "a b "), (6, None, None), (7, None, "A\tb")])
    got = {r.word: r["count"] for r in words.word_count(spark, scratch).collect()}
    assert got == {"": 3, "a": 3, "b": 2, "a\tb": 1}
    wire = {r.key: bytes(r.value) for r in words.word_count_wire(spark, scratch).collect()}
    assert wire["a"] == (3).to_bytes(8, "big")
    top = [tuple(r) for r in words.top_words(spark, scratch, k=2).collect()]
    assert top == [(1, "", 3), (2, "a", 3)]


def test_word_count_batch_updates(spark, scratch):
    write_log(spark, scratch, "text_lines", [(10, None, "x y"), (20, None, None), (30, None, "x"),
                                             (40, None, "z x"), (50, None, "y")])
    rows = sorted(tuple(r) for r in words.word_count_batch_updates(spark, scratch, rows_per_batch=2).collect())
    assert rows == [(1, "x", 1), (1, "y", 1), (2, "x", 3), (2, "z", 1), (3, "y", 2)]


VOTES = [(1, None, "ana,blue"), (2, None, "ben,green"), (3, "tag", "ANA,Red"), (4, None, "cy,red"),
         (5, None, "ben,yellow"), (6, None, "dee, blue"), (7, None, "dee,blue,red"), (8, None, "zoé,blue"),
         (9, None, "cy,red"), (10, None, None)]


def test_tally_keeps_emptied_color_at_zero(spark, scratch):
    write_log(spark, scratch, "color_votes", VOTES)
    got = {r.color: r["count"] for r in votes.preference_tally(spark, scratch).collect()}
    assert got == {"blue": 0, "green": 1, "red": 2}


def test_tally_changelog_retracts_then_adds(spark, scratch):
    write_log(spark, scratch, "color_votes", VOTES)
    rows = sorted(tuple(r) for r in votes.preference_tally_changelog(spark, scratch, buckets=4).collect())
    assert rows == [(1, 1, "blue", 1), (2, 1, "green", 1), (3, 0, "blue", 0), (3, 1, "red", 1),
                    (4, 1, "red", 2), (9, 0, "red", 1), (9, 1, "red", 2)]


def test_vote_rejects_reasons(spark, scratch):
    write_log(spark, scratch, "color_votes", VOTES)
    got = {r.seq: r.reason for r in votes.vote_rejects(spark, scratch).collect()}
    assert got == {5: "color_not_allowed", 6: "bad_format", 7: "bad_format", 8: "bad_format", 10: "null_value"}


TXNS = [
    (1, "ACC-0000000011", '{"name":"J","amount":100,"time":"2024-01-01T10:00:00.123456"}'),
    (2, "ACC-0000000007", '{"name":"ACC-0000000007","amount":0,"time":"2024-01-01T10:01"}'),
    (3, "ACC-0000000011", '{"amount":250,"time":"2024-01-01T10:02:30"}'),
    (4, "ACC-0000000011", '{"name":"J","amount":-50,"time":"2024-01-01T09:00:01"}'),
    (5, None, '{"name":"X","amount":999,"time":"2024-01-01T10:03:01"}'),
    (6, "ACC-0000000020", '{"name":"S","amount":2147483647,"time":"2024-01-01T10:04:01"}'),
    (7, "ACC-0000000020", '{"name":"S","amount":1,"time":"2024-01-01T10:05:01"}'),
    (7, "ACC-0000000020", '{"name":"S","amount":1,"time":"2024-01-01T10:05:01"}'),
]


def test_balances_last_to_arrive_and_64_bit(spark, scratch):
    write_log(spark, scratch, "bank_txns", TXNS)
    got = sorted(tuple(r) for r in balances.account_balances(spark, scratch).collect())
    assert got == [("ACC-0000000007", 1, 0, "2024-01-01T10:01"), ("ACC-0000000011", 3, 300, "2024-01-01T09:00:01"),
                   ("ACC-0000000020", 2, 2147483648, "2024-01-01T10:05:01")]
    wire = {r.key: r.value for r in balances.balance_json_export(spark, scratch).collect()}
    assert wire["ACC-0000000011"] == '{"count":3,"balance":300,"time":"2024-01-01T09:00:01"}'


def test_balance_changelog_and_fold(spark, scratch):
    write_log(spark, scratch, "bank_txns", TXNS)
    rows = sorted(tuple(r) for r in balances.account_balance_changelog(spark, scratch, buckets=3).collect())
    assert rows == [(1, "ACC-0000000011", 1, 100, "2024-01-01T10:00:00.123456"), (2, "ACC-0000000007", 1, 0, "2024-01-01T10:01"),
                    (3, "ACC-0000000011", 2, 350, "2024-01-01T10:02:30"), (4, "ACC-0000000011", 3, 300, "2024-01-01T09:00:01"),
                    (6, "ACC-0000000020", 1, 2147483647, "2024-01-01T10:04:01"),
                    (7, "ACC-0000000020", 2, 2147483648, "2024-01-01T10:05:01")]
    fold = {r.key: (r.min_balance, r.max_balance) for r in balances.customer_balance_fold(spark, scratch).collect()}
    assert fold == {"ACC-0000000011": (100, 350), "ACC-0000000007": (0, 0), "ACC-0000000020": (2147483647, 2147483648)}
    late = [tuple(r) for r in balances.late_time_txns(spark, scratch).collect()]
    assert late == [(4, "ACC-0000000011", "2024-01-01T09:00:01", "2024-01-01T10:02:30")]


def test_balances_merge_equals_single_run(spark, scratch):
    write_log(spark, scratch, "bank_txns", TXNS)
    whole = sorted(tuple(r) for r in balances.account_balances(spark, scratch).collect())
    for split in (0, 3, 4, 6, 100):
        merged = sorted(tuple(r) for r in incremental.account_balances_merge(spark, scratch, split).collect())
        assert merged == whole, split


# user-7 signs up after a first purchase, moves, leaves and returns; user-8 leaves for good; user-9 never signs up.
PROFILES = [(20, "user-7", "City=Bern"), (24, "user-8", "City=Oslo"), (31, "user-7", "City=Graz"), (33, "user-8", None),
            (36, "user-7", None), (41, "user-7", "City=Linz"), (43, None, "City=Rome")]
PURCHASES = [(12, "user-7", "Desk Fan (1)"), (22, "user-7", "Kettle (2)"), (26, "user-8", "Rug (1)"), (34, "user-7", "Mug (6)"), (35, "user-8", "Lamp (1)"),
             (38, "user-7", "Shelf (1)"), (44, "user-7", "Chair (4)"), (45, "user-9", "Vase (1)"), (45, "user-9", "Vase (1)"), (47, "user-8", None)]


def _setup_enrichment(spark, scratch):
    write_log(spark, scratch, "profile_changes", PROFILES)
    write_log(spark, scratch, "purchase_events", PURCHASES)


def test_live_enrichment_sees_profile_at_arrival(spark, scratch):
    _setup_enrichment(spark, scratch)
    left = {r.seq: r.profile for r in enrichment.asof_join_left(spark, scratch, buckets=3).collect()}
    assert left == {12: None, 22: "City=Bern", 26: "City=Oslo", 34: "City=Graz", 35: None, 38: None, 44: "City=Linz", 45: None}
    assert sorted(r.seq for r in enrichment.asof_join_inner(spark, scratch).collect()) == [22, 26, 34, 44]
    reasons = {r.seq: r.reason for r in enrichment.unmatched_purchases(spark, scratch).collect()}
    assert reasons == {12: "no_profile", 35: "deleted", 38: "deleted", 45: "no_profile"}
    values = {(r.seq, r.sink): r.value for r in enrichment.purchase_enrichment_live(spark, scratch).collect()}
    assert values[(38, "left")] == "Purchase: Shelf (1), User: null"
    assert values[(44, "inner")] == "Purchase: Chair (4), User: City=Linz"
    assert sorted(k for k in values if k[1] == "inner") == [(22, "inner"), (26, "inner"), (34, "inner"), (44, "inner")]


def test_replay_enrichment_sees_final_profiles(spark, scratch):
    _setup_enrichment(spark, scratch)
    left = {r.seq: r.profile for r in enrichment.lookup_join_left(spark, scratch).collect()}
    assert left == {12: "City=Linz", 22: "City=Linz", 26: None, 34: "City=Linz", 35: None, 38: "City=Linz", 44: "City=Linz", 45: None}
    inner = sorted(r.seq for r in enrichment.lookup_join_inner(spark, scratch).collect())
    assert inner == [12, 22, 34, 38, 44]
    tagged = enrichment.purchase_enrichment_replay(spark, scratch).collect()
    assert len([r for r in tagged if r.sink == "left"]) == 8
    assert len([r for r in tagged if r.sink == "inner"]) == 5


def test_profile_tables(spark, scratch):
    _setup_enrichment(spark, scratch)
    current = {r.key: r.profile for r in enrichment.current_profiles(spark, scratch).collect()}
    assert current == {"user-7": "City=Linz"}
    compacted = {r.key: (r.seq, r.value) for r in enrichment.compact_profile_log(spark, scratch).collect()}
    assert compacted == {"user-7": (41, "City=Linz"), "user-8": (33, None)}
    as_of = {r.key: (r.profile, r.seq) for r in enrichment.profiles_as_of(spark, scratch, upto_seq=32).collect()}
    assert as_of == {"user-7": ("City=Graz", 31), "user-8": ("City=Oslo", 24)}
    counts = {r.key: r["count"] for r in enrichment.purchases_per_user(spark, scratch).collect()}
    assert counts == {"user-7": 5, "user-8": 2, "user-9": 1}


def test_profile_history_counts_recreations(spark, scratch):
    write_log(spark, scratch, "profile_changes", [(1, "u1", "A"), (2, "u1", None), (3, "u1", "B"), (4, "u1", "B"),
                                                  (5, "u2", None), (6, "u2", "C"), (7, "u3", "D"), (8, "u3", None),
                                                  (9, None, "X")])
    got = {r.key: tuple(r)[1:] for r in enrichment.profile_history(spark, scratch, buckets=3).collect()}
    assert got == {"u1": (4, 1, 1, 1, 4, True), "u2": (2, 1, 1, 5, 6, True), "u3": (2, 1, 0, 7, 8, False)}


def test_hot_keys_rank_and_share(spark, scratch):
    from changeflow.plans import skew
    for name in skew.LOGS:
        write_log(spark, scratch, name, [(1, "a", "x"), (2, "b", "x"), (3, "a", "x"), (3, "a", "x"), (4, None, "x")])
    rows = [tuple(r) for r in skew.hot_keys(spark, scratch, k=2).collect() if r.log == "bank_txns"]
    assert rows == [("bank_txns", 1, "a", 2, 0.5), ("bank_txns", 2, None, 1, 0.25)]


def test_jobs_accept_empty_logs(spark, scratch):
    from changeflow.plans import skew
    for name in skew.LOGS:
        write_log(spark, scratch, name, [])
    assert words.word_count(spark, scratch).count() == 0
    assert words.top_words(spark, scratch).count() == 0
    assert words.word_count_batch_updates(spark, scratch).count() == 0
    assert votes.preference_tally(spark, scratch).count() == 0
    assert balances.account_balance_changelog(spark, scratch).count() == 0
    assert incremental.account_balances_merge(spark, scratch).count() == 0
    assert incremental.word_count_merge(spark, scratch).count() == 0
    assert enrichment.profiles_as_of(spark, scratch).count() == 0
    assert enrichment.asof_join_left(spark, scratch).count() == 0
    assert skew.hot_keys(spark, scratch).count() == 0


def test_staged_vote_jobs_resume_from_their_positions(spark, scratch):
    from changeflow.plans.incremental import current_result

    staging, table = f"{scratch}/staging", f"{scratch}/table"

    def run_both():
        votes.stage_valid_votes(spark, votes.log(spark, scratch, "color_votes"), staging)
        votes.update_choice_table(spark, staging, table)
        return {r.user: r.color for r in current_result(spark, table).collect()}

    write_log(spark, scratch, "color_votes", VOTES[:4])
    assert run_both() == {"ana": "red", "ben": "green", "cy": "red"}
    write_log(spark, scratch, "color_votes", VOTES + [(11, None, "ben,blue")])
    assert run_both() == {"ana": "red", "ben": "blue", "cy": "red"}
    assert spark.read.parquet(f"{staging}/log").count() == 6
    assert run_both() == {"ana": "red", "ben": "blue", "cy": "red"}
    assert spark.read.parquet(f"{staging}/log").count() == 6


def test_landing_records_resumes_from_saved_progress(spark, scratch):
    target = f"{scratch}/landed"
    write_log(spark, scratch, "purchase_events", PURCHASES[:3])
    enrichment.land_new_records(spark, enrichment.log(spark, scratch, "purchase_events"), target)
    assert enrichment.landed_records(spark, target).count() == 3
    write_log(spark, scratch, "purchase_events", PURCHASES)
    enrichment.land_new_records(spark, enrichment.log(spark, scratch, "purchase_events"), target)
    enrichment.land_new_records(spark, enrichment.log(spark, scratch, "purchase_events"), target)
    landed = enrichment.landed_records(spark, target)
    assert sorted(r.seq for r in landed.collect()) == [12, 22, 26, 34, 35, 38, 44, 45, 47]
    assert landed.columns == ["seq", "log_partition", "log_offset", "log_time", "key", "value"]


def test_balance_changelog_wire_values(spark, scratch):
    write_log(spark, scratch, "bank_txns", TXNS)
    got = {r.seq: (r.key, r.value) for r in balances.balance_changelog_wire(spark, scratch, buckets=2).collect()}
    assert got[4] == ("ACC-0000000011", '{"count":3,"balance":300,"time":"2024-01-01T09:00:01"}')
    assert got[7] == ("ACC-0000000020", '{"count":2,"balance":2147483648,"time":"2024-01-01T10:05:01"}')
    assert sorted(got) == [1, 2, 3, 4, 6, 7]


def test_late_log_end_is_counted_by_the_next_run(spark, scratch):
    runs = [(10, [1, 5]), (None, [1, 5, 7]), (6, [1, 5, 7, 12]), (None, [1, 5, 7, 12])]
    for upto, seqs in runs:
        write_log(spark, scratch, "text_lines", [(seq, None, "word") for seq in seqs])
        source = spark.read.parquet(f"{scratch}/text_lines.parquet")
        incremental.run_incremental(spark, source, f"{scratch}/counts", words.count_words_between,
                                    lambda old, new: incremental.merge_counts(old, new, "word"), upto_seq=upto)
        incremental.append_after_position(spark, source, f"{scratch}/copy", upto_seq=upto)
    assert incremental.current_result(spark, f"{scratch}/counts").first()["count"] == 4
    assert sorted(r.seq for r in incremental.committed_log(spark, f"{scratch}/copy", "seq bigint").collect()) == [1, 5, 7, 12]


def test_odd_json_transactions(spark, scratch):
    good = '{"amount":1,"time":"t"}'
    values = [good, good + " xyz", good + good, good + ",1", good + "]", "[" + good + "]", '{"amount":"0.9999999999999999999","time":{"b":1,"a":2}}',
              '{"amount":-3.9,"time":[2, 1]}', '{"amount":1,"amount":2,"time":"t"}', " " + good + "\n"]
    write_log(spark, scratch, "bank_txns", [(k, "ACC-0000000001", v) for k, v in enumerate(values)])
    rows = {r.seq: (r.amount, r.time) for r in balances.txn_json_ingest(spark, scratch).collect()}
    assert rows == {0: (1, "t"), 6: (0, '{"b":1,"a":2}'), 7: (-3, "[2,1]"), 9: (1, "t")}


def test_sketches_against_exact_counts(spark, scratch, data_dir):
    write_log(spark, scratch, "text_lines", [(1, None, "a  b")])
    assert round(words.distinct_words_approx(spark, scratch).first().distinct_words) == 3
    counts = {r.word: r["count"] for r in words.word_count(spark, f"{data_dir}/sf0.01").collect()}
    assert abs(words.distinct_words_approx(spark, f"{data_dir}/sf0.01").first().distinct_words / len(counts) - 1) < 0.02
    total, found = sum(counts.values()), {r.word: r.est_count for r in words.frequent_words_approx(spark, f"{data_dir}/sf0.01").collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(found)
    assert all(abs(n - counts[w]) <= 0.0001 * total for w, n in found.items())
