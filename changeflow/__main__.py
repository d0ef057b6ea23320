"""Command line: run one batch job over a folder of keyed logs.

    python -m changeflow list
    python -m changeflow word_count /data/logs [--out /data/results/word_count] [--format parquet]

Without `--out` the first rows are shown. Jobs that write a table or log
also keep their output below `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import sys

from .plans import accounts, balances, cohorts, enrichment, incremental, profiles, skew, votes, words
from .session import build_session

JOBS = {
    "lowercase_lines": words.lowercase_lines,
    "tokenize_lines": words.tokenize_lines,
    "word_count": words.word_count,
    "word_count_wire": words.word_count_wire,
    "word_count_changelog": words.word_count_changelog,
    "word_count_batch_updates": words.word_count_batch_updates,
    "word_count_merge": incremental.word_count_merge,
    "top_words": words.top_words,
    "distinct_words_approx": words.distinct_words_approx,
    "rising_words": words.rising_words,
    "collocations": words.collocations,
    "signup_cohorts": cohorts.signup_cohorts,
    "vote_history": votes.vote_history,
    "preference_trend": votes.preference_trend,
    "settle_transactions": accounts.settle_transactions,
    "balance_drawdowns": accounts.balance_drawdowns,
    "overdraft_periods": accounts.overdraft_periods,
    "account_statements": accounts.account_statements,
    "profile_versions": profiles.profile_versions,
    "purchase_enrichment_deferred": profiles.purchase_enrichment_deferred,
    "erase_deleted_profiles": profiles.erase_deleted_profiles,
    "frequent_words_approx": words.frequent_words_approx,
    "vote_pattern_filter": votes.vote_pattern_filter,
    "rekey_votes": votes.rekey_votes,
    "valid_votes": votes.valid_votes,
    "vote_rejects": votes.vote_rejects,
    "latest_vote_per_user": votes.latest_vote_per_user,
    "staged_votes": votes.staged_votes,
    "preference_tally": votes.preference_tally,
    "preference_tally_changelog": votes.preference_tally_changelog,
    "txn_json_ingest": balances.txn_json_ingest,
    "txn_rejects": balances.txn_rejects,
    "account_balances": balances.account_balances,
    "account_balance_changelog": balances.account_balance_changelog,
    "account_balances_merge": incremental.account_balances_merge,
    "balance_batch_updates": balances.balance_batch_updates,
    "balance_json_export": balances.balance_json_export,
    "balance_changelog_wire": balances.balance_changelog_wire,
    "txn_json_publish": balances.txn_json_publish,
    "customer_balance_fold": balances.customer_balance_fold,
    "late_time_txns": balances.late_time_txns,
    "read_keyed_log": enrichment.read_keyed_log,
    "purchases_per_user": enrichment.purchases_per_user,
    "current_profiles": enrichment.current_profiles,
    "compact_profile_log": enrichment.compact_profile_log,
    "profiles_as_of": enrichment.profiles_as_of,
    "profile_history": enrichment.profile_history,
    "lookup_join_inner": enrichment.lookup_join_inner,
    "lookup_join_left": enrichment.lookup_join_left,
    "asof_join_inner": enrichment.asof_join_inner,
    "asof_join_left": enrichment.asof_join_left,
    "unmatched_purchases": enrichment.unmatched_purchases,
    "purchase_enrichment_live": enrichment.purchase_enrichment_live,
    "purchase_enrichment_replay": enrichment.purchase_enrichment_replay,
    "hot_keys": skew.hot_keys,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m changeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or `list`")
    parser.add_argument("tables", nargs="?", help="folder holding the logs as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error(f"unknown job {args.job!r} or no tables folder; `list` shows the jobs")
    spark = build_session(f"changeflow-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
