"""Repeated batch runs that merge new records into an existing result table.

Each run reads only the records after the position saved by the previous
run, computes a partial result for them and merges it into the table. The
table is stored per run (`data/run=N`), and a run becomes current only when
its position row is appended to `positions`; a run that failed before that
is simply redone, overwriting its own folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import merge_counts
from ..session import new_run_dir
from .balances import TXNS, balances_between, merge_balances
from .common import log
from .words import LINES, count_words_between


@dataclass(frozen=True)
class Position:
    run: int
    upto_seq: int


def saved_position(spark: SparkSession, table_dir: str) -> Position | None:
    """The newest committed run of a table and the last seq it covers."""
    try:
        row = (spark.read.parquet(f"{table_dir}/positions")
               .orderBy(F.col("run").desc()).first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else Position(int(row["run"]), int(row["upto_seq"]))


def current_result(spark: SparkSession, table_dir: str) -> DataFrame | None:
    pos = saved_position(spark, table_dir)
    if pos is None:
        return None
    return spark.read.parquet(f"{table_dir}/data/run={pos.run}")


def _reachable(source: DataFrame, after: int | None, upto_seq: int | None) -> int:
    """The last seq this run covers: never beyond the newest record, never before the saved position."""
    newest = source.agg(F.max("seq")).first()[0]
    bounds = [int(x) for x in (newest, upto_seq) if x is not None] if newest is not None else []
    return max(min(bounds, default=0), after or 0)


def run_incremental(spark: SparkSession, source: DataFrame, table_dir: str,
                    compute: Callable[[DataFrame, int | None, int], DataFrame],
                    merge: Callable[[DataFrame, DataFrame], DataFrame],
                    upto_seq: int | None = None) -> Position:
    """One run: read records after the saved position up to `upto_seq` and merge them.

    `upto_seq` defaults to the largest seq present when the run starts, so
    records arriving during the run are left for the next one.
    """
    pos = saved_position(spark, table_dir)
    after = pos.upto_seq if pos else None
    upto_seq = _reachable(source, after, upto_seq)
    update = compute(source, after, upto_seq)
    merged = update if pos is None else merge(
        spark.read.parquet(f"{table_dir}/data/run={pos.run}"), update)
    run = (pos.run + 1) if pos else 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/data/run={run}")
    spark.createDataFrame([(run, upto_seq)], "run bigint, upto_seq bigint") \
        .write.mode("append").parquet(f"{table_dir}/positions")
    return Position(run, upto_seq)


def append_after_position(spark: SparkSession, source: DataFrame, target: str,
                          transform: Callable[[DataFrame], DataFrame] | None = None,
                          upto_seq: int | None = None) -> Position:
    """Append the records after the saved position (up to `upto_seq`) to the log at `target`.

    Each run writes its rows as `log/run=N` and then records `(N, last seq)`
    in `positions`; `committed_log` shows committed runs only, so a run that
    failed before recording is invisible and is redone in place. A run with
    nothing new appends nothing.
    """
    pos = saved_position(spark, target)
    after = pos.upto_seq if pos else None
    upto_seq = _reachable(source, after, upto_seq)
    sel = source.where(F.col("seq") <= F.lit(upto_seq))
    if after is not None:
        sel = sel.where(F.col("seq") > F.lit(after))
    run = (pos.run + 1) if pos else 1
    rows = transform(sel) if transform else sel
    rows.write.mode("overwrite").parquet(f"{target}/log/run={run}")
    spark.createDataFrame([(run, upto_seq)], "run bigint, upto_seq bigint") \
        .write.mode("append").parquet(f"{target}/positions")
    return Position(run, upto_seq)


def committed_log(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The records of committed runs of a log written by `append_after_position`."""
    pos = saved_position(spark, target)
    if pos is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.parquet(f"{target}/log").where(F.col("run") <= F.lit(pos.run)).select(*cols)


def _midpoint(df: DataFrame) -> int:
    row = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return 0 if row["lo"] is None else (int(row["lo"]) + int(row["hi"])) // 2


def word_count_merge(spark: SparkSession, tables: str, split_seq: int | None = None) -> DataFrame:
    """Word counts built in two runs: lines up to `split_seq`, then the rest merged in."""
    lines = log(spark, tables, LINES)
    table_dir = new_run_dir(spark, "word_count_merge")
    split = _midpoint(lines) if split_seq is None else split_seq

    def merge(existing, update):
        return merge_counts(existing, update, "word")

    run_incremental(spark, lines, table_dir, count_words_between, merge, upto_seq=split)
    run_incremental(spark, lines, table_dir, count_words_between, merge)
    return current_result(spark, table_dir).select("word", "count")


def account_balances_merge(spark: SparkSession, tables: str, split_seq: int | None = None) -> DataFrame:
    """Balances built in two runs: records up to `split_seq`, then the rest upserted."""
    txns = log(spark, tables, TXNS)
    table_dir = new_run_dir(spark, "account_balances_merge")
    split = _midpoint(txns) if split_seq is None else split_seq
    run_incremental(spark, txns, table_dir, balances_between, merge_balances, upto_seq=split)
    run_incremental(spark, txns, table_dir, balances_between, merge_balances)
    return current_result(spark, table_dir).select("key", "count", "balance", "time")
