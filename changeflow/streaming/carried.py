"""Tables that a streaming job carries from one micro-batch to the next.

A job that has to emit a row for every record can't use a built-in streaming
aggregate, and keyed Python state puts all records of a key into one task. These
jobs instead take each micro-batch as a table, run the bucketed operators of
`operators.ordered` on it, and open them with the totals carried from earlier
batches. What changed is saved under the batch's number, next to the job's own
progress. A batch that is repeated after a failure starts from the same
tables as before and writes the same rows again in place.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranges import RANGES, as_ranges, each_once, not_applied
from ..plans.common import written_once
from ..sources.sinks import BATCH_COLUMN, compact_batches, latest_by_batch, read_batches, write_batch

#: After so many batches the saved changes are put together, so that a batch doesn't read ever more of them.
COMPACT_EVERY = 8
#: The batch number of a backlog that a job works off before its stream starts with batch 0.
BACKLOG = -1


class Carried:
    """The tables a job carries, as they stood before batch `batch_id`."""

    def __init__(self, spark: SparkSession, checkpoint: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, f"{checkpoint.rstrip('/')}/carried", batch_id
        self._held = ExitStack()

    def cached(self, rows: DataFrame) -> DataFrame:
        """Rows of the batch alone that are needed several times, worked out once and kept until `release`.

        They are worked out here: stages that need them at the same time would each do it, on their own executors.
        """
        self._held.callback(rows.persist().unpersist)
        rows.count()
        return rows

    def once(self, rows: DataFrame) -> DataFrame:
        """As `cached`, for rows that come from carried tables: Spark would work out cached ones again when their table is saved."""
        return self._held.enter_context(written_once(rows, "carried"))

    def release(self) -> None:
        self._held.close()

    def _saved(self, read: Callable[[], DataFrame], schema: str) -> DataFrame:
        """What `read` gives, or no rows where no batch came before this one."""
        try:
            return read()
        except AnalysisException as error:
            if self.batch_id > 0 or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def table(self, name: str, keys: list[str], schema: str) -> DataFrame:
        """The newest row of each key."""
        return self._saved(lambda: latest_by_batch(self.spark, f"{self.folder}/{name}", keys, schema, before=self.batch_id), schema)

    def save(self, name: str, keys: list[str], changed: DataFrame, schema: str) -> DataFrame:
        """Keep the rows of the keys that this batch changed; returns them as saved."""
        path = f"{self.folder}/{name}"
        if self.batch_id and self.batch_id % COMPACT_EVERY == 0:
            compact_batches(self.spark, path, keys, schema, upto=self.batch_id - 1)
        write_batch(changed, path, self.batch_id)
        return read_batches(self.spark, path, schema).where(F.col(BATCH_COLUMN) == self.batch_id).drop(BATCH_COLUMN)

    def _appended(self, name: str, schema: str, batches: str) -> DataFrame:
        return self._saved(lambda: read_batches(self.spark, f"{self.folder}/{name}", schema).where(f"{BATCH_COLUMN} {batches}").drop(BATCH_COLUMN), schema)

    def rows(self, name: str, schema: str) -> DataFrame:
        """All rows that earlier batches appended."""
        return self._appended(name, schema, f"< {self.batch_id}")

    def last_rows(self, name: str, schema: str) -> DataFrame:
        """The rows that the batch before this one appended."""
        return self._appended(name, schema, f"= {self.batch_id - 1}")

    def append(self, name: str, rows: DataFrame) -> None:
        write_batch(rows, f"{self.folder}/{name}", self.batch_id)

    def new_records(self, batch: DataFrame, fields: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The records of a batch that no earlier batch applied, each once; saves that they now are.

        Each batch adds the ranges of its own records, and reads only those that its offsets may lie in.
        The records are kept until `release`. Where a job needs only some `fields` of them, these alone are shuffled and
        kept. `fields` must leave `log_partition` and `log_offset`, and may drop records that never have an effect.
        """
        records = self.cached(fields(each_once(batch)) if fields else each_once(batch))
        first, last = records.agg(F.min("log_offset"), F.max("log_offset")).first()
        if first is None:
            return records
        applied = self.rows("applied", RANGES).where((F.col("last") >= first) & (F.col("first") <= last))
        self.append("applied", as_ranges(records))
        new = not_applied(records, applied)
        return records if new is records else self.cached(new)


def saved_state(spark: SparkSession, checkpoint: str) -> Carried:
    """What a job carries, as its last finished batch left it. Reading changes nothing, and the job may be running."""
    finished = spark.read.text(f"{checkpoint.rstrip('/')}/commits").select(F.col("_metadata.file_name").try_cast("bigint").alias("batch"))
    last = finished.agg(F.max("batch")).first()[0]
    return Carried(spark, checkpoint, 0 if last is None else last + 1)
