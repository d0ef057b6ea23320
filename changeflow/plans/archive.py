"""An archive of topics: records as topics deliver them, appended run by run."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string, run int"
#: Rows of whole records that one task sorts out and writes.
TASK_ROWS = 250_000
POSITIONS_DDL = "topic string, partition int, offset bigint, run int"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written run by run; empty before its first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def archive_new_records(spark: SparkSession, records: DataFrame, target: str) -> int:
    """Append the records that no earlier run has, and save the offset reached in each partition of each topic.

    `records` has a topic's columns: topic, partition, offset, timestamp, and key
    and value as bytes. Rows that repeat an offset count once. A run counts once
    its positions are written; one that failed before that is done again in
    place. Returns the run's number.
    """
    positions = _stored(spark, f"{target}/positions", POSITIONS_DDL)
    run = (positions.agg(F.max("run")).first()[0] or 0) + 1
    reached = positions.groupBy("topic", "partition").agg(F.max("offset").alias("reached"))
    new = (records.join(reached, ["topic", "partition"], "left").where(F.col("reached").isNull() | (F.col("offset") > F.col("reached")))
           .select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")))
    folder = f"{target}/records/run={run}"
    tasks = max(spark.sparkContext.defaultParallelism, -(-new.count() // TASK_ROWS))
    new.repartition(tasks, "topic", "partition", "offset").distinct().write.mode("overwrite").parquet(folder)
    (spark.read.parquet(folder).groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
     .write.mode("overwrite").parquet(f"{target}/positions/run={run}"))
    return run


def archived_records(spark: SparkSession, target: str) -> DataFrame:
    """All records of finished runs."""
    finished = _stored(spark, f"{target}/positions", POSITIONS_DDL).agg(F.max("run")).first()[0] or 0
    return _stored(spark, f"{target}/records", ARCHIVE_DDL).where(F.col("run") <= finished).drop("run")
