"""Writing results: keyed logs, append-only changelogs and upsert tables.

Plain Parquet folders have no in-place update, so a table that is updated
by key is kept as a changelog partitioned by the batch that wrote it; the
current table is the newest row per key. Writing one batch overwrites only
its own partition, which makes a retried batch idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole result table, replacing what was there."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_keyed_log(df: DataFrame, path: str, key: str = "key", value: str | Column = "value",
                    fmt: str = "parquet") -> None:
    """Append `(key, value)` records to a log folder."""
    v = F.col(value) if isinstance(value, str) else value
    df.select(F.col(key).alias("key"), v.alias("value")).write.mode("append").format(fmt).save(path)


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish `(key, value)` records to a Kafka topic (needs the connector)."""
    (df.select(F.col("key").cast("string"), F.col("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", servers)
       .option("topic", topic).save())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own `batch_id` partition.

    Dynamic partition overwrite replaces only this batch's partition, so a
    batch that is replayed after a failure leaves no duplicate behind.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by `write_batch`, with their `batch_id`.

    With a schema of the written columns, an output without rows can be read too.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return reader.parquet(path)


def latest_by_batch(spark: SparkSession, path: str, keys: list[str], schema: str | None = None,
                    before: int | None = None) -> DataFrame:
    """The current table behind a changelog of per-batch upserts: newest row per key.

    With `before`, the table as it stood before that batch. Batches that
    `compact_batches` has put together are read from there.
    """
    log = read_batches(spark, path, schema)
    columns = [c for c in log.columns if c != BATCH_COLUMN]
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    upto = _compacted_upto(spark, path, before)
    if upto is not None:
        table = spark.read.schema(log.schema).parquet(f"{path}/{COMPACTED}/upto={upto}")
        log = log.where(F.col(BATCH_COLUMN) > upto).unionByName(table)
    return _newest(log, keys).select(*columns)


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    payload = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


#: Folder inside a per-batch output that holds its compacted tables; readers of the batches pass over such names.
COMPACTED = "_compacted"


def _compacted_upto(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch in the newest finished compacted table, which must end before batch `before`."""
    try:
        done = spark.read.schema("upto bigint").parquet(f"{path}/{COMPACTED}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (done if before is None else done.where(F.col("upto") < before)).agg(F.max("upto")).first()[0]


def compact_batches(spark: SparkSession, path: str, keys: list[str], schema: str | None = None, upto: int | None = None) -> None:
    """Put the batches up to `upto` (all by default) together into one table with the newest row of each key.

    `latest_by_batch` then reads that table and only the batches after it. The
    switch is one small row written last: a compaction that fails before
    changes nothing, and its remains are overwritten by the next try. The batches themselves stay.
    """
    log = read_batches(spark, path, schema)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0] if upto is None else upto
    before = _compacted_upto(spark, path)
    if upto is None or before is not None and before >= upto:
        return
    log = log.where(F.col(BATCH_COLUMN) <= upto)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) > before).unionByName(spark.read.schema(log.schema).parquet(f"{path}/{COMPACTED}/upto={before}"))
    _newest(log, keys).write.mode("overwrite").parquet(f"{path}/{COMPACTED}/upto={upto}")
    spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(f"{path}/{COMPACTED}/finished")
