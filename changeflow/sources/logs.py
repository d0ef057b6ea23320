"""Keyed logs: the record envelope, batch and streaming reads, de-duplication.

A keyed log is what a message topic holds: records with an arrival order
`seq`, the partition and offset they were stored at, a timestamp, and a
string `key` and `value`, either of which may be null. Logs are read as
files (a folder of Parquet, JSON or ORC) or from Kafka when its connector is
on the classpath; the envelope schema is enforced on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("log_partition", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("log_time", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

LOG_DDL = "seq bigint, log_partition int, log_offset bigint, log_time timestamp, key string, value string"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table `name` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a keyed log with its envelope schema, from the earliest record."""
    return spark.read.format(fmt).schema(LOG_SCHEMA).load(path)


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of log files as a stream; new files are new records.

    Progress is kept by the query's checkpoint, so a restarted query resumes
    after the last file it committed. `max_files_per_trigger` bounds each
    micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Project a Kafka source frame onto the log envelope.

    The offset is unique only within a partition, so `seq` is built from the
    partition and offset; a log with a single partition keeps its offsets as
    arrival order. Bytes are decoded as UTF-8, invalid sequences replaced.
    """
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )


def read_kafka_log(spark: SparkSession, servers: str, topic: str, streaming: bool = False,
                   starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic as a keyed log (needs the spark-sql-kafka package)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return kafka_records(raw)


def distinct_records(df: DataFrame, copies_identical: bool = True) -> DataFrame:
    """One row per `seq`: rows repeating a seq are copies of one record.

    When repeated rows are identical in every column (a replayed batch), a
    plain `distinct` over the selected columns removes them with a hash
    aggregate; the shuffle is on all columns, seq included, so it spreads
    evenly whatever the key skew. Otherwise the first row per `seq` is kept,
    which needs a sort-based aggregate.
    """
    return df.distinct() if copies_identical else df.dropDuplicates(["seq"])
