"""Helpers shared by the jobs: reading named logs, spreading input, writing results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources.logs import read_log, table_path


def log(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The keyed log `name` from the folder `tables`, with its schema enforced."""
    return read_log(spark, table_path(tables, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    A log stored as one large row group is read by one task; heavy per-row
    work (tokenizing, JSON parsing) should not stay there. Inputs that are
    already split finely are left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write a result under the shared checkpoint folder and read it back.

    Used by jobs whose output is a table or log: the write is the job's sink,
    and reading it back cuts the lineage for whoever consumes it next.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Write a table that a job reads several times to the shared folder, and delete it when the job is done.

    Unlike a cached table it is not lost with an executor. Results must be written elsewhere before the end.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
