"""Intermediate tables in the shared checkpoint folder, removed when the work is done."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir

#: Writes a table under a name and reads it back, which cuts its lineage.
Keep = Callable[[DataFrame, str], DataFrame]


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Keep]:
    """Give a function that keeps tables in a folder of this run; the folder is deleted at the end.

    What is returned to a caller must be written elsewhere before that.
    """
    root, made = new_run_dir(spark, name), []

    def keep(table: DataFrame, part: str) -> DataFrame:
        path = f"{root}/{len(made)}-{part}"
        made.append(path)
        table.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield keep
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand Python workers so many rows at once while the work goes on; whole texts make batches of Spark's default size large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
