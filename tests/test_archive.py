"""The topic archive."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.plans import archive


def test_more_records_are_sorted_out_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "TASK_ROWS", 50)
    rows = spark.range(2000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                    F.timestamp_seconds("id").alias("timestamp"), F.lit(None).cast("binary").alias("key"), F.lit(b"v").alias("value"))
    archive.archive_new_records(spark, rows.unionByName(rows), scratch)
    stored = archive.archived_records(spark, scratch)
    assert stored.count() == 2000
    assert stored.select(F.input_file_name()).distinct().count() > 40
