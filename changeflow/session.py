"""Session helpers: building a session and finding the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "changeflow", master: str | None = None,
                  shuffle_partitions: int | None = None, ui: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution (with skew-join splitting) is on, times are UTC,
    streaming state lives in RocksDB, and the web UI is off unless `ui`.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", str(ui).lower())
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs write their intermediate tables and streaming checkpoints below it, so
    it must be a folder every executor can reach (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/changeflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def default_buckets(spark: SparkSession) -> int:
    """How many order buckets to cut a hot key's history into.

    Several per core, so that even a key holding a third of all rows is spread
    over every task of the cluster.
    """
    return max(8, 4 * spark.sparkContext.defaultParallelism)
