"""Shared fixtures: one local Spark session and helpers to build small logs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from changeflow.session import build_session
from changeflow.sources.logs import LOG_SCHEMA

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers start from the JVM's environment, so they find the
    # package through PYTHONPATH rather than this process's sys.path.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
    session = build_session("changeflow-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_log(spark, folder: str, name: str, rows: list[tuple], mode: str = "overwrite",
              as_file: bool = True) -> None:
    """Write a small keyed log of (seq, key, value) rows; the envelope is filled in.

    With `as_file`, the log is `<folder>/<name>.parquet`; otherwise the rows
    are appended as one new file to the folder `<folder>/<name>`.
    """
    # The envelope follows seq, so repeated rows are copies in every column.
    full = [(seq, 0, seq, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=seq), key, value)
            for seq, key, value in rows]
    path = f"{folder}/{name}.parquet" if as_file else f"{folder}/{name}"
    spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.mode(mode).parquet(path)
