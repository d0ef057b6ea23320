"""The command-line runner."""

from __future__ import annotations

import inspect
import os

from changeflow.__main__ import JOBS, main


def test_every_job_takes_spark_and_a_tables_folder():
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables"], name


def test_list_prints_jobs(capsys):
    assert main(["list"]) == 0
    assert "word_count" in capsys.readouterr().out.split()


def test_run_writes_output(spark, data_dir, scratch):
    out = os.path.join(scratch, "tally")
    assert main(["preference_tally", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert {r.color for r in spark.read.parquet(out).collect()} <= {"green", "red", "blue"}
