"""The command line runs a job and writes its result."""

import os

from civicpulse.__main__ import main


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "daily")
    assert main(["daily_mean", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
