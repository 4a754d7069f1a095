"""The command-line runner."""

import os

from tubewatch.__main__ import main


def test_run_writes_parquet(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ranking")
    assert main(["run", "channel_views_ranking", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused(sf001):
    assert main(["run", "no_such_job", sf001]) == 2
