"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from patronage.__main__ import main, runners


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_spend" in listed and "courier_scorecard" in listed
    assert listed == list(runners())


def test_run_writes_the_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "customer_spend")
    assert main(["run", "customer_spend", sf_small, out]) == 0
    written = spark.read.parquet(out)
    expected = runners()["customer_spend"](spark, sf_small)
    assert sorted(written.collect()) == sorted(expected.collect())


def test_state_is_kept_between_runs_of_a_stream_only(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="cli-")
    for _ in range(2):
        assert main(["run", "current_plan_upsert", sf_small, f"{folder}/plans", "--state", f"{folder}/state"]) == 0
    expected = runners()["current_plan_upsert"](spark, sf_small)
    assert sorted(spark.read.parquet(f"{folder}/plans").collect()) == sorted(expected.collect())
    with pytest.raises(SystemExit):
        main(["run", "customer_spend", sf_small, f"{folder}/spend", "--state", f"{folder}/state"])
