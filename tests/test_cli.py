"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from geoaudience.__main__ import JOBS, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "visit_rollup" in listed and "household_mint_ids" in listed and len(listed) == len(JOBS)


def test_job_writes_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="geoaudience-cli-") + "/visits"
    assert main(["visit_rollup", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
