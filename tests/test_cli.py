"""The command line lists jobs and runs one into a new folder."""

from __future__ import annotations

from reelyard.cli import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_run_writes_the_result(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/page"
    assert main(["run", "trending_page", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
