"""The command-line runner lists the jobs and runs one by name."""

from __future__ import annotations

from cartwheel.__main__ import jobs, main


def test_runs_a_job(spark, sf0001, capsys):
    assert main(["category_counts", sf0001, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "category" in out and "orders" in out
