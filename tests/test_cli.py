"""The command-line runner."""

from __future__ import annotations

import tempfile

from crease.__main__ import job_table, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(job_table())
    assert {"season_batting", "stream_innings_totals"} <= listed


def test_runs_a_job_and_writes_its_result(spark, data_root, capsys):
    out = tempfile.mkdtemp(prefix="crease-cli-") + "/venue_scores"
    assert main(["venue_scores", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["toss_conversion", f"{data_root}/sf0.001", "--show", "3"]) == 0
    assert "wins_after_toss" in capsys.readouterr().out


def test_scale_conf_sizes_partitions_from_input():
    from crease.session import scale_conf

    small = scale_conf(10 * 2**20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_conf(100 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**10
    assert big["spark.sql.files.maxPartitionBytes"] == str(512 * 2**20)
