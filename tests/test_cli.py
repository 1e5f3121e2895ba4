"""The command-line entry point lists every job and runs one."""

from __future__ import annotations

from delayline.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs()) >= 60
    assert any(line.startswith("dashboard_hourly_delay: ") for line in out)


def test_runs_a_job_to_parquet(spark, odd_dir, tmp_path):
    main(["landed_totals", odd_dir, "--out", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
