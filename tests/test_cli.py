"""The command-line runner lists jobs and writes a job's result as Parquet."""

import os

from hazardgeo.__main__ import job_names, main


def test_list_and_run(spark, data_root, work_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "country_type_breakdown" in listed and listed == job_names()
    out = os.path.join(work_dir, "breakdown")
    assert main(["country_type_breakdown", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
