"""The command-line runner lists the jobs and runs one."""

from blotter.__main__ import available_jobs, main


def test_jobs_are_listed():
    names = available_jobs()
    assert {"category_ranking", "fit_zones", "incident_batch_run", "streaming_current_incidents"} <= set(names)


def test_runs_a_job(spark, data_dir, scratch_dir, capsys):
    assert main(["top_months", f"{data_dir}/sf0.001", "--out", f"{scratch_dir}/out", "--show", "3"]) == 0
    assert "month_name" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 3
