"""The command-line runner lists jobs and runs one with typed parameters."""

from heliofeed.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "event_timeline" in listed and "top_storms" in listed and listed == sorted(jobs())


def test_runs_a_job_and_writes_parquet(spark, data_dir, tmp_path):
    target = str(tmp_path / "top")
    assert main(["top_storms", f"{data_dir}/sf0.001", "--param", "k=2", "--write", target]) == 0
    assert spark.read.parquet(target).count() == 2
