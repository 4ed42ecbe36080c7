"""The command-line runner."""

from closepass import __main__ as cli
from closepass import runtime


def test_cli_writes_a_job_result(spark, sf001):
    out = runtime.new_run_dir(spark, "cli")
    assert cli.main(["batch_quality", "--tables", sf001, "--param", "batch_date=2024-09-23", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_params_are_typed():
    assert cli.parse_params(["k=20", "run_date=2024-09-23"]) == {"k": 20, "run_date": "2024-09-23"}
