from actionlake import cli


def test_cli_runs_a_job_into_parquet(spark, sf001, scratch):
    out = f"{scratch}/top3"
    cli.run(spark, "top_categories", sf001, out)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [tuple(r) for r in cli.jobs()["top_categories"](spark, sf001).collect()]


def test_cli_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    assert "top_categories" in capsys.readouterr().out
