"""The command line runs a job and writes its result."""

from presswatch import cli
from presswatch.plans import reports


def test_cli_writes_the_job_result(spark, tables_dir, tmp_path):
    out = str(tmp_path / "top_sources")
    assert cli.main(["run", "top_sources", "--tables", tables_dir, "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in reports.run_top_sources(spark, tables_dir).collect())


def test_cli_passes_the_report_window(spark, tables_dir, tmp_path):
    import datetime as dt

    from presswatch.config import RunParams

    params = cli.run_params("2024-12-01T00:00:00", "2024-12-31T23:59:59")
    assert params == RunParams(start=dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc),
                               as_of=dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc))
    out = str(tmp_path / "window")
    cli.main(["run", "date_window", "--tables", tables_dir, "--out", out,
              "--start", "2024-12-01T00:00:00", "--as-of", "2024-12-31T23:59:59"])
    days = {r.d for r in spark.read.parquet(out).selectExpr("to_date(published_at) AS d").collect()}
    assert days and min(days) >= dt.date(2024, 12, 1) and max(days) <= dt.date(2024, 12, 31)
