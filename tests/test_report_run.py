"""The full report run: CSV export and eleven tables, including an empty
window."""

import datetime as dt
import glob
import os

from presswatch.config import RunParams
from presswatch.operators.reports import REPORTS
from presswatch.plans.reports import report_run

from .builders import news_rows, watchlist_df


def _csv_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


def test_empty_window_gives_header_and_empty_reports(spark, tmp_path):
    news = news_rows(spark, [(1, "s", "Vorlakis", "u", dt.datetime(2020, 1, 1), "", "Vorlakis", None)])
    out = str(tmp_path / "reports")
    rows = report_run(news, watchlist_df(spark), out, RunParams())
    assert rows.count() == 0
    assert _csv_lines(os.path.join(out, "news_csv")) == [
        "id,source,title,url,published_at,content,politician,sentiment"
    ]
    for name in REPORTS:
        df = spark.read.parquet(os.path.join(out, name))
        if name == "weekday_pattern":
            assert df.count() == 28 and df.filter("n <> 0").count() == 0
        else:
            assert df.count() == 0, name


def test_csv_quotes_and_empty_values(spark, tmp_path):
    news = news_rows(
        spark,
        [
            (1, "a, b", 'say "hi"', None, dt.datetime(2024, 10, 1, 8, 5, 6), "line1\nline2", "Vorlakis", None),
            (2, "", "t", "", dt.datetime(2024, 10, 2), "", "Mixed", "neutral"),
        ],
    )
    out = str(tmp_path / "reports")
    report_run(news, watchlist_df(spark), out, RunParams())
    text = "\n".join(_csv_lines(os.path.join(out, "news_csv")))
    assert '1,"a, b","say ""hi""",,2024-10-01 08:05:06,"line1\nline2",Vorlakis,' in text
    assert "2,,t,,2024-10-02 00:00:00,,Mixed,neutral" in text


def test_csv_reads_back_unchanged(spark, tables_dir, tmp_path):
    from presswatch.operators.exports import read_csv_export
    from presswatch.plans.reports import run_date_window

    out = str(tmp_path / "reports")
    window = run_date_window(spark, tables_dir)
    report_run(window, watchlist_df(spark), out, RunParams())
    back = read_csv_export(spark, os.path.join(out, "news_csv"))

    def key(df):
        # CSV cannot tell a null URL from an empty one; compare them alike.
        return sorted(tuple("" if (c == 3 and v is None) else v for c, v in enumerate(r)) for r in df.collect())

    assert key(back) == key(window)


def test_a_missing_store_is_an_error(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from presswatch.plans.reports import run_report_run, run_scan_news

    empty = str(tmp_path / "no_tables")
    os.makedirs(empty)
    with pytest.raises(AnalysisException):
        run_scan_news(spark, empty).collect()
    with pytest.raises(AnalysisException):
        run_report_run(spark, empty)
