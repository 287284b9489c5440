"""Properties of the reports on the sf0.01 tables."""

import os

import pyarrow.parquet as pq
import pytest

from presswatch.config import RunParams
from presswatch.plans import reports

AS_OF_WINDOW = (RunParams().start.replace(tzinfo=None), RunParams().as_of.replace(tzinfo=None))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job", [reports.run_mentions_timeline, reports.run_top_sources, reports.run_cumulative_mentions]
)
def test_reports_do_not_depend_on_partitioning(spark, tables_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, tables_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_last_running_total_is_the_window_count(spark, tables_dir):
    news = pq.read_table(os.path.join(tables_dir, "news.parquet"), columns=["published_at", "politician"]).to_pylist()
    lo, hi = AS_OF_WINDOW
    counts = {}
    for r in news:
        ts = r["published_at"].replace(tzinfo=None)
        if lo <= ts <= hi:
            counts[r["politician"]] = counts.get(r["politician"], 0) + 1
    totals = {}
    for r in reports.run_cumulative_mentions(spark, tables_dir).orderBy("day").collect():
        totals[r.politician] = r.total
    assert totals == {k: v for k, v in counts.items() if k != "Mixed"}


def test_shares_sum_to_100(spark, tables_dir):
    sums = {}
    for r in reports.run_sentiment_share(spark, tables_dir).collect():
        sums[r.politician] = sums.get(r.politician, 0.0) + r.pct
    assert sums and all(abs(v - 100.0) < 1e-9 for v in sums.values())
