"""Data-quality jobs against exact counts."""

import os

import pyarrow.parquet as pq
import pytest

from presswatch.plans import steps


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf0.01" else odd_dir


def test_approx_distinct_urls_is_within_tolerance(spark, folder):
    rows = pq.read_table(os.path.join(folder, "raw_articles.parquet"), columns=["batch_id", "url"]).to_pylist()
    exact_rows, exact_urls = {}, {}
    for r in rows:
        exact_rows[r["batch_id"]] = exact_rows.get(r["batch_id"], 0) + 1
        if r["url"]:
            exact_urls.setdefault(r["batch_id"], set()).add(r["url"])
    got = {r.batch_id: (r.rows, r.distinct_urls) for r in steps.run_approx_distinct_urls(spark, folder).collect()}
    assert set(got) == set(exact_rows)
    for b, (n, d) in got.items():
        assert n == exact_rows[b]
        true = len(exact_urls.get(b, ()))
        allowed = 2 if true < 40 else 0.05 * true
        assert abs(d - true) <= allowed, (b, d, true)


def test_store_integrity_check_finds_each_problem(spark):
    import datetime as dt

    from presswatch.config import Watchlist
    from presswatch.operators.quality import store_integrity_check

    from .builders import news_rows, watchlist_df

    # A store broken on purpose; the rows are made up for the test.
    t = dt.datetime(2024, 10, 1)
    news = news_rows(
        spark,
        [
            (1, "s", "t", "https://d.example/1", t, "", "Vorlakis", None),
            (2, "s", "t", "https://d.example/1", t, "", "Ostrenko", "positive"),
            (3, "s", "t", None, t, "", "Nobody", "neutral"),
            (4, "s", "t", None, t, "", "Mixed", "great"),
            (5, None, "t", "", t, "", "Qiao", None),
            (6, "s", "t", "https://D.example/1", t, "", "Vorlakis", None),
        ],
    )
    got = {tuple(r) for r in store_integrity_check(news, Watchlist.from_df(watchlist_df(spark))).collect()}
    assert got == {
        (1, "duplicate_url"),
        (2, "duplicate_url"),
        (3, "bad_label"),
        (4, "bad_sentiment"),
        (5, "null_field"),
    }


def test_every_article_gets_one_score_in_range(spark, folder):
    from presswatch.plans import sentiment

    scores = sentiment.run_sentiment_label(spark, folder).collect()
    news = pq.read_table(os.path.join(folder, "news.parquet"), columns=["id"]).to_pylist()
    assert sorted(r.id for r in scores) == sorted(r["id"] for r in news)
    assert all(-1.0 <= r.compound <= 1.0 for r in scores)
    assert {r.sentiment for r in scores} <= {"positive", "neutral", "negative"}
