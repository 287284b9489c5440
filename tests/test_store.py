"""The append step and the store's laws, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.operators.store import ArticleStore
from presswatch.plans import ingest

from .builders import news_rows, raw_rows, watchlist_df


@pytest.fixture
def store(spark, tmp_path):
    base = str(tmp_path / "news")
    news_rows(
        spark,
        [(10, "Seed", "Vorlakis speaks", "https://a.example/1", dt.datetime(2024, 11, 1), "", "Vorlakis", None)],
    ).write.parquet(base)
    return ArticleStore(spark, str(tmp_path / "store"), base=base)


def _append(spark, store, rows, load):
    wl = Watchlist.from_df(watchlist_df(spark))
    return ingest.append_articles(store, raw_rows(spark, rows), wl, RunParams(), load)


def test_bucket_order_beats_arrival_and_ids_follow(spark, store):
    rows = [
        {"seq": 1, "title": "Vorlakis and Ostrenko meet", "url": "https://a.example/2"},
        {"seq": 2, "title": "Ostrenko alone", "url": "https://a.example/2"},
        {"seq": 3, "title": "Qiao Venlun visits", "url": "https://a.example/3"},
        {"seq": 4, "title": "Nobody here", "url": "https://a.example/4"},
        {"seq": 5, "title": "Vorlakis again", "url": "https://a.example/1"},
        {"seq": 6, "title": "vorlakis, no url"},
        {"seq": 6, "title": "vorlakis, no url"},
    ]
    res = _append(spark, store, rows, "one")
    got = sorted((r.id, r.url, r.politician) for r in res.rows.collect())
    # Ostrenko (rank 2) beats the earlier Mixed row (rank 4); the stored URL
    # is dropped; the null-URL row is kept once; ids follow (rank, seq).
    assert got == [
        (11, None, "Vorlakis"),
        (12, "https://a.example/2", "Ostrenko"),
        (13, "https://a.example/3", "Qiao"),
    ]
    assert res.added == 3


def test_second_append_adds_only_null_url_rows(spark, store):
    rows = [
        {"seq": 1, "title": "Vorlakis", "url": None},
        {"seq": 2, "title": "Vorlakis", "url": None},
        {"seq": 3, "title": "Vorlakis", "url": ""},
        {"seq": 4, "title": "Vorlakis", "url": ""},
    ]
    first = _append(spark, store, rows, "first")
    assert first.added == 3
    second = _append(spark, store, rows, "second")
    assert second.added == 2
    assert sorted(r.id for r in second.rows.collect()) == [14, 15]
    assert store.articles().count() == 6


def test_stored_rows_never_change(spark, store):
    before = sorted(tuple(r) for r in store.articles().collect())
    _append(spark, store, [{"seq": 1, "title": "Vorlakis new title", "url": "https://a.example/1"}], "x")
    assert sorted(tuple(r) for r in store.articles().collect()) == before


def test_empty_batch_is_a_no_op(spark, store):
    res = _append(spark, store, [], "empty")
    assert res.added == 0
    assert store.articles().count() == 1


def test_numbering_does_not_depend_on_partitioning(spark, store):
    rows = [{"seq": i, "title": f"Vorlakis {i}", "url": f"https://b.example/{i}"} for i in range(200)]
    wl = Watchlist.from_df(watchlist_df(spark))
    raw = raw_rows(spark, rows).repartition(13)
    res = ingest.append_articles(store, raw, wl, RunParams(), "many")
    got = sorted((r.id, r.url) for r in res.rows.collect())
    assert got == [(11 + i, f"https://b.example/{i}") for i in range(200)]


def test_landed_dates_use_the_store_rule(spark, store):
    rows = [
        {"seq": 1, "title": "Vorlakis", "url": "u1", "published_raw": "2024-12-01T10:00:00-05:00"},
        {"seq": 2, "title": "Vorlakis", "url": "u2", "published_raw": "2024-12-01T10:00:00.5-05:00"},
    ]
    res = _append(spark, store, rows, "dates")
    got = {r.url: r.published_at for r in res.rows.collect()}
    assert got == {"u1": dt.datetime(2025, 1, 15, 12, 0), "u2": dt.datetime(2024, 12, 1, 10, 0)}
    assert res.rows.filter(F.col("sentiment").isNotNull()).count() == 0


def test_compaction_folds_labels_and_keeps_content(spark, store, tmp_path):
    from presswatch.operators.sentiment import SentimentRules
    from presswatch.plans.sentiment import sentiment_backfill
    from presswatch.schemas import LEXICON
    from decimal import Decimal

    _append(spark, store, [{"seq": 1, "title": "Vorlakis has a good day", "url": "https://e.example/1"}], "one")
    lexicon = spark.createDataFrame([("good", Decimal("1.90"))], LEXICON)
    sentiment_backfill(store, lexicon, SentimentRules(), "scores-1")
    compacted = store.compact(str(tmp_path / "generation-2"))
    assert sorted(tuple(r) for r in compacted.news().collect()) == sorted(tuple(r) for r in store.news().collect())
    assert compacted.scores() is None
    assert compacted.max_id() == store.max_id()
    assert compacted.news().filter(F.col("sentiment").isNull()).count() == 0


def test_offsets_can_be_applied_on_ingest(spark, store):
    wl = Watchlist.from_df(watchlist_df(spark))
    rows = raw_rows(
        spark,
        [
            {"seq": 1, "title": "Vorlakis", "url": "v1", "published_raw": "2024-12-01T10:00:00-05:00"},
            {"seq": 2, "title": "Vorlakis", "url": "v2", "published_raw": "2024-12-01T10:00:00+03:00"},
        ],
    )
    res = ingest.append_articles(store, rows, wl, RunParams(apply_offset=True), "utc")
    got = {r.url: r.published_at for r in res.rows.collect()}
    assert got == {"v1": dt.datetime(2024, 12, 1, 15, 0), "v2": dt.datetime(2024, 12, 1, 7, 0)}


def _loads_read(store, urls):
    return {part.removeprefix("load=") for f in store.files_with_urls(urls) for part in f.split("/") if part.startswith("load=")}


def test_append_reads_urls_only_of_loads_with_a_possible_match(spark, store, tmp_path):
    for i in range(3):
        _append(spark, store, [{"seq": i, "title": "Vorlakis", "url": f"https://a.example/load{i}"}], f"load {i}")
    compacted = store.compact(str(tmp_path / "next"))
    urls = spark.createDataFrame([("https://a.example/load1",), ("https://a.example/none",), (None,)], "url string")
    # The starting content has no hashes, so it is always looked through.
    assert _loads_read(store, urls) == {"load 1"} and len(store.files_with_urls(urls)) == 2
    assert store.files_with_urls(urls, exclude_load="load 1") == store.files_with_urls(urls.limit(0))
    assert "https://a.example/load1" in {r.url for r in store.urls_among(urls).collect()}
    assert compacted.files_with_urls(urls.where("url LIKE '%none'")) == []
    assert compacted.urls_among(urls.where("url LIKE '%none'")).count() == 0


def test_equal_hashes_of_different_urls_drop_nothing(spark, store, monkeypatch):
    monkeypatch.setattr("presswatch.operators.store.url_hash", lambda: F.lit(1).cast("long"))
    first = [{"seq": 1, "title": "Vorlakis", "url": "https://a.example/one"}]
    assert _append(spark, store, first, "first").added == 1
    second = [*first, {"seq": 2, "title": "Vorlakis", "url": "https://a.example/two"}]
    assert [r.url for r in _append(spark, store, second, "second").rows.collect()] == ["https://a.example/two"]
