"""Following up on a backfill and on a longer watchlist, on small made-up rows."""

import datetime as dt
import json

from presswatch.config import Person, RunParams, Watchlist, utc
from presswatch.operators.store import ArticleStore
from presswatch.plans import ingest

from .builders import news_rows, raw_rows, watchlist_df

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def _body(*times):
    return json.dumps({"data": [{"title": "t", "published_at": t} for t in times]})


def test_longer_watchlist_adds_what_the_old_one_dropped(spark, tmp_path):
    base = str(tmp_path / "news")
    news_rows(spark, [(5, "s", "t", "u0", dt.datetime(2024, 11, 1), "", "Vorlakis", None)]).write.parquet(base)
    store = ArticleStore(spark, str(tmp_path / "store"), base=base)
    old = Watchlist.from_df(watchlist_df(spark))
    new = Watchlist((*old.people, Person(4, "Marlo", "Marlo", r"\bmarlo\b")))
    raw = raw_rows(
        spark,
        [
            {"seq": 1, "title": "Vorlakis meets Marlo", "url": "u1"},
            {"seq": 2, "title": "Marlo", "url": "u2"},
            {"seq": 2, "title": "Marlo", "url": "u2"},
            {"seq": 3, "title": "Marlo", "url": "u1"},
            {"seq": 4, "title": "Marlo", "url": "u0"},
            {"seq": 5, "title": "Marlo"},
            {"seq": 6, "title": "Marlo", "url": "u6", "origin": "api", "searched": "Qiao"},
            {"seq": 7, "title": "Nobody", "url": "u7"},
        ],
    )
    ingest.append_articles(store, raw, old, RunParams(), "landed")
    added = ingest.widen_watchlist(store, raw, old, new, RunParams(), "wider")
    assert [(r.id, r.url, r.politician) for r in added.rows.orderBy("id").collect()] == [
        (7, "u2", "Marlo"), (8, None, "Marlo"), (9, "u6", "Qiao"),
    ]
    gained = spark.read.parquet(f"{store.root}/widened/load=wider")
    assert {r.politician: r.added for r in gained.collect()} == {"Marlo": 2, "Qiao": 1}
    again = ingest.widen_watchlist(store, raw, old, new, RunParams(), "again")
    assert [r.url for r in again.rows.collect()] == [None]
