"""Streaming ingest: equal to appending the batches one after another,
across a stop, a restart and a replayed batch."""

import datetime as dt

from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.operators.store import ArticleStore
from presswatch.plans import ingest

from .builders import news_rows, raw_rows, watchlist_df

BATCHES = {
    0: [
        {"seq": 1, "title": "Vorlakis and Ostrenko", "url": "https://c.example/1"},
        {"seq": 2, "title": "Vorlakis", "url": None},
        {"seq": 3, "title": "nobody", "url": "https://c.example/3"},
    ],
    1: [
        # Lower bucket rank, but the URL went to batch 0 already.
        {"seq": 4, "title": "Vorlakis", "url": "https://c.example/1"},
        {"seq": 5, "title": "Ostrenko", "url": "https://c.example/5"},
        {"seq": 5, "title": "Ostrenko", "url": "https://c.example/5"},
    ],
    2: [
        {"seq": 6, "title": "Qiao Venlun", "url": "https://c.example/6"},
        {"seq": 7, "title": "Vorlakis", "url": None},
        {"seq": 8, "title": "Ostrenko", "url": "https://seed.example/1"},
    ],
}


def _seed(spark, path):
    news_rows(
        spark,
        [(100, "Seed", "Ostrenko", "https://seed.example/1", dt.datetime(2024, 11, 1), "", "Ostrenko", None)],
    ).write.parquet(path)


def _land(spark, folder, batch_id):
    rows = [dict(r, batch_id=batch_id) for r in BATCHES[batch_id]]
    raw_rows(spark, rows).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_articles_are_labelled_once_as_they_land_in_the_store(spark, tmp_path):
    from decimal import Decimal

    from presswatch.schemas import LEXICON
    from presswatch.operators.sentiment import SentimentRules
    from presswatch.streaming.sentiment import label_as_stored

    wl = Watchlist.from_df(watchlist_df(spark))
    params = RunParams()
    seed = str(tmp_path / "seed")
    _seed(spark, seed)
    store = ArticleStore(spark, str(tmp_path / "store"), base=seed)
    lexicon = spark.createDataFrame([("good", Decimal("1.90"))], LEXICON)
    checkpoint = str(tmp_path / "scores-checkpoint")

    def land(b):
        rows = raw_rows(spark, [dict(r, batch_id=b) for r in BATCHES[b]])
        ingest.append_articles(store, rows, wl, params, f"b{b}")

    land(0)
    label_as_stored(store, lexicon, SentimentRules(), checkpoint, params)
    land(1)
    label_as_stored(store, lexicon, SentimentRules(), checkpoint, params)
    label_as_stored(store, lexicon, SentimentRules(), checkpoint, params)
    scored = [r.id for r in store.scores().collect()]
    assert sorted(scored) == sorted(r.id for r in store.appended().collect())
    assert len(scored) == len(set(scored))
