"""Labelled rows take the place of unlabelled ones, and readers need no join."""

import contextlib
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.operators import reports as R
from presswatch.operators.sentiment import SentimentRules
from presswatch.operators.store import ArticleStore
from presswatch.plans import ingest
from presswatch.plans.sentiment import sentiment_backfill
from presswatch.schemas import LEXICON
from tests.builders import T0, news_rows, raw_rows, watchlist_df

RULES = SentimentRules()


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame([("good", Decimal("1.90")), ("bad", Decimal("-2.50"))], LEXICON)


@pytest.fixture
def store(spark, tmp_path):
    """Four base rows, two of them unlabelled and one without an id, and two
    appended loads."""
    base = str(tmp_path / "news")
    rows = [
        (1, "A", "a good day", "u1", T0, "", "Qiao", None),
        (2, "A", "a good day", "u2", T0, "", "Qiao", "negative"),
        (None, "A", "a good day", "u3", T0, "", "Qiao", None),
        (4, "A", "a plain day", "u4", T0, "", "Qiao", "neutral"),
    ]
    news_rows(spark, rows).write.parquet(base)
    found = ArticleStore(spark, str(tmp_path / "store"), base=base)
    append(spark, found, 1, "Vorlakis has a bad day")
    append(spark, found, 2, "Vorlakis has a good day")
    return found


def append(spark, store, seq, title):
    rows = raw_rows(spark, [{"seq": seq, "title": title, "url": f"https://e.example/{seq}"}])
    ingest.append_articles(store, rows, Watchlist.from_df(watchlist_df(spark)), RunParams(), f"load-{seq}")


def labels(store):
    return {r.url[-2:]: r.sentiment for r in store.news().collect()}


WANTED = {"u1": "positive", "u2": "negative", "u3": None, "u4": "neutral", "/1": "negative", "/2": "positive"}


def plan(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain()
    return out.getvalue()


def test_labels_are_read_without_a_join(spark, store, lexicon):
    before = store.news().drop("sentiment").collect()
    assert sentiment_backfill(store, lexicon, RULES, "one") == 3
    assert labels(store) == WANTED
    assert sorted(map(repr, store.news().drop("sentiment").collect())) == sorted(map(repr, before))
    window = R.date_window(store.news(), RunParams())
    for frame in (store.news(), store.unlabelled(), window):
        assert "Exchange" not in plan(frame) and "Join" not in plan(frame)
    counts = plan(R.coverage_counts(window, RunParams()))
    assert "Join" not in counts and "content" not in counts


def test_later_runs_label_only_new_loads(spark, store, lexicon):
    sentiment_backfill(store, lexicon, RULES, "one")
    assert sentiment_backfill(store, lexicon, RULES, "two") == 0
    append(spark, store, 3, "Vorlakis has a good day")
    assert labels(store) == WANTED | {"/3": None}
    assert sentiment_backfill(store, lexicon, RULES, "three") == 1
    assert labels(store) == WANTED | {"/3": "positive"}


def test_a_run_counts_once_it_is_complete(spark, store, lexicon):
    sentiment_backfill(store, lexicon, RULES, "one")
    # As if the job had been lost before its end.
    os.remove(f"{store.labelled_dir('one')}/_SUCCESS")
    assert set(labels(store).values()) == {None, "negative", "neutral"}
    assert sentiment_backfill(store, lexicon, RULES, "one") == 3
    assert labels(store) == WANTED


def test_pending_scores_are_taken_over(spark, store, lexicon):
    scores = store.unlabelled().where("id = 1").select("id", F.lit(-0.5).alias("compound"), F.lit("negative").alias("sentiment"))
    store.write_scores(scores, "stream-1")
    assert labels(store) == {**WANTED, "u1": "negative", "/1": None, "/2": None}
    assert "Join" in plan(store.news())
    assert sentiment_backfill(store, lexicon, RULES, "one") == 3
    assert labels(store) == {**WANTED, "u1": "negative"}
    assert store.pending_scores() is None and "Join" not in plan(store.news())
