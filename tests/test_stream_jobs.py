"""Laws of the streaming and sentiment jobs on the sf0.01 tables."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from presswatch.plans import sentiment
from presswatch.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_apply_sentiment_keeps_existing_labels(spark, tables_dir):
    after = {r.id: r.sentiment for r in sentiment.run_apply_sentiment(spark, tables_dir).collect()}
    news = pq.read_table(os.path.join(tables_dir, "news.parquet"), columns=["id", "sentiment"]).to_pylist()
    assert set(after) == {r["id"] for r in news}
    for r in news:
        if r["sentiment"] is not None:
            assert after[r["id"]] == r["sentiment"]
        else:
            assert after[r["id"]] in ("positive", "neutral", "negative")


def _by_batch(cands):
    """Earlier landing batches win a URL, then bucket rank, then arrival."""
    return [((batch, rank), i, row) for rank, i, row, batch in cands]
