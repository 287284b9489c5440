"""Sentiment jobs: score, label and write labels back to the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.config import RunParams
from presswatch.operators.sentiment import SentimentRules, sentiment_label, sentiment_scores, unscored
from presswatch.operators.store import ArticleStore
from presswatch.session import ensure_utc, new_run_dir
from presswatch.sources.tables import read_rules, read_table, table_path


def label_articles(
    articles: DataFrame, lexicon: DataFrame, rules: SentimentRules, params: RunParams = RunParams()
) -> DataFrame:
    """``(id, compound, sentiment)`` for the given articles."""
    scores = sentiment_scores(articles, lexicon, rules)
    return scores.withColumn("sentiment", sentiment_label(F.col("compound"), params))


def sentiment_backfill(
    store: ArticleStore,
    lexicon: DataFrame,
    rules: SentimentRules,
    run: str,
    params: RunParams = RunParams(),
    without: Sequence[str] = (),
) -> int:
    """Score every stored article that has no label yet and write the labelled
    rows to the store; returns how many got a label.  Rows already labelled are
    never rescored, so a second run labels nothing.  Scores that a stream found
    are taken over.  Loads named in ``without`` wait for a later run, and a run
    that is already complete is not repeated."""
    if store.has_labels(run):
        return 0
    backlog, known = unscored(store.unlabelled(without)), store.pending_scores()
    if known is not None:
        backlog = backlog.join(known.select("id"), "id", "left_anti")
    labels = label_articles(backlog, lexicon, rules, params)
    return store.write_labels(labels if known is None else labels.unionByName(known), run, without)


def lexicon_switch(
    news: DataFrame, lexicon: DataFrame, rules: SentimentRules, params: RunParams = RunParams()
) -> DataFrame:
    """How the stored labels would change under another lexicon: articles per
    ``politician``, stored label and label by ``lexicon``.  Articles without a
    label are left out and the store stays as it is."""
    labelled = news.filter(F.col("sentiment").isNotNull())
    anew = label_articles(labelled, lexicon, rules, params).select("id", F.col("sentiment").alias("new_label"))
    return (
        labelled.select("id", "politician", F.col("sentiment").alias("old_label"))
        .join(anew, "id")
        .groupBy("politician", "old_label", "new_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def run_sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    news = read_table(spark, tables_dir, "news")
    return sentiment_scores(news, read_table(spark, tables_dir, "lexicon"), read_rules(spark, tables_dir))


def run_sentiment_label(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    news = read_table(spark, tables_dir, "news")
    return label_articles(news, read_table(spark, tables_dir, "lexicon"), read_rules(spark, tables_dir), params)


def _store(spark: SparkSession, tables_dir: str, job: str) -> ArticleStore:
    ensure_utc(spark)
    return ArticleStore(spark, new_run_dir(spark, job), base=table_path(tables_dir, "news"))


def run_apply_sentiment(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    """The store after labelling its backlog: every row, labels filled in by
    id, rows that already had a label unchanged."""
    store = _store(spark, tables_dir, "apply_sentiment")
    lexicon, rules = read_table(spark, tables_dir, "lexicon"), read_rules(spark, tables_dir)
    sentiment_backfill(store, lexicon, rules, "scores-1", params)
    return store.news()


def run_sentiment_backfill(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    """Label the backlog, then run again (which must score nothing); returns
    the labels written by the first run."""
    store = _store(spark, tables_dir, "sentiment_backfill")
    lexicon, rules = read_table(spark, tables_dir, "lexicon"), read_rules(spark, tables_dir)
    sentiment_backfill(store, lexicon, rules, "run-1", params)
    second = sentiment_backfill(store, lexicon, rules, "run-2", params)
    if second:
        raise RuntimeError(f"a second backfill scored {second} rows")
    return store.labelled("run-1").where("sentiment IS NOT NULL").select("id", "compound", "sentiment")
