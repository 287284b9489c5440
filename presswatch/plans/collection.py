"""Collection runs that build up one lasting article store.

Each run is a job of its own and learns of earlier runs only through the
store, so the runs may come days apart and in any order:

* ``responses`` appends the articles of search-API responses,
* ``feeds`` appends the articles of feed documents,
* ``sentiment`` labels the articles that have no label yet,
* ``reports`` writes the CSV export and the reports of the whole store.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from presswatch.config import RunParams
from presswatch.operators.store import ArticleStore
from presswatch.plans.ingest import api_ingest, feed_ingest
from presswatch.plans.reports import report_run
from presswatch.plans.sentiment import sentiment_backfill
from presswatch.session import ensure_utc, new_run_dir
from presswatch.sources.tables import read_rules, read_table, read_watchlist, table_path

RUNS = ("responses", "feeds", "sentiment", "reports")


def collection_run(
    spark: SparkSession, store_dir: str, tables_dir: str, run: str, params: RunParams = RunParams()
) -> int:
    """One run over the tables of a folder; returns how many articles it
    added, labelled or exported, and keeps that number in the store's run
    log.  The store starts with the folder's ``news`` table."""
    ensure_utc(spark)
    store = ArticleStore(spark, store_dir, base=table_path(tables_dir, "news"))
    started = datetime.now(timezone.utc)
    load = f"{started:%Y%m%dT%H%M%S%f}-{run}"
    if run == "responses":
        responses = read_table(spark, tables_dir, "api_responses")
        rows = api_ingest(store, responses, read_watchlist(spark, tables_dir), params, load).added
    elif run == "feeds":
        docs, catalog = read_table(spark, tables_dir, "feed_documents"), read_table(spark, tables_dir, "feed_catalog")
        rows = feed_ingest(store, docs, catalog, read_watchlist(spark, tables_dir), params, load).added
    elif run == "sentiment":
        lexicon = read_table(spark, tables_dir, "lexicon")
        rows = sentiment_backfill(store, lexicon, read_rules(spark, tables_dir), load, params)
    elif run == "reports":
        watchlist = read_table(spark, tables_dir, "watchlist")
        rows = report_run(store.news(), watchlist, f"{store.root}/reports/{load}", params).count()
    else:
        raise ValueError(f"no collection run {run!r}; there are {', '.join(RUNS)}")
    store.log_run(run, started, rows)
    return rows


def run_staged_collection(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    """All runs, one after another, on a new store; returns its articles."""
    store_dir = new_run_dir(spark, "collection")
    for run in RUNS:
        collection_run(spark, store_dir, tables_dir, run, params)
    return ArticleStore(spark, store_dir, base=table_path(tables_dir, "news")).news()
