"""Jobs that expose one pipeline step over the input tables, for inspection
and for checking each step on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.config import RunParams
from presswatch.functions.dates import store_timestamp, utc_timestamp
from presswatch.operators import quality
from presswatch.operators.classify import classify, detect_entities, distinct_seq
from presswatch.operators.dedupe import keep_first_per_url, new_articles
from presswatch.plans import ingest
from presswatch.session import ensure_utc, new_run_dir
from presswatch.sources import api as api_src
from presswatch.sources import archive as archive_src
from presswatch.sources import feeds as feed_src
from presswatch.sources.tables import read_table, read_watchlist


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "raw_articles")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_seq(_landed(spark, tables_dir))


def run_normalize_dates(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    raw = _raw(spark, tables_dir)
    ts, fb = store_timestamp(F.col("published_raw"), params.as_of_col())
    return raw.select("seq", "published_raw", ts.alias("published_at"), fb.alias("used_fallback"))


def run_normalize_dates_utc(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    raw = _raw(spark, tables_dir)
    ts, fb = utc_timestamp(F.col("published_raw"), params.as_of_col())
    return raw.select("seq", "published_raw", ts.alias("published_at"), fb.alias("used_fallback"))


def run_detect_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    watchlist = read_watchlist(spark, tables_dir)
    return distinct_seq(detect_entities(_landed(spark, tables_dir), watchlist).select("seq", "hits"))


def run_classify_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    watchlist = read_watchlist(spark, tables_dir)
    return distinct_seq(classify(_landed(spark, tables_dir), watchlist).select("seq", "label", "bucket_rank"))


def run_classify_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    watchlist = read_watchlist(spark, tables_dir)
    api_rows = _landed(spark, tables_dir).filter(F.col("origin") == "api")
    return distinct_seq(
        classify(api_rows, watchlist).select(
            "seq", F.col("searched").alias("politician"), F.col("label").alias("bucket"), "bucket_rank"
        )
    )


def run_dedupe_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    watchlist = read_watchlist(spark, tables_dir)
    classified = distinct_seq(classify(_landed(spark, tables_dir), watchlist))
    return keep_first_per_url(classified, ["seq"], ["bucket_rank", "seq"]).select(
        "seq", "url", "label", "bucket_rank"
    )


def run_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    news = read_table(spark, tables_dir, "news")
    return new_articles(_raw(spark, tables_dir), news).select("seq", "url")


def run_store_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.store_integrity_check(read_table(spark, tables_dir, "news"), read_watchlist(spark, tables_dir))


def run_landing_lateness(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    return quality.landing_lateness(read_table(spark, tables_dir, "raw_articles"), params)


def run_source_lateness(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    return quality.source_lateness(read_table(spark, tables_dir, "raw_articles"), params)


def run_approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_urls(read_table(spark, tables_dir, "raw_articles"))


# -- feeds -------------------------------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "feed_documents")


def run_feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = feed_src.feed_entries(_docs(spark, tables_dir))
    return entries.select("doc_id", "feed_url", "pos", *feed_src.ENTRY_FIELDS)


def run_rejected_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: rejected documents with bodies are written below a run
    folder; the result lists them with their reason."""
    out = f"{new_run_dir(spark, 'rejected_feed_documents')}/documents"
    rejected = feed_src.rejected_documents(_docs(spark, tables_dir), read_table(spark, tables_dir, "feed_catalog"))
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("doc_id", "feed_url", "reason")


def run_attribute_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = feed_src.feed_entries(_docs(spark, tables_dir))
    catalog = read_table(spark, tables_dir, "feed_catalog")
    return feed_src.attribute_source(entries, catalog).select("doc_id", "pos", "feed_pos", "source", "feed_url")


def run_dated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = feed_src.feed_entries(_docs(spark, tables_dir))
    return feed_src.dated_entries(entries).select("doc_id", "pos", "published_raw")


def run_normalize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = feed_src.feed_articles(_docs(spark, tables_dir), read_table(spark, tables_dir, "feed_catalog"))
    return articles.select("doc_id", "pos", "source", "title", "url", "published_raw", "content")


def run_feed_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_yield(
        _docs(spark, tables_dir), read_table(spark, tables_dir, "feed_catalog"), read_watchlist(spark, tables_dir)
    )


def run_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_gaps(_docs(spark, tables_dir), read_table(spark, tables_dir, "feed_catalog"))


# -- search API and archive --------------------------------------------


def run_api_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    articles = api_src.api_articles(read_table(spark, tables_dir, "api_responses"))
    return articles.select(
        "response_id", "entity", "month_start", "pos", "source", "title", "url", "description", "published_at", "language"
    )


def run_normalize_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    rows = api_src.normalize_api(api_src.api_articles(read_table(spark, tables_dir, "api_responses")))
    return rows.select("response_id", "pos", "source", "title", "url", "published_raw", "content", "politician")


def run_backfill_resume(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    responses = read_table(spark, tables_dir, "api_responses")
    return api_src.backfill_resume(responses, read_table(spark, tables_dir, "watchlist"), params)


def run_backfill_windows(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    return api_src.backfill_windows(read_table(spark, tables_dir, "watchlist"), params).select(
        "entity", "entity_pos", "query", "month_start", "month_end"
    )


def run_backfill_coverage(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    watchlist_df = read_table(spark, tables_dir, "watchlist")
    windows = api_src.backfill_windows(watchlist_df, params)
    return quality.backfill_coverage(
        read_table(spark, tables_dir, "api_responses"), windows, read_watchlist(spark, tables_dir)
    )


def run_keyword_search(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    ensure_utc(spark)
    hits = archive_src.keyword_search(read_table(spark, tables_dir, "archive"), read_watchlist(spark, tables_dir), params)
    return hits.select("entity", "month_start", "rank", "seq")


def run_union_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return ingest.union_articles(
        read_table(spark, tables_dir, "feed_documents"),
        read_table(spark, tables_dir, "feed_catalog"),
        read_table(spark, tables_dir, "api_responses"),
        read_watchlist(spark, tables_dir),
    )
