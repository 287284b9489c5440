"""What became of every article that a fetched document or response carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.functions.text import hits_label
from presswatch.operators.classify import detect_entities
from presswatch.operators.dedupe import already_stored, stored_url_set, url_winners
from presswatch.plans.ingest import UNION_ARRIVAL, api_landing, feed_landing
from presswatch.session import ensure_utc, new_run_dir
from presswatch.sources import api as api_src
from presswatch.sources import feeds as feed_src
from presswatch.sources.tables import read_table, read_watchlist

#: An article counts under the first of these that applies.
OUTCOMES = ("undated", "no_person", "duplicate", "already_stored", "stored")


def _fetches(parsed: DataFrame, responses: DataFrame) -> DataFrame:
    """Every fetch and whether it was rejected as a whole."""
    documents = parsed.select(
        F.lit("feed").alias("origin"),
        F.col("doc_id").alias("fetch_id"),
        (F.col("_known").isNull() | ~F.col("parsed")).alias("rejected"),
    )
    return documents.unionByName(
        api_src.parse_responses(responses).select(
            F.lit("api").alias("origin"), F.col("response_id").alias("fetch_id"), (~F.col("usable")).alias("rejected")
        )
    )


def fetch_outcomes(
    parsed: DataFrame, catalog: DataFrame, responses: DataFrame, watchlist: Watchlist, news: DataFrame
) -> DataFrame:
    """Per fetch, its articles counted by what a combined ingest into ``news``
    does with them.  ``parsed`` are documents parsed with the catalog.

    Names are looked for first; from then on only keys and URLs are moved.
    """
    entries = feed_src.attribute_source(feed_src.entries_of(parsed.filter("_known")), catalog)
    timed = entries.withColumn("published_raw", feed_src.iso_utc_text(F.col("published")))
    landed = feed_landing(feed_src.normalize_feed(timed)).unionByName(api_landing(responses, watchlist))
    articles = detect_entities(landed, watchlist).select(
        *UNION_ARRIVAL,
        "url",
        ((F.col("origin") == "feed") & F.col("published_raw").isNull()).alias("undated"),
        watchlist.rank_of(hits_label(F.col("hits"))).alias("bucket_rank"),
    )
    candidates = articles.filter(~F.col("undated") & F.col("bucket_rank").isNotNull())
    winners = url_winners(candidates, UNION_ARRIVAL, ["bucket_rank", *UNION_ARRIVAL])
    known = already_stored(stored_url_set(news), winners).distinct().withColumn("known", F.lit(True))
    won = winners.join(known, "url", "left").select(*UNION_ARRIVAL, F.lit(True).alias("won"), "known")
    outcome = (
        F.when(F.col("undated"), "undated")
        .when(F.col("bucket_rank").isNull(), "no_person")
        .when(F.col("won").isNull(), "duplicate")
        .when(F.col("known"), "already_stored")
        .otherwise("stored")
    )
    counts = (
        articles.join(won, UNION_ARRIVAL, "left")
        .select(
            F.when(F.col("_part") == 0, "feed").otherwise("api").alias("origin"),
            F.col("_k3").alias("fetch_id"),
            outcome.alias("outcome"),
        )
        .groupBy("origin", "fetch_id")
        .agg(F.count(F.lit(1)).alias("articles"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    )
    return (
        _fetches(parsed, responses)
        .join(counts, ["origin", "fetch_id"], "left")
        .select(
            "origin",
            "fetch_id",
            "rejected",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("articles", *OUTCOMES)],
        )
    )


def run_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of all fetched documents and responses against ``news``."""
    ensure_utc(spark)
    catalog = read_table(spark, tables_dir, "feed_catalog")
    # Documents are parsed once, for the fetches and for their entries.
    parsed_path = f"{new_run_dir(spark, 'fetch_outcomes')}/parsed"
    parsed = feed_src.parse_with_catalog(read_table(spark, tables_dir, "feed_documents"), catalog)
    parsed.drop("body").write.parquet(parsed_path)
    return fetch_outcomes(
        spark.read.parquet(parsed_path),
        catalog,
        read_table(spark, tables_dir, "api_responses"),
        read_watchlist(spark, tables_dir),
        read_table(spark, tables_dir, "news"),
    )
