"""Data-quality reports: feed yield, backfill coverage, landing repeat
rates and store integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.config import MIXED, SENTIMENTS, RunParams, Watchlist
from presswatch.functions.dates import utc_timestamp
from presswatch.functions.text import article_text, entity_hits
from presswatch.operators.classify import distinct_seq
from presswatch.operators.numbering import number_rows
from presswatch.sources import api as api_src
from presswatch.sources import feeds as feed_src


def feed_yield(docs: DataFrame, catalog: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Per catalog feed: documents, rejected documents, entries, dated entries
    and dated entries naming a tracked person.  Feeds without documents get
    zeros; documents of unknown URLs are not reported.

    Entry counts are folded into one row per document before the join with
    the catalog, so the catalog join sees documents, not entries.
    """
    parsed = feed_src.parse_documents(docs)
    per_doc = parsed.select(
        "doc_id",
        "feed_url",
        (~F.col("parsed")).alias("rejected"),
        F.coalesce(F.size("entries"), F.lit(0)).alias("n_entries"),
        F.aggregate(
            F.coalesce(F.col("entries"), F.array().cast(parsed.schema["entries"].dataType)),
            F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
            lambda acc, e: F.struct(
                (acc["d"] + F.when(e["published"].isNotNull(), 1).otherwise(0)).alias("d"),
                (acc["m"] + F.when(_named(e, watchlist), 1).otherwise(0)).alias("m"),
            ),
        ).alias("dm"),
    )
    per_feed = per_doc.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("rejected").alias("rejected"),
        F.sum("n_entries").alias("entries"),
        F.sum("dm.d").alias("dated"),
        F.sum("dm.m").alias("matched"),
    )
    return catalog.join(per_feed, "feed_url", "left").select(
        "feed_pos",
        "source",
        "feed_url",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("documents", "rejected", "entries", "dated", "matched")
        ],
    )


def _named(e, watchlist: Watchlist):
    title = feed_src.unicode_trim(F.coalesce(e["title"], F.lit("")))
    content = feed_src.unicode_trim(F.coalesce(F.nullif(e["content"], F.lit("")), e["summary"], F.lit("")))
    return e["published"].isNotNull() & (F.size(entity_hits(watchlist, article_text(title, content))) > 0)


def feed_gaps(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog feed, how often two fetches in a row share no entry, so that
    entries in between may have been missed, and the share of a fetch's links
    that the fetch before it already had.

    Fetches are numbered over all feeds at once, and each meets the one before
    it by number, so a feed with very many fetches is spread over tasks.
    """
    feeds = catalog.select("feed_url").distinct()
    links = F.transform("entries", lambda e: feed_src.unicode_trim(e["link"]))
    fetches = (
        feed_src.parse_documents(docs.join(feeds, "feed_url", "left_semi"))
        .filter("parsed")
        .select("feed_url", "fetched_at", "doc_id", F.array_distinct(F.filter(links, lambda l: l != "")).alias("links"))
    )
    numbered = number_rows(fetches, ["feed_url", "fetched_at", "doc_id"], 1, name="n")
    before = numbered.select("feed_url", (F.col("n") + 1).alias("n"), F.col("links").alias("links_before"))
    compared = (F.size("links") > 0) & (F.size("links_before") > 0)
    shared = F.size(F.array_intersect("links", "links_before"))
    per_feed = (
        numbered.join(before, ["feed_url", "n"], "left")
        .select("feed_url", F.when(compared, shared).alias("shared"), F.size("links").alias("own"))
        .groupBy("feed_url")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count("shared").alias("compared"),
            F.count_if(F.col("shared") == 0).alias("gaps"),
            (F.sum("shared") / F.sum(F.when(F.col("shared").isNotNull(), F.col("own")))).alias("repeat_share"),
        )
    )
    return feeds.join(per_feed, "feed_url", "left").select(
        "feed_url",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("documents", "compared", "gaps")],
        "repeat_share",
    )


def backfill_coverage(responses: DataFrame, windows: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Per search window: calls, failed calls, articles, calls that hit the
    100-row cap and articles naming a tracked person (title and
    description).  Windows without responses get zeros."""
    parsed = api_src.parse_responses(responses)
    per_response = parsed.select(
        "entity",
        "month_start",
        (~F.col("usable")).alias("failed"),
        F.coalesce(F.size("data"), F.lit(0)).alias("n"),
        F.coalesce(
            F.size(
                F.filter(
                    F.col("data"),
                    lambda a: F.size(entity_hits(watchlist, article_text(a["title"], a["description"]))) > 0,
                )
            ),
            F.lit(0),
        ).alias("m"),
    )
    per_window = per_response.groupBy("entity", "month_start").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("failed").alias("failed"),
        F.sum("n").alias("articles"),
        F.count_if(F.col("n") == 100).alias("capped"),
        F.sum("m").alias("matched"),
    )
    return windows.select("entity", "month_start").join(per_window, ["entity", "month_start"], "left").select(
        "entity",
        "month_start",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("calls", "failed", "articles", "capped", "matched")
        ],
    )


def _landing_delays(raw: DataFrame, params: RunParams) -> DataFrame:
    """Distinct landed articles with ``pub``, their publication time as a true
    UTC instant (null when unreadable), and the flags ``late`` (published more
    than ``late_days`` before landing) and ``future`` (after landing)."""
    ts, fallback = utc_timestamp(F.col("published_raw"), params.as_of_col())
    late_cutoff = F.col("landed_at") - F.make_dt_interval(F.lit(params.late_days))
    return (
        distinct_seq(raw.select("seq", "batch_id", "source", "landed_at", "published_raw"))
        .withColumn("pub", F.when(~fallback, ts))
        .withColumn("late", F.col("pub") < late_cutoff)
        .withColumn("future", F.col("pub") > F.col("landed_at"))
    )


def source_lateness(raw: DataFrame, params: RunParams) -> DataFrame:
    """Per outlet, how many landed articles are undated, late or dated in the
    future, and the late and future shares of the dated ones."""
    counts = (
        _landing_delays(raw, params)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count_if(F.col("pub").isNull()).alias("undated"),
            F.count_if("late").alias("late"),
            F.count_if("future").alias("future"),
        )
    )
    dated = F.nullif(F.col("articles") - F.col("undated"), F.lit(0))
    return counts.withColumn("late_share", F.col("late") / dated).withColumn("future_share", F.col("future") / dated)


def landing_lateness(raw: DataFrame, params: RunParams) -> DataFrame:
    """Per landing batch: distinct landed articles, how many carry no
    readable publication time, how many were published more than
    ``late_days`` before landing (late), how many after landing (future),
    and the mean delay in hours over the dated, not-future articles.
    Publication times are read as true UTC instants (offsets applied)."""
    # Whole seconds: an average of integers does not depend on summation order.
    delay_seconds = F.unix_seconds("landed_at") - F.unix_seconds("pub")
    return _landing_delays(raw, params).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pub").isNull()).alias("undated"),
        F.count_if("late").alias("late"),
        F.count_if("future").alias("future"),
        (F.avg(F.when(F.col("pub") <= F.col("landed_at"), delay_seconds)) / F.lit(3600.0)).alias(
            "mean_delay_hours"
        ),
    )


def approx_distinct_urls(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per landing batch: exact row count and a HyperLogLog++ estimate of
    distinct non-empty URLs (fixed-size sketch per batch, merged map-side)."""
    url = F.when(F.col("url") != "", F.col("url"))
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(url, rsd).alias("distinct_urls"),
    )


def store_integrity_check(news: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Every ``(id, problem)`` breaking the store's promises: a URL under more
    than one id, a label outside the watchlist and Mixed, an unknown
    sentiment, or a null required field."""
    dup_urls = (
        news.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("url")
    )
    duplicate = news.join(dup_urls, "url", "left_semi").select("id", F.lit("duplicate_url").alias("problem"))
    labels = watchlist.names + [MIXED]
    checks = news.select(
        "id",
        F.array_compact(
            F.array(
                F.when(~F.coalesce(F.col("politician").isin(*labels), F.lit(False)) & F.col("politician").isNotNull(), F.lit("bad_label")),
                F.when(F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(*SENTIMENTS), F.lit("bad_sentiment")),
                F.when(
                    F.col("source").isNull()
                    | F.col("title").isNull()
                    | F.col("published_at").isNull()
                    | F.col("content").isNull()
                    | F.col("politician").isNull(),
                    F.lit("null_field"),
                ),
            )
        ).alias("problems"),
    )
    row_problems = checks.select("id", F.explode("problems").alias("problem"))
    return duplicate.unionByName(row_problems).distinct()
