"""Detecting tracked people and labelling articles (narrow, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.config import Watchlist
from presswatch.functions.text import article_text, entity_hits, hits_label


def detect_entities(df: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Add ``hits``: the watchlist names whose pattern matches the lower-cased
    title + space + content, in watchlist order."""
    return df.withColumn("hits", entity_hits(watchlist, article_text(F.col("title"), F.col("content"))))


def classify(df: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep articles naming at least one tracked person.

    Adds ``label`` (the one person named, or ``Mixed``) and ``bucket_rank``
    (that person's position, Mixed last), which decides which copy of a URL
    wins.  Each article counts once however often a name occurs.
    """
    hits = detect_entities(df, watchlist)
    labelled = hits.withColumn("label", hits_label(F.col("hits"))).drop("hits")
    return labelled.filter(F.col("label").isNotNull()).withColumn(
        "bucket_rank", watchlist.rank_of(F.col("label"))
    )


def distinct_seq(df: DataFrame) -> DataFrame:
    """Landed rows repeated with the same ``seq`` are identical copies; keep
    one.  Keyed on ``seq`` alone, so long text is carried, not hashed
    (measured faster than a whole-row ``distinct``)."""
    return df.dropDuplicates(["seq"])


def label_for_store(df: DataFrame) -> DataFrame:
    """``politician`` as stored: the detected label for feed rows, the person
    searched for search-API rows (which are never stored as Mixed)."""
    return df.withColumn(
        "politician",
        F.when(F.col("origin") == F.lit("api"), F.col("searched")).otherwise(F.col("label")),
    )
