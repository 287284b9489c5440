"""Keyword search over the article archive, per person and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.functions.text import phrase_pattern

SEARCH_LANGUAGES = ("en", "ru")


def search_phrase(query: str) -> str:
    """The search keyword without one pair of outer double quotes."""
    q = query.strip()
    if len(q) >= 2 and q.startswith('"') and q.endswith('"'):
        return q[1:-1]
    return q


def keyword_search(archive: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """Per person and month window, the newest ``per_window_limit`` archive
    rows in English or Russian whose title or content holds the person's
    search phrase; rank 1.. by ``published_at`` desc, then ``seq``.

    Phrase matches are computed as one flag per person on each archive row
    (narrow), the matches exploded to ``(entity, month)`` keys, and the
    per-window limit applied with a ranked window that Spark plans as a
    group limit, so each map task ships at most ``limit`` rows per window.
    """
    first = F.trunc(F.to_date(params.start_col()), "month")
    end = F.add_months(F.trunc(F.to_date(params.as_of_col()), "month"), 1)
    month = F.trunc(F.to_date(F.col("published_at")), "month")
    title = F.lower(F.col("title"))
    content = F.lower(F.col("content"))
    matches = F.array_compact(
        F.array(
            *[
                F.when(
                    title.rlike(phrase_pattern(search_phrase(p.query)))
                    | content.rlike(phrase_pattern(search_phrase(p.query))),
                    F.struct(F.lit(p.name).alias("entity"), F.lit(p.pos).alias("entity_pos")),
                )
                for p in watchlist.people
            ]
        )
    )
    hits = (
        archive.filter(F.col("lang").isin(*SEARCH_LANGUAGES))
        # Bounds on the stored column itself reach the Parquet reader.
        .filter((F.col("published_at") >= first.cast("timestamp")) & (F.col("published_at") < end.cast("timestamp")))
        .withColumn("month_start", month)
        .select("seq", "published_at", "month_start", F.explode(matches).alias("m"))
        .select("m.entity", "m.entity_pos", "month_start", "published_at", "seq")
    )
    w = Window.partitionBy("entity", "month_start").orderBy(F.col("published_at").desc(), F.col("seq"))
    return (
        hits.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= params.per_window_limit)
        .select("entity", "entity_pos", "month_start", F.col("rank").cast("int").alias("rank"), "seq")
    )
