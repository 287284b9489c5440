"""One row per exact URL within a batch, and the check against the store.

Null URLs never conflict, so every null-URL row is kept.  The winner of a
URL is the row with the lowest ``(bucket_rank, order...)``.  The winner is
found by an aggregate over narrow key columns with map-side partial
aggregation (which keeps a hot URL from landing whole in one task); the
full rows then join the winners by their unique row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def url_winners(
    df: DataFrame,
    row_key: Sequence[str],
    order: Sequence[str],
    null_key: Sequence[str] | None = None,
) -> DataFrame:
    """``url``, ``order`` and ``row_key`` of the first row by ``order`` per
    non-null URL, and per ``null_key`` among null-URL rows (defaults to ``row_key``, which
    keeps every null-URL row)."""
    nk = list(null_key or row_key)
    fields = [*order, *[c for c in row_key if c not in order]]
    return (
        df.withColumn("_nk", F.when(F.col("url").isNull(), F.struct(*[F.col(c) for c in nk])))
        .groupBy("url", "_nk")
        .agg(F.min(F.struct(*fields)).alias("_w"))
        .select("url", *[F.col(f"_w.{c}").alias(c) for c in fields])
    )


def keep_first_per_url(df: DataFrame, row_key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that win their URL; ``row_key`` must identify a row."""
    return df.join(url_winners(df, row_key, order).select(*row_key), list(row_key), "left_semi")


def new_winners(
    df: DataFrame,
    row_key: Sequence[str],
    order: Sequence[str],
    stored_urls: DataFrame,
    null_key: Sequence[str] | None = None,
) -> DataFrame:
    """The :func:`url_winners` whose URL is not yet stored.  Null URLs never
    conflict with stored rows."""
    winners = url_winners(df, row_key, order, null_key)
    return winners.join(already_stored(stored_urls, winners), "url", "left_anti")


def already_stored(stored_urls: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored URLs that occur in ``batch``.

    The store is the large side and a batch is usually small: filtering the
    store's URL column by the batch's URLs with a semi-join lets Spark
    broadcast the batch side when it is under the broadcast threshold, so
    the store is scanned and filtered without being shuffled.  A large
    batch falls back to a shuffle join.  The result is small either way.
    """
    batch_urls = batch.select("url").filter(F.col("url").isNotNull())
    return stored_urls.join(batch_urls, "url", "left_semi")


def stored_url_set(news: DataFrame) -> DataFrame:
    """Non-null URLs of the store (a single pruned column).  Anti- and
    semi-joins ignore repeats, so no distinct (and no extra shuffle) is
    needed."""
    return news.select("url").filter(F.col("url").isNotNull())


def new_articles(df: DataFrame, news: DataFrame) -> DataFrame:
    """Rows whose URL equals no stored URL; null URLs always pass."""
    return df.join(stored_url_set(news), "url", "left_anti")
