"""Small tables built by the tests.  All names, outlets and URLs are made up
for the tests."""

from __future__ import annotations

import datetime as dt

from presswatch.schemas import NEWS, RAW_ARTICLES, WATCHLIST

PEOPLE = [
    (1, "Vorlakis", "Vorlakis", r"\bvorlakis\b"),
    (2, "Ostrenko", "Ostrenko", r"\bostrenko\b"),
    (3, "Qiao", '"Qiao Venlun"', r"\bqiao\s+v(?:en|enlun)\b|\bqiao\bvenlun\b"),
]

T0 = dt.datetime(2024, 12, 1, 8, 0, 0)


def watchlist_df(spark):
    return spark.createDataFrame(PEOPLE, WATCHLIST)


def raw_rows(spark, rows):
    """rows: dicts with seq, batch_id, title, and optional fields."""
    out = []
    for r in rows:
        out.append(
            (
                r["seq"],
                r.get("batch_id", 0),
                T0,
                r.get("origin", "feed"),
                r.get("searched"),
                r.get("source", "Test Outlet"),
                r["title"],
                r.get("url"),
                r.get("published_raw", "2024-12-01T10:00:00Z"),
                r.get("content", ""),
            )
        )
    return spark.createDataFrame(out, RAW_ARTICLES)


def news_rows(spark, rows):
    return spark.createDataFrame(rows, NEWS)
