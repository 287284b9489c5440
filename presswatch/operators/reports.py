"""Coverage reports over the article store.

Every report is rolled up from article counts by the keys that it shows
(:data:`REPORTS`).  Their number is bounded by the calendar, the outlets and the
labels, not by the number of articles, so the per-day windows below (trailing
means and running totals, ordered by day without a partition key) see one row
per day and stay small at any data size.  A full report run counts once, by
time and by outlet apart (:func:`report_counts`), and derives all eleven tables
from that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist

POLARITIES = ("positive", "negative")


def date_window(news: DataFrame, params: RunParams) -> DataFrame:
    """Rows with ``start <= published_at <= as_of``, both ends kept."""
    return news.filter(F.col("published_at").between(params.start_col(), params.as_of_col()))


_BY_TIME = ("day", "hour", "politician", "sentiment", "recent")
_BY_SOURCE = ("source", "politician", "sentiment")
_ALL_KEYS = ("source", *_BY_TIME, "month", "weekday_no")


def _keyed(window: DataFrame, params: RunParams) -> DataFrame:
    """The window's articles with every key.  ``recent`` articles are those
    published at or after ``as_of`` minus ``recent_days`` (an instant, not a
    date)."""
    cutoff = params.as_of_col() - F.make_dt_interval(F.lit(params.recent_days))
    time = F.col("published_at")
    return _calendar(
        window.select(
            F.to_date(time).alias("day"), F.hour(time).alias("hour"), "source", "politician", "sentiment",
            (time >= cutoff).alias("recent"),
        )
    )


def _calendar(days: DataFrame) -> DataFrame:
    """Add the month and the weekday (1 = Monday .. 7 = Sunday) of ``day``."""
    return days.withColumn("month", F.date_format("day", "yyyy-MM")).withColumn(
        "weekday_no", (F.weekday("day") + 1).cast("int")
    )


def coverage_counts(window: DataFrame, params: RunParams, keys: Sequence[str] = _ALL_KEYS) -> DataFrame:
    """Article counts ``n`` of the window by some keys."""
    return _keyed(window, params).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def report_counts(window: DataFrame, params: RunParams) -> DataFrame:
    """Article counts by time and, apart from them, by outlet, from one scan.
    ``by_source`` tells the two kinds of rows apart."""
    keys = list(dict.fromkeys(_BY_TIME + _BY_SOURCE))
    return (
        _keyed(window, params).groupingSets([_BY_TIME, _BY_SOURCE], *keys)
        .agg(F.count(F.lit(1)).alias("n"), (F.grouping("day") == 1).alias("by_source"))
    )


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def _label_counts(df: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    """Wide counts: one column per label (0 when none) for each key seen."""
    return df.groupBy(*keys).agg(
        *[_count_if(F.col("politician") == F.lit(l)).alias(f"_c{i}") for i, l in enumerate(labels)]
    )


def _unpivot(wide: DataFrame, keys: list[str], labels: list[str], value: str) -> DataFrame:
    """Long form of a wide frame whose value columns are ``_c0.._cN`` in
    label order."""
    pairs = ", ".join(f"'{l.replace(chr(39), chr(39) * 2)}', _c{i}" for i, l in enumerate(labels))
    return wide.select(*keys, F.expr(f"stack({len(labels)}, {pairs}) as (politician, {value})"))


def daily_mentions(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """``(day, politician, n)`` for every day with an article and every label
    (each person and Mixed), zero-filled."""
    labels = watchlist.labels
    wide = _label_counts(counts, ["day"], labels)
    return _unpivot(wide, ["day"], labels, "n")


def _trailing_3():
    return Window.orderBy("day").rowsBetween(-2, 0)


def _running():
    return Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)


def _trailing_mean(c: str) -> Column:
    """Mean of this row and the two before it; null until three rows exist."""
    w = _trailing_3()
    return F.when(F.count(F.lit(1)).over(w) == 3, F.avg(c).over(w))


def _timeline_wide(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    names = watchlist.names
    wide = _label_counts(counts, ["day"], names)
    return wide.select("day", *[_trailing_mean(f"_c{i}").alias(f"_c{i}") for i in range(len(names))])


def mentions_timeline(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Three-row trailing mean of each person's daily count over the days
    that hold any window article (Mixed-only days included)."""
    names = watchlist.names
    return _unpivot(_timeline_wide(counts, watchlist), ["day"], names, "mean").withColumn(
        "mean", F.col("mean").cast("double")
    )


def stacked_mentions(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """The trailing means stacked in watchlist order with each band's lower and
    upper edge."""
    names = watchlist.names
    wide = _timeline_wide(counts, watchlist)
    cols = []
    lower: Column = F.lit(0.0)
    for i in range(len(names)):
        mean = F.col(f"_c{i}")
        edge = F.when(mean.isNotNull(), lower)
        cols.append(F.struct(mean.alias("mean"), edge.alias("lower"), (edge + mean).alias("upper")).alias(f"_c{i}"))
        lower = lower + mean
    stacked = wide.select("day", *cols)
    return _unpivot(stacked, ["day"], names, "band").select(
        "day",
        "politician",
        F.col("band.mean").cast("double").alias("mean"),
        F.col("band.lower").cast("double").alias("lower"),
        F.col("band.upper").cast("double").alias("upper"),
    )


def sentiment_timeline(counts: DataFrame) -> DataFrame:
    """Three-row trailing mean of daily positive and negative counts over the
    days holding a positive or negative article (any label)."""
    daily = (
        counts.filter(F.col("sentiment").isin(*POLARITIES))
        .groupBy("day")
        .agg(
            _count_if(F.col("sentiment") == "positive").alias("positive"),
            _count_if(F.col("sentiment") == "negative").alias("negative"),
        )
    )
    return daily.select(
        "day",
        _trailing_mean("positive").cast("double").alias("positive"),
        _trailing_mean("negative").cast("double").alias("negative"),
    )


def cumulative_mentions(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Running total of each person's window articles up to each window day."""
    names = watchlist.names
    wide = _label_counts(counts, ["day"], names)
    running = wide.select(
        "day", *[F.sum(f"_c{i}").over(_running()).cast("long").alias(f"_c{i}") for i in range(len(names))]
    )
    return _unpivot(running, ["day"], names, "total")


def sentiment_share(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Per person, count and percentage of each sentiment among the person's
    scored articles (Mixed and unscored rows excluded)."""
    pairs = (
        counts.filter(F.col("politician").isin(*watchlist.names) & F.col("sentiment").isNotNull())
        .groupBy("politician", "sentiment")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    per_person = Window.partitionBy("politician")
    return pairs.withColumn("pct", (F.lit(100.0) * F.col("n") / F.sum("n").over(per_person)).cast("double"))


def monthly_mentions(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Articles per ``yyyy-MM`` month for each person; every month with any
    window article (Mixed-only months too) has a row per person."""
    names = watchlist.names
    return _unpivot(_label_counts(counts, ["month"], names), ["month"], names, "n")


def recent_heatmap(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Per person and date of the last ``recent_days`` before ``as_of``: the
    person's articles that date; dates come from any recent article."""
    names = watchlist.names
    recent = counts.filter(F.col("recent"))
    long = _unpivot(_label_counts(recent, ["day"], names), ["day"], names, "n")
    return long.select("politician", "day", F.date_format("day", "MM-dd").alias("day_label"), "n")


def weekday_pattern(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Articles per weekday (1 = Monday .. 7 = Sunday) and label; always all
    seven weekdays for every label, even for an empty window."""
    labels = watchlist.labels
    spark: SparkSession = counts.sparkSession
    weekdays = spark.range(1, 8).select(
        F.col("id").cast("int").alias("weekday_no"),
        # 2024-01-01 was a Monday.
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") - 1).cast("int")), "EEEE").alias(
            "weekday"
        ),
    )
    wide = _label_counts(counts, ["weekday_no"], labels)
    filled = weekdays.join(wide, "weekday_no", "left").select(
        "weekday_no", "weekday", *[F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long").alias(f"_c{i}") for i in range(len(labels))]
    )
    return _unpivot(filled, ["weekday_no", "weekday"], labels, "n")


def hourly_pattern(counts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Articles per UTC hour for each person over the hours holding any window
    article (Mixed included in choosing hours)."""
    names = watchlist.names
    return _unpivot(_label_counts(counts, ["hour"], names), ["hour"], names, "n").withColumn(
        "hour", F.col("hour").cast("int")
    )


def _ranked_sources(per_source: DataFrame, k: int) -> DataFrame:
    """Top ``k`` by total, ties by source ascending (binary order).  The input
    has one row per source, already aggregated; Spark plans the ordered
    limit as a top-k that keeps ``k`` rows per partition."""
    top = per_source.orderBy(F.col("total").desc(), F.col("source").asc()).limit(k)
    rank = Window.orderBy(F.col("total").desc(), F.col("source").asc())
    return top.withColumn("rank", F.row_number().over(rank).cast("int"))


def top_sources(counts: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """The ``top_sources`` sources with the most window articles (Mixed
    included), split by label."""
    labels = watchlist.labels
    per_source = counts.groupBy("source").agg(
        F.sum("n").cast("long").alias("total"),
        *[_count_if(F.col("politician") == F.lit(l)).alias(f"_c{i}") for i, l in enumerate(labels)],
    )
    ranked = _ranked_sources(per_source, params.top_sources)
    return _unpivot(ranked, ["source", "rank", "total"], labels, "n")


def top_sources_by_sentiment(counts: DataFrame, params: RunParams) -> DataFrame:
    """The sources with the most positive plus negative window articles."""
    per_source = (
        counts.filter(F.col("sentiment").isin(*POLARITIES))
        .groupBy("source")
        .agg(
            _count_if(F.col("sentiment") == "positive").alias("positive"),
            _count_if(F.col("sentiment") == "negative").alias("negative"),
        )
        .withColumn("total", F.col("positive") + F.col("negative"))
    )
    return _ranked_sources(per_source, params.top_sentiment_sources).select(
        "source", "rank", "positive", "negative", "total"
    )


@dataclass(frozen=True)
class Report:
    """A report table: what it counts articles by, and how it is made of the
    counts."""

    keys: tuple[str, ...]
    build: Callable[[DataFrame, Watchlist, RunParams], DataFrame]


REPORTS = {
    "mentions_timeline": Report(("day", "politician"), lambda counts, people, _: mentions_timeline(counts, people)),
    "stacked_mentions": Report(("day", "politician"), lambda counts, people, _: stacked_mentions(counts, people)),
    "sentiment_timeline": Report(("day", "sentiment"), lambda counts, *_: sentiment_timeline(counts)),
    "sentiment_share": Report(("politician", "sentiment"), lambda counts, people, _: sentiment_share(counts, people)),
    "monthly_mentions": Report(("month", "politician"), lambda counts, people, _: monthly_mentions(counts, people)),
    "cumulative_mentions": Report(("day", "politician"), lambda counts, people, _: cumulative_mentions(counts, people)),
    "top_sources": Report(("source", "politician"), top_sources),
    "top_sources_by_sentiment": Report(
        ("source", "sentiment"), lambda counts, _, params: top_sources_by_sentiment(counts, params)
    ),
    "recent_heatmap": Report(("day", "politician", "recent"), lambda counts, people, _: recent_heatmap(counts, people)),
    "weekday_pattern": Report(("weekday_no", "politician"), lambda counts, people, _: weekday_pattern(counts, people)),
    "hourly_pattern": Report(("hour", "politician"), lambda counts, people, _: hourly_pattern(counts, people)),
}


def report(name: str, window: DataFrame, watchlist: Watchlist, params: RunParams) -> DataFrame:
    """One report table, from counts by its own keys."""
    wanted = REPORTS[name]
    return wanted.build(coverage_counts(window, params, wanted.keys), watchlist, params)


def all_reports(counts: DataFrame, watchlist: Watchlist, params: RunParams) -> dict[str, DataFrame]:
    """The eleven report tables from one table of :func:`report_counts`."""
    by_time, by_source = _calendar(counts.where("NOT by_source")), counts.where("by_source")
    return {
        name: wanted.build(by_source if "source" in wanted.keys else by_time, watchlist, params)
        for name, wanted in REPORTS.items()
    }
