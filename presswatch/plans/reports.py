"""Report jobs over the article store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.config import RunParams, Watchlist
from presswatch.operators import reports as R
from presswatch.operators import trends
from presswatch.operators.exports import export_csv
from presswatch.schemas import NEWS, NEWS_COLUMNS
from presswatch.session import ensure_utc, new_run_dir
from presswatch.sources.tables import read_table, read_watchlist, table_path


def scan_news(spark: SparkSession, news_path: str) -> DataFrame:
    """The whole store with typed columns; a missing store is an error."""
    ensure_utc(spark)
    return spark.read.schema(NEWS).parquet(news_path).select(*NEWS_COLUMNS)


def _window(spark: SparkSession, tables_dir: str, params: RunParams) -> DataFrame:
    return R.date_window(scan_news(spark, table_path(tables_dir, "news")), params)


def run_scan_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_news(spark, table_path(tables_dir, "news"))


def run_date_window(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    return _window(spark, tables_dir, params)


def run_unscored_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment backlog: stored rows without a label, whatever their date."""
    news = scan_news(spark, table_path(tables_dir, "news"))
    return news.filter(F.col("sentiment").isNull()).select("id", "title", "content")


def _report(name: str):
    def run(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
        return R.report(name, _window(spark, tables_dir, params), read_watchlist(spark, tables_dir), params)

    run.__name__ = f"run_{name}"
    run.__doc__ = f"The {name.replace('_', ' ')} report over the report window of the store."
    return run


run_mentions_timeline = _report("mentions_timeline")
run_stacked_mentions = _report("stacked_mentions")
run_sentiment_timeline = _report("sentiment_timeline")
run_sentiment_share = _report("sentiment_share")
run_monthly_mentions = _report("monthly_mentions")
run_cumulative_mentions = _report("cumulative_mentions")
run_top_sources = _report("top_sources")
run_top_sources_by_sentiment = _report("top_sources_by_sentiment")
run_recent_heatmap = _report("recent_heatmap")
run_weekday_pattern = _report("weekday_pattern")
run_hourly_pattern = _report("hourly_pattern")


def run_daily_mentions(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    counts = R.coverage_counts(_window(spark, tables_dir, params), params, ("day", "politician"))
    return R.daily_mentions(counts, read_watchlist(spark, tables_dir))


def run_trending_terms(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    news = scan_news(spark, table_path(tables_dir, "news"))
    return trends.trending_terms(news, read_watchlist(spark, tables_dir), params)


def run_co_mentions(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    news = scan_news(spark, table_path(tables_dir, "news"))
    return trends.co_mentions(news, read_watchlist(spark, tables_dir), params)


def run_coverage_spikes(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    news = scan_news(spark, table_path(tables_dir, "news"))
    return trends.coverage_spikes(news, read_watchlist(spark, tables_dir), params)


def run_export_csv(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    """Write the window as CSV below a fresh run folder; return the rows."""
    out = f"{new_run_dir(spark, 'export_csv')}/news_csv"
    return export_csv(_window(spark, tables_dir, params), out)


def report_run(news: DataFrame, watchlist_df: DataFrame, out_dir: str, params: RunParams = RunParams()) -> DataFrame:
    """The full report: CSV export of the window, then the eleven report
    tables, each written as Parquet below ``out_dir``.

    The store is scanned once for the reports: the window is aggregated into
    the count table, which is written and read back, and every report is
    rolled up from that small table.  Returns the window rows.
    """
    watchlist = Watchlist.from_df(watchlist_df)
    window = R.date_window(news, params)
    exported = export_csv(window, f"{out_dir}/news_csv")
    counts_path = f"{out_dir}/coverage_counts"
    R.report_counts(window, params).write.mode("overwrite").parquet(counts_path)
    counts = news.sparkSession.read.parquet(counts_path)
    for name, df in R.all_reports(counts, watchlist, params).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return exported


def run_report_run(spark: SparkSession, tables_dir: str, params: RunParams = RunParams()) -> DataFrame:
    news = scan_news(spark, table_path(tables_dir, "news"))
    watchlist_df = read_table(spark, tables_dir, "watchlist")
    return report_run(news, watchlist_df, new_run_dir(spark, "report_run"), params)
