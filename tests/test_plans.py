"""Physical plans: work stays in the JVM, and reports read only what they
need."""

import contextlib
import io

import pytest

from presswatch.config import RunParams
from presswatch.operators.reports import REPORTS
from presswatch.plans import ingest, reports, sentiment, steps
from presswatch.sources.tables import read_table, read_watchlist

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

LAZY_JOBS = {
    "mentions_timeline": reports.run_mentions_timeline,
    "top_sources": reports.run_top_sources,
    "weekday_pattern": reports.run_weekday_pattern,
    "sentiment_share": reports.run_sentiment_share,
    "feed_entries": steps.run_feed_entries,
    "normalize_feed": steps.run_normalize_feed,
    "api_articles": steps.run_api_articles,
    "keyword_search": steps.run_keyword_search,
    "classify_articles": steps.run_classify_articles,
    "dedupe_urls": steps.run_dedupe_urls,
    "feed_yield": steps.run_feed_yield,
    "backfill_coverage": steps.run_backfill_coverage,
    "sentiment_label": sentiment.run_sentiment_label,
    "union_articles": steps.run_union_articles,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_in_plans(spark, tables_dir, name):
    plan = _plan(LAZY_JOBS[name](spark, tables_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize(
    "job", [reports.run_mentions_timeline, reports.run_top_sources, reports.run_hourly_pattern]
)
def test_reports_prune_columns_and_push_the_window(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "content" not in schema and "title" not in schema
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(published_at" in pushed and "LessThanOrEqual(published_at" in pushed


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_group_by_their_own_keys(spark, tables_dir, name):
    plan = _plan(getattr(reports, f"run_{name}")(spark, tables_dir))
    # The first aggregate is the one over the articles.
    node = next(part for part in plan.split("\n\n") if "HashAggregate" in part and "partial_count" in part)
    keys = next(line for line in node.splitlines() if line.startswith("Keys"))
    assert keys.startswith(f"Keys [{len(REPORTS[name].keys)}]")


def test_archive_limit_runs_before_the_shuffle(spark, tables_dir):
    plan = _plan(steps.run_keyword_search(spark, tables_dir))
    assert "WindowGroupLimit" in plan


def test_articles_are_numbered_without_their_text(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_articles")
    candidates = ingest.landed_candidates(raw, read_watchlist(spark, tables_dir), RunParams())
    news = read_table(spark, tables_dir, "news")
    plan = _plan(ingest.numbered_articles(candidates, news, ["seq"], ["bucket_rank", "seq"], 1))
    numbered = [part for part in plan.split("\n\n") if "Scan ExistingRDD" in part and "Output" in part]
    assert numbered
    assert not [part for part in numbered if "title" in part or "content" in part]
