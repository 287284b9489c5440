"""Feed gaps and fetch outcomes against plain-Python counts and their laws."""

import os

import pyarrow.parquet as pq
import pytest

from presswatch.plans import ingest, outcomes, steps

from .feed_reference import parse


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf0.01" else odd_dir


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_feed_gaps(spark, folder):
    fetches = {r["feed_url"]: [] for r in _table(folder, "feed_catalog")}
    for doc in sorted(_table(folder, "feed_documents"), key=lambda r: (r["fetched_at"], r["doc_id"])):
        entries = parse(doc["body"])
        if entries is not None and doc["feed_url"] in fetches:
            fetches[doc["feed_url"]].append({(e["link"] or "").strip() for e in entries} - {""})
    want = {}
    for url, links in fetches.items():
        pairs = [(a, b) for a, b in zip(links, links[1:]) if a and b]
        share = sum(len(a & b) for a, b in pairs) / sum(len(b) for _, b in pairs) if pairs else None
        want[url] = (len(links), len(pairs), sum(not a & b for a, b in pairs), share)
    got = {r.feed_url: tuple(r)[1:] for r in steps.run_feed_gaps(spark, folder).collect()}
    assert got == want


def test_fetch_outcomes_add_up(spark, folder):
    rows = outcomes.run_fetch_outcomes(spark, folder).collect()
    fetches = {("feed", r["doc_id"]) for r in _table(folder, "feed_documents")}
    fetches |= {("api", r["response_id"]) for r in _table(folder, "api_responses")}
    assert sorted((r.origin, r.fetch_id) for r in rows) == sorted(fetches)
    for r in rows:
        assert r.articles == r.undated + r.no_person + r.duplicate + r.already_stored + r.stored
        assert not (r.rejected and r.articles)
    assert sum(r.stored for r in rows) == ingest.run_combined_ingest(spark, folder).count()
    entries = {r.doc_id: r.n for r in steps.run_feed_entries(spark, folder).groupBy("doc_id").count().toDF("doc_id", "n").collect()}
    assert all(r.articles == entries.get(r.fetch_id, 0) for r in rows if r.origin == "feed" and not r.rejected)
