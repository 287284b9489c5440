"""Feed parsing against a plain-Python reading of the same documents."""

import os

import pyarrow.parquet as pq
import pytest

from presswatch.plans import steps

from .feed_reference import parse


def _documents(folder):
    return pq.read_table(os.path.join(folder, "feed_documents.parquet")).to_pylist()


def _catalog(folder):
    return {r["feed_url"]: r for r in pq.read_table(os.path.join(folder, "feed_catalog.parquet")).to_pylist()}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf0.01" else odd_dir


def test_feed_entries_match_plain_parser(spark, folder):
    expected = set()
    for d in _documents(folder):
        for pos, e in enumerate(parse(d["body"]) or []):
            expected.add((d["doc_id"], d["feed_url"], pos, e["title"], e["link"], e["published"], e["content"], e["summary"]))
    got = {tuple(r) for r in steps.run_feed_entries(spark, folder).collect()}
    assert got == expected


def test_rejected_documents(spark, folder):
    catalog = _catalog(folder)
    expected = set()
    for d in _documents(folder):
        if d["feed_url"] not in catalog:
            expected.add((d["doc_id"], d["feed_url"], "unknown_feed"))
        elif parse(d["body"]) is None:
            expected.add((d["doc_id"], d["feed_url"], "malformed"))
    got = {tuple(r) for r in steps.run_rejected_feed_documents(spark, folder).collect()}
    assert got == expected


def _trim(s):
    return "" if s is None else s.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　")


def test_normalize_feed(spark, folder):
    catalog = _catalog(folder)
    expected = set()
    for d in _documents(folder):
        if d["feed_url"] not in catalog:
            continue
        for pos, e in enumerate(parse(d["body"]) or []):
            if e["published"] is None:
                continue
            content = e["content"] if e["content"] not in (None, "") else (e["summary"] or "")
            expected.add(
                (
                    d["doc_id"],
                    pos,
                    catalog[d["feed_url"]]["source"],
                    _trim(e["title"]),
                    _trim(e["link"]),
                    e["published"].strftime("%Y-%m-%dT%H:%M:%SZ"),
                    _trim(content),
                )
            )
    got = {tuple(r) for r in steps.run_normalize_feed(spark, folder).collect()}
    assert got == expected
