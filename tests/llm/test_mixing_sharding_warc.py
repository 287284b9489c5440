"""Source mixtures, shards and web archives."""

import hashlib
import io
import math
from collections import Counter, defaultdict

import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from presswatch.llm import mixing, sharding, warc


def skewed(spark, rows=6000):
    """One source holds a third of the rows, one has a single row."""
    source = F.when(F.col("doc_id") == 1, None).when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 7))
    return spark.range(rows).withColumnRenamed("id", "doc_id").select("doc_id", source.alias("source"), (F.col("doc_id") % 90 + 10).alias("tokens"))


def test_no_document_is_lost_and_repeats_are_limited(spark):
    docs = skewed(spark)
    plan = mixing.mixing_plan(docs, ["doc_id"], most_repeats=2.0)
    rows = mixing.mix(docs, plan, ["doc_id"]).collect()
    times = Counter(r.doc_id for r in rows)
    assert len(times) == 6000 and max(times.values()) == 2
    spent = defaultdict(int)
    for r in rows:
        spent[r.source] += r.tokens
    total, weights = sum(spent.values()), {r.source: r.weight for r in plan.collect()}
    assert abs(sum(weights.values()) - 1) < 1e-9
    assert all(abs(spent[s] - w * total) <= 250 for s, w in weights.items())
    # Every stretch of the order has the mixture of the whole.
    half = [r for r in rows if r.mix_order < 0.5]
    assert abs(sum(r.tokens for r in half if r.source == "hot") / sum(r.tokens for r in half) - weights["hot"]) < 0.03


def test_pipeline_keeps_the_order_of_the_mixture(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('s', id div 1000) AS source", "'some words' AS text")
    found = [r.source for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    half = Counter(found[: len(found) // 2])
    assert all(abs(half[s] - n / 2) < 0.1 * n + 2 for s, n in Counter(found).items())


def test_entropy_target_and_budget(spark):
    docs = skewed(spark).where("source is not null")
    plan = mixing.mixing_plan(docs, ["doc_id"], entropy=1.99, budget=100_000).collect()
    reachable = 1.99 <= -sum(r.weight * math.log(r.weight) for r in plan) < 1.9901
    assert reachable
    assert abs(sum(r.weight for r in plan) - 1) < 1e-9


def test_mixing_odd_rows(odd_docs, no_docs):
    odd = odd_docs.withColumn("tokens", F.length("text"))
    plan = mixing.mixing_plan(odd, ["doc_id"], most_repeats=1.5)
    assert odd.select("text").subtract(mixing.mix(odd, plan, ["doc_id"]).select("text")).count() == 0
    none = no_docs.withColumn("tokens", F.length("text"))
    assert mixing.mix(none, mixing.mixing_plan(none, ["doc_id"], most_repeats=1.5), ["doc_id"]).count() == 0


def test_shards_have_equal_sizes_and_mixtures(spark):
    rows = sharding.stratified_shards(skewed(spark, 6007), ["doc_id"], 40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6007))
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert {len(s) for s in slots.values()} == {150, 151} and len(slots) == 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r.source for r in rows).items():
        assert all(abs(mixture[shard, source] - n / 40) <= 2.5 for shard in range(40)), source


def test_sharding_odd_rows(odd_docs, no_docs):
    placed = sharding.stratified_shards(odd_docs, ["doc_id", "text"], 5)
    assert Counter(r.shard for r in placed.collect()) == {0: 3, 1: 3, 2: 2, 3: 2, 4: 2}
    assert sharding.stratified_shards(odd_docs, ["doc_id"], 40).count() == 12
    assert sharding.stratified_shards(no_docs, ["doc_id"], 40).count() == 0


def expected(pages):
    first = {}
    for p in pages:
        body = (p.html or "").encode()
        if len(body) >= 100 and p.page_id is not None:
            first[body] = min(first.get(body, p.page_id), p.page_id)
    out = []
    for p in pages:
        body = (p.html or "").encode()
        original = first.get(body)
        again = original is not None and original != p.page_id
        out.append((p.page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", original if again else None))
    return Counter(out)


def test_archives_hold_every_page(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    again = pages.withColumn("page_id", F.col("page_id") + 10_000).where("page_id % 3 = 0")
    pages = pages.union(again)
    archives = warc.write_archives(pages)
    assert sum(r.records for r in archives.collect()) == pages.count()
    assert Counter(tuple(r) for r in warc.read_archives(archives).collect()) == expected(pages.collect())


def test_odd_pages(spark):
    body = "<p>é</p>\r\n\r\n" * 40
    rows = [(1, None, None), (2, "http://a b\n.example/", ""), (3, "u", body), (3, "u", body), (None, "u", body), (4, "u", body), (5, "u", "x" * 99), (6, "u", "x" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = Counter(tuple(r) for r in warc.read_archives(warc.write_archives(pages)).collect())
    assert got == expected(pages.collect())
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_dictionary_leads_the_file_and_records_stand_alone():
    records = [warc.record(i, f"http://x.example/{i}", b"<html><body>" + b"%d " % i * 200, "00", None, "1970-01-01T00:00:00Z") for i in range(200)]
    trained = warc.train_dictionary(records, 4096)
    out = io.BytesIO()
    archive = warc.ArchiveFile(out, trained)
    starts = []
    for r in records:
        starts.append(archive.size)
        archive.add(r)
    data = out.getvalue()
    assert trained and data[:4] == bytes.fromhex("5d2a4d18")
    assert [h["warc-record-id"] for h, _ in warc.read_records(io.BytesIO(data))] == [f"<urn:page:{i}>" for i in range(200)]
    single = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained)).decompress(data[starts[7] : starts[8]])
    assert single == records[7]
