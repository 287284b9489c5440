"""SimHash groups against comparing all pairs."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from presswatch.llm import simhash


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest id reachable, by relaxing until nothing changes."""
    values = np.array(list(prints.values()), np.uint64)
    best = np.array(list(prints), np.int64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= distance
    while True:
        new = np.where(near, best, np.iinfo(np.int64).max).min(1)
        if (new == best).all():
            return dict(zip(prints, best.tolist()))
        best = new


def test_groups_equal_all_pairs(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints, 2)


def test_crowded_and_chained_fingerprints(spark):
    """A chain that only two-bit steps hold together, a dense cluster larger
    than one comparison and noise."""
    rng = np.random.default_rng(5)
    chain = [int(rng.integers(2**63))]
    for step in range(30):
        chain.append(chain[-1] ^ (3 << (2 * step)))
    centre = int(rng.integers(2**63))
    cluster = {centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 64, (5000, 3))}
    noise = rng.integers(0, 2**64, 3000, dtype=np.uint64).tolist()
    values = np.array(list({*chain, *cluster, *noise}), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.a: r.b for r in simhash.connected(simhash.fingerprint_links(frame, 2)).collect()}
    got = {v: roots.get(v, v) for v in values}
    assert got == plain_components({v: v & (2**64 - 1) for v in values}, 2)


def test_pairs_equal_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 300, dtype=np.uint64)
    prints = np.concatenate([base, base[:90] ^ np.uint64(1 << 9), base[:60] ^ np.uint64(7), base[:9]])
    for distance in (0, 1, 2, 3, 6):
        got = {(int(a), int(b)) for x, y in simhash.close_pairs(prints, distance) for a, b in zip(x, y)}
        a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= distance)
        assert got == {(int(i), int(j)) for i, j in zip(a, b) if i < j}


def test_later_blocks_join_earlier_groups():
    blocks = [[(0, 4), (1, 5), (2, 6), (3, 7), (3, 8)], [(6, 7), (5, 6), (8, 9), (4, 9)]]
    assert simhash.joined_labels(10, (np.array(b).T for b in blocks)).tolist() == [0] * 10
    rng = np.random.default_rng(2)
    for _ in range(200):
        pairs = rng.integers(0, 60, (55, 2))
        want = np.arange(60)
        for _ in range(60):
            for a, b in pairs:
                want[a] = want[b] = min(want[a], want[b])
        got = simhash.joined_labels(60, (block.T for block in np.split(pairs, 11)))
        assert got.tolist() == want.tolist()


def test_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 12
    assert {r.component_id for r in rows if r.fingerprint == 0} == {3}
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component for r in rows})
    assert kept.where(F.col("doc_id") == 1).count() == 1
    assert simhash.without_near_duplicates(no_docs).count() == 0
