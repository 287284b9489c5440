"""Mined negatives against all products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswatch.llm import negatives
from presswatch.llm.knn import scaled_integers


def mined(rows, anchors, positives=5, wanted=3):
    """All answers, from every product."""
    width = max((len(v) for _, v in rows.values()), default=0)
    padded = {i: v + [0] * (width - len(v)) for i, (_, v) in rows.items()}
    out = []
    for a in anchors:
        scores = sorted((-sum(x * y for x, y in zip(padded[a], v)), i) for i, v in padded.items() if i != a)
        same = [(-s, i) for s, i in scores if rows[i][0] == rows[a][0]][:positives]
        others = [(-s, i) for s, i in scores if rows[i][0] != rows[a][0]]
        for p, i in same:
            fits = [(s, j) for s, j in others if 50 * p <= 100 * s <= 95 * p][:wanted]
            out += [(a, i, rank + 1, j, p, s) for rank, (s, j) in enumerate(fits)]
    return sorted(out)


def answers(frame):
    columns = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    return sorted(tuple(r) for r in frame.select(*columns).collect())


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_brute_force(spark, tables_dir, monkeypatch, small):
    frame = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", "label", scaled_integers(F.col("embedding")).alias("vector")
    )
    rows = {r.vec_id: (r.label, r.vector) for r in frame.collect()}
    if small:  # many clusters, walks and pieces, and a second stretch
        for name, value in {"_CROWD": 3, "_WALKS": 7, "_HEAD": 20, "_PIECE": 30}.items():
            monkeypatch.setattr(negatives, name, value)
    assert answers(negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)) == mined(rows, [i for i in rows if i % 10 == 0])


def test_walk_stops_at_the_bound(spark, monkeypatch):
    """Two far apart groups: an anchor never looks at the other group."""
    rng = np.random.default_rng(5)
    centre = np.repeat([[1000, 0, 0], [0, 1000, 0]], 500, axis=0)
    vectors = centre + rng.integers(-30, 30, (1000, 3))
    given = [(i, i % 3, v.tolist()) for i, v in enumerate(vectors)]
    seen = []
    monkeypatch.setattr(negatives, "_HEAD", 100)
    lengths = negatives.CandidateLists._stretch

    def watched(self, asks, ends, starts, same, k):
        bounds = np.array([r.bounds for r in self.rows.collect()])
        seen.append(((bounds >= np.array(ends)) & (bounds < np.array(starts))).sum())
        return lengths(self, asks, ends, starts, same, k)

    monkeypatch.setattr(negatives.CandidateLists, "_stretch", watched)
    frame = spark.createDataFrame(given, "vec_id long, label int, vector array<long>")
    got = answers(negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0))
    assert got == mined({i: (label, v) for i, label, v in given}, range(0, 1000, 50))
    assert max(seen) < 1500  # of 2000 entries in two lists


def test_odd_vectors(spark):
    nan = float("nan")
    given = [
        (0, 1, [1.0, 2.0]), (1, 1, [1.0, 2.0]), (2, 2, [0.5, 1.5]), (3, 2, [0.5, 1.5]), (4, None, [1.0, 2.0]), (5, 2, None),
        (6, 2, [nan, 1.0]), (7, 2, [1.0]), (8, 2, []), (9, 1, [-5.0, 0.0]), (10, 2, [1.0, 1.6]), (10, 2, [1.0, 1.6]), (None, 2, [1.0, 1.0]),
    ]
    frame = spark.createDataFrame(given, "vec_id long, label int, vector array<double>")
    frame = frame.withColumn("vector", scaled_integers(F.col("vector")))
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in given if None not in (i, label, v) and nan not in v}
    want = mined(rows, [0])
    assert want and answers(negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0)) == want
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame.where("vec_id = 0"), F.lit(True)).count() == 0
