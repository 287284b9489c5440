"""Hard negatives for contrastive training, mined from shared candidate lists.

Anchors are clustered by direction.  Each cluster has one list of all
candidates, ordered by an upper bound on their product with any anchor of the
cluster, and every anchor walks that list until no later candidate can change
its answer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.knn import matrix, products, whole
from presswatch.llm.tables import bounded_sample, stored

#: Anchors that are clustered to find the directions of all.
_SAMPLE = 8192
_MOST_CLUSTERS = 32
#: Anchors for each further cluster, and most walks in one task.
_CROWD, _WALKS = 1024, 16384
#: Candidates that all anchors look at first, and most in one task.
_HEAD, _PIECE = 8192, 65536
_NONE = np.iinfo(np.int64).min


def directions(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit vectors along which ``rows`` lie, by spherical k-means."""
    unit = rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]
    centres = unit[np.linspace(0, len(unit) - 1, clusters).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-12)[:, None], centres)
    return centres


def angles(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles between rows and centres, and the rows' lengths."""
    length = np.linalg.norm(rows, axis=1)
    cosines = rows @ centres.T / np.maximum(length, 1e-12)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), length


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of another label whose score lies
    between the two percentages of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of longs;
    scores are inner products and must fit in a long.  Higher scores come
    first, ties by the smaller id.  Rows with a null in any of the three take
    no part, and of several rows with one id the smallest label and vector
    count.  Shorter vectors are filled with zeros.  A positive with a score
    below 0 has no negatives.
    """
    answer = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    first = F.min(F.struct("label", "vector")).alias("_first")
    rows = vectors.where("vec_id is not null and label is not null and vector is not null").groupBy("vec_id").agg(first)
    rows = stored(
        rows.select("vec_id", "_first.*").withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), "labelled-vectors"
    )
    total, anchors, width = rows.agg(F.count("vec_id"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    if not anchors:
        return rows.sparkSession.createDataFrame([], answer)
    lists = CandidateLists(rows, total, anchors, width)
    everything = F.lit(np.iinfo(np.int64).max)
    asks = lists.anchors.select("*", F.lit(0).cast("long").alias("ask"), F.lit(_NONE + 1).alias("least"), everything.alias("most"))
    best = stored(
        lists.walk(asks, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("ask")),
        "positives",
    )
    # Positives with equal scores ask for the same negatives.
    asks = lists.anchors.join(best.where("ask >= 0").select("anchor_id", "ask").distinct(), "anchor_id").select(
        *lists.anchors.columns, "ask",
        F.expr(f"(ask * {least_percent} + 99) div 100").alias("least"),
        F.expr(f"(ask * {most_percent}) div 100").alias("most"),
    )
    found = lists.walk(stored(asks, "asked-ranges"), False, negatives)
    return best.join(found, ["anchor_id", "ask"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("ask").alias("positive_score"), F.col("score").alias("negative_score"),
    )


class CandidateLists:
    """One list of all rows for each cluster of anchors.

    ``rows`` gets ``bounds``: for each cluster, the most that the row's
    product with an anchor of length 1 can be.  Ordered by its bound, a
    cluster's list serves all its anchors.
    """

    def __init__(self, rows: DataFrame, total: int, anchors: int, width: int):
        self.width = width
        chosen = bounded_sample(rows.where("is_anchor"), _SAMPLE, F.xxhash64("vec_id")).select("vector").toArrow()
        sample = matrix(whole(chosen["vector"]), width).astype(np.float64)
        centres = directions(sample, min(_MOST_CLUSTERS, max(2, anchors // _CROWD), len(sample)))
        self.clusters = len(centres)

        @F.pandas_udf("cluster int, angle double, length double")
        def place(found: pd.Series) -> pd.DataFrame:
            apart, length = angles(_rows(found, width), centres)
            return pd.DataFrame({"cluster": apart.argmin(1).astype("int32"), "angle": apart.min(1), "length": length})

        placed = rows.where("is_anchor").withColumn("_place", place("vector"))
        self.anchors = stored(
            placed.select(F.col("vec_id").alias("anchor_id"), "label", "vector", "_place.*"), "clustered-anchors"
        )
        spread = np.zeros(self.clusters)
        for r in self.anchors.groupBy("cluster").agg(F.max("angle").alias("angle")).collect():
            spread[r.cluster] = r.angle

        @F.pandas_udf("array<double>")
        def bound(found: pd.Series) -> pd.Series:
            apart, length = angles(_rows(found, width), centres)
            # The last term covers rounding.
            return pd.Series(list(length[:, None] * (np.cos(np.maximum(apart - spread, 0)) + 1e-7)))

        self.rows = stored(rows.select("vec_id", "label", "vector", bound("vector").alias("bounds")), "candidate-lists")
        self.head = self._heads(total)

    def _heads(self, total: int) -> Sequence[float]:
        """For each list the bound of about the ``_HEAD``-th candidate."""
        if total <= 2 * _HEAD:
            return [-np.inf] * self.clusters
        share = F.lit(1 - _HEAD / total)
        return list(self.rows.agg(*[F.percentile_approx(F.get("bounds", F.lit(c)), share) for c in range(self.clusters)]).first())

    def walk(self, asks: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows between ``least`` and ``most`` for each of
        ``asks``, which are anchors with an ``ask`` to tell theirs apart:
        ``anchor_id``, ``ask``, ``vec_id``, ``score`` and ``rank``.  Rows have
        the anchor's label if ``same``, another one if not.

        All look at the head of their cluster's list first.  The ``k``-th score
        found there shows how far down the list the cluster has to go.
        """
        top = Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id")

        def best(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)

        first = self._stretch(asks, self.head, [np.inf] * self.clusters, same, k)
        if self.head[0] == -np.inf:
            return best(first)
        first = stored(best(first).drop("rank"), "first-answers")
        reached = first.groupBy("anchor_id", "ask").agg(F.min("score").alias("_worst"), F.count("score").alias("_n"))
        asks = stored(
            asks.join(reached, ["anchor_id", "ask"], "left")
            .withColumn("least", F.when(F.col("_n") == k, F.greatest("least", "_worst")).otherwise(F.col("least")))
            .drop("_worst", "_n"),
            "remaining-asks",
        )
        ends = [np.inf] * self.clusters
        for r in asks.groupBy("cluster").agg(F.min(F.col("least") / F.greatest("length", F.lit(1e-12))).alias("end")).collect():
            ends[r.cluster] = r.end
        return best(first.unionByName(self._stretch(asks, ends, self.head, same, k)))

    def _stretch(self, asks: DataFrame, ends: Sequence[float], starts: Sequence[float], same: bool, k: int) -> DataFrame:
        """Walk the lists from the bounds ``starts``, left out, to ``ends``."""
        low, high = (F.array(*[F.lit(float(x)) for x in limits]) for limits in (ends, starts))
        entries = F.transform("bounds", lambda b, c: F.struct(c.alias("cluster"), b.alias("bound")))
        inside = F.filter(entries, lambda e: (e["bound"] >= F.get(low, e["cluster"])) & (e["bound"] < F.get(high, e["cluster"])))
        listed = self.rows.select("vec_id", "label", "vector", F.inline(inside))
        crowds = asks.groupBy("cluster").agg(F.ceil(F.count("ask") / _WALKS).alias("parts"))
        pieces = listed.groupBy("cluster").agg(F.ceil(F.count("vec_id") / _PIECE).alias("pieces"))
        # One row per cluster.
        cuts = F.broadcast(stored(crowds.join(pieces, "cluster"), "list-cuts"))
        tile = ["cluster", "part", "piece"]
        every = {name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}s") - 1)) for name in ("part", "piece")}
        walkers = (
            asks.join(cuts, "cluster")
            .withColumn("part", F.pmod(F.xxhash64("anchor_id", "ask"), "parts"))
            .withColumn("piece", every["piece"])
            .select(*tile, "anchor_id", "ask", "label", "vector", "length", "least", "most")
        )
        candidates = (
            listed.join(cuts, "cluster")
            .withColumn("piece", F.pmod(F.xxhash64("vec_id"), "pieces"))
            .withColumn("part", every["part"])
            .select(*tile, "vec_id", "label", "vector", "bound")
        )
        width = self.width

        def solve(left: pa.Table, right: pa.Table) -> pa.Table:
            return walk_list(left, right, width, same, k)

        return (
            walkers.groupBy(*tile).cogroup(candidates.groupBy(*tile))
            .applyInArrow(solve, "anchor_id long, ask long, vec_id long, score long")
        )


def _rows(found: pd.Series, width: int) -> np.ndarray:
    return matrix(pa.array(found, pa.list_(pa.int64())), width).astype(np.float64)


def walk_list(asks: pa.Table, listed: pa.Table, width: int, same: bool, k: int, block: int = 2048) -> pa.Table:
    """Walk a piece of a list with all of ``asks``, 256 at a time.

    An ask stops once no row further down can score as much as its ``k``-th
    answer so far, or as its least.
    """
    listed = listed.sort_by([("bound", "descending")])
    ids, labels = listed["vec_id"].to_numpy(), listed["label"].to_numpy()
    bounds, rows = listed["bound"].to_numpy(), matrix(whole(listed["vector"]), width)
    found = [pd.DataFrame({"anchor_id": [], "ask": [], "vec_id": [], "score": []}, dtype="int64")]
    for start in range(0, len(asks) if len(ids) else 0, 256):
        some = asks.slice(start, 256)
        mine = some.drop_columns(["vector"]).to_pandas()
        vectors, best = matrix(whole(some["vector"]), width), np.full((len(mine), k), _NONE)
        for at in range(0, len(ids), block):
            stop = np.maximum(best[:, 0], mine["least"].to_numpy())
            going = mine["length"].to_numpy() * bounds[at] >= stop
            mine, vectors, best = mine[going], vectors[going], best[going]
            if mine.empty:
                break
            part = slice(at, at + block)
            scores = products(vectors, rows[part])
            fits = (mine["label"].to_numpy()[:, None] == labels[part]) == same
            fits &= mine["anchor_id"].to_numpy()[:, None] != ids[part]
            fits &= (scores >= mine["least"].to_numpy()[:, None]) & (scores <= mine["most"].to_numpy()[:, None])
            scores[~fits] = _NONE
            best = np.sort(np.partition(np.concatenate([best, scores], axis=1), -k, axis=1)[:, -k:], axis=1)
            a, b = np.nonzero(fits & (scores >= best[:, :1]))
            hits = mine[["anchor_id", "ask"]].iloc[a].assign(vec_id=ids[part][b], score=scores[a, b])
            found.append(_first(hits, k))
    return pa.Table.from_pandas(_first(pd.concat(found), k), preserve_index=False)


def _first(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = hits.sort_values(["anchor_id", "ask", "score", "vec_id"], ascending=[True, True, False, True])
    return ordered.groupby(["anchor_id", "ask"]).head(k)
