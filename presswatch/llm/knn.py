"""Exact top-k search by inner product as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.tables import bounded_sample, stored

#: Queries of a region, about, and the fewest candidates for which one more
#: task is worth while.
_QUERIES, _CANDIDATES = 1024, 8192
#: Most queries, and most candidates, that one task compares, about.  The more
#: there are, the fewer copies of the vectors are sent.
_MOST_IN_TASK = 32768
#: Candidates whose largest product is looked at before their own ones.
_RUN = 128
_MOST_PIVOTS = 256


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, taken as double; null if the
    vector is null or has a component that is null or not finite."""
    ends = (float("inf"), float("-inf"), float("nan"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~x.cast("double").isin(*ends))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


class Space:
    """Vectors with one more component that makes all candidates equally long:
    then the nearest candidates of a query have the largest inner products,
    and the triangle inequality holds."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lifted(pivots)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.float64)
        rest = np.maximum(self.longest**2 - (rows**2).sum(1), 0)
        return np.column_stack([rows, np.sqrt(rest)])

    def to_pivots(self, rows: np.ndarray, query: bool) -> np.ndarray:
        """Distances of rows to all pivots."""
        high = np.column_stack([rows.astype(np.float64), np.zeros(len(rows))]) if query else self.lifted(rows)
        squares = (high**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * high @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as integers, through floats where these are exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
    if largest < 2**53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every query the ``k`` other rows with the largest inner product,
    ties to the smaller id: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs.  Queries
    belong to the region of their nearest pivot.  From the radius of each
    region's queries and the ``k`` + 1 candidates nearest to each pivot follows
    how far a region's best answers can be, and only candidates within that
    bound are compared with it.  Neighbouring regions share tasks of bounded
    size, so that a candidate is sent once to all of them, and the tasks'
    answers are merged.

    Rows with a null id or vector take no part; of several rows with one id
    the smallest vector counts.  Shorter vectors are filled with zeros.
    Products must fit in a long.
    """
    rows = stored(
        vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        .withColumn("is_query", F.coalesce(is_query, F.lit(False))),
        "vectors",
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    total, queries, width, longest = rows.agg(
        F.count("vec_id"), F.count_if("is_query"), F.max(F.size("vector")), F.sqrt(F.max(square))
    ).first()
    if not queries:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = min(_MOST_PIVOTS, -(-queries // _QUERIES))
    chosen = bounded_sample(rows, pivots, F.xxhash64("vec_id")).select("vector").toArrow()["vector"].combine_chunks()
    space = Space(matrix(chosen, width), longest)
    near = _candidate_summary(rows, space, width, k)
    radius, crowd = _query_summary(rows, space, width)
    apart = np.sqrt(np.maximum(((space.pivots[:, None] - space.pivots[None]) ** 2).sum(2), 0))
    # An upper bound on the distance of a group's queries to each summarised
    # candidate; one of the k + 1 nearest may be the query itself.
    bounds = np.sort((radius[:, None, None] + apart[:, :, None] + near[None]).reshape(len(radius), -1), axis=1)
    # Rounding shows most in distances near zero.
    reach = (bounds[:, min(k, bounds.shape[1] - 1)] + radius) * (1 + 1e-9) + 1e-6 * (longest + 1)
    # Queries are lined up region by region, and each stretch of the line is a
    # group that shares its candidates.
    line = apart[0].argsort()
    start = np.zeros_like(crowd)
    start[line] = crowd[line].cumsum() - crowd[line]
    groups = np.arange(-(-queries // _MOST_IN_TASK))
    first, last = start // _MOST_IN_TASK, (start + crowd - 1) // _MOST_IN_TASK
    member = (crowd[:, None] > 0) & (first[:, None] <= groups) & (groups <= last[:, None])
    pieces = -(-total // max(_CANDIDATES, min(queries, _MOST_IN_TASK)))
    small = "short" if longest < 2**15 - 1 else "int" if longest < 2**31 - 1 else "long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List the tiles that need a vector, as a query or as a candidate: a
        tile is one group of queries and one piece of the candidates."""
        for batch in batches:
            found, ids = matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            asking = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
            mixed = _mixed(ids)
            region = space.to_pivots(found, True).argmin(1)
            mine = region[asking]
            group = (start[mine] + mixed[asking] % np.maximum(crowd[mine], 1)) // _MOST_IN_TASK
            close = (space.to_pivots(found, False) <= reach).astype(np.float32) @ member.astype(np.float32) > 0
            who, near_group = np.nonzero(close)
            tiles = np.concatenate([
                (group[:, None] * pieces + np.arange(pieces)).ravel(), near_group * pieces + mixed[who] % pieces
            ])
            asks = np.arange(len(tiles)) < len(group) * pieces
            who = np.concatenate([np.repeat(asking, pieces), who])
            order = who.argsort(kind="stable")
            ends = np.append(0, np.bincount(who, minlength=len(ids)).cumsum()).astype(np.int32)
            needed = pa.StructArray.from_arrays([pa.array(tiles[order]), pa.array(asks[order])], ["tile", "asks"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(region), pa.ListArray.from_arrays(ends, needed)],
                names=["vec_id", "vector", "region", "needed"],
            )

    def solve(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks().sort_by("vec_id")
        asks, region = tile["asks"].to_numpy(), tile["region"].to_numpy()
        ids, found = tile["vec_id"].to_numpy(), matrix(whole(tile["vector"]), width)
        rows, row_ids = found[~asks], ids[~asks]
        distances = space.to_pivots(rows, False)
        best = [_answers([], [], [])]
        for r in np.unique(region[asks]):
            mine, close = asks & (region == r), distances[:, r] <= reach[r]
            best.append(best_rows(ids[mine], found[mine], row_ids[close], rows[close], k, exact_type(longest)))
        return pa.Table.from_pandas(pd.concat(best), preserve_index=False)

    placed = rows.mapInArrow(
        place, "vec_id long, vector array<long>, region long, needed array<struct<tile: long, asks: boolean>>"
    )
    tiles = placed.select("vec_id", F.col("vector").cast(f"array<{small}>").alias("vector"), "region", F.inline("needed"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.groupBy("tile").applyInArrow(solve, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _mixed(ids: np.ndarray) -> np.ndarray:
    """Numbers that spread evenly whatever step the ids have."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


def whole(column: pa.ChunkedArray) -> pa.Array:
    joined = column.combine_chunks()
    return joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined


def exact_type(longest: float) -> type:
    """The fastest type in which inner products of integer vectors up to this
    length are exact: no partial sum exceeds the product of two lengths."""
    return np.float32 if longest**2 < 2**24 else np.float64 if longest**2 < 2**52 else np.int64


def _answers(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"query_id": query_ids, "vec_id": ids, "score": scores}, dtype="int64")


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest values of each row, ties to the earlier."""
    return np.argsort(-values, axis=1, kind="stable")[:, :n]


def best_rows(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, kind: type = np.int64
) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties to the smaller id; ``ids``
    ascend.

    Candidates are cut into short runs.  The ``k`` + 1 best, one of which may be
    the query itself, lie in the ``k`` + 1 runs with the largest products, ties
    to the earlier run.  Only these are sorted, however many candidates tie.
    """
    found, n, runs = [_answers([], [], [])], len(ids), -(-len(ids) // _RUN)
    filled = np.zeros((runs * _RUN, rows.shape[1]), kind)
    filled[:n] = rows
    # Taking fresh memory for every block would cost more than the products.
    block = np.empty((min(len(query_ids), 256), len(filled)), kind)
    for start in range(0, len(query_ids) if n else 0, 256):
        mine = query_ids[start : start + 256, None]
        scores = np.matmul(queries[start : start + 256].astype(kind), filled.T, out=block[: len(mine)])
        scores[:, n:] = -np.iinfo(np.int64).max
        scores = scores.reshape(len(mine), runs, _RUN)
        chosen = np.sort(_largest(scores.max(2), k + 1), axis=1)[:, :, None]
        places = (chosen * _RUN + np.arange(_RUN)).reshape(len(mine), -1)
        scores = np.take_along_axis(scores, chosen, 1).reshape(len(mine), -1)
        top = _largest(scores, k + 1)
        places, scores = np.take_along_axis(places, top, 1), np.take_along_axis(scores, top, 1)
        good = (places < n) & (ids[np.minimum(places, n - 1)] != mine)
        a, b = np.nonzero(good & (good.cumsum(1) <= k))
        found.append(_answers(mine[a, 0], ids[places[a, b]], scores[a, b].astype(np.int64)))
    return pd.concat(found, ignore_index=True)


def _candidate_summary(rows: DataFrame, space: Space, width: int, k: int) -> np.ndarray:
    """Distances of the ``k`` + 1 candidates nearest to each pivot among those
    for which it is the nearest pivot; infinite where there are fewer."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.to_pivots(matrix(batch.column("vector"), width), False)
            found = pd.DataFrame({"pivot": distances.argmin(1), "distance": distances.min(1)})
            found = found.sort_values("distance").groupby("pivot").head(k + 1)
            yield pa.RecordBatch.from_pandas(found.astype({"pivot": "int64"}), preserve_index=False)

    order = Window.partitionBy("pivot").orderBy("distance")
    best = rows.mapInArrow(nearest, "pivot long, distance double").withColumn("n", F.row_number().over(order))
    near = np.full((len(space.pivots), k + 1), np.inf)
    for r in best.where(F.col("n") <= k + 1).collect():
        near[r.pivot, r.n - 1] = r.distance
    return near


def _query_summary(rows: DataFrame, space: Space, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The radius of each pivot's queries and their number."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.to_pivots(matrix(batch.column("vector"), width), True)
            found = pd.DataFrame({"pivot": distances.argmin(1).astype("int64"), "distance": distances.min(1)})
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = rows.where("is_query").select("vector").mapInArrow(measure, "pivot long, distance double")
    radius, crowd = np.zeros(len(space.pivots)), np.zeros(len(space.pivots), np.int64)
    for r in found.groupBy("pivot").agg(F.max("distance").alias("far"), F.count("pivot").alias("n")).collect():
        radius[r.pivot], crowd[r.pivot] = r.far, r.n
    return radius, crowd
