"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import stored

_SEED = 42
#: Fingerprints that a comparison holds on each side, about.
_TILE = 1024
_ALL = np.uint64(2**64 - 1)
#: Shingles hashed at a time.
_CHUNK = 1 << 18


def fingerprint(text: str, words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' hashes.  Words are
    what ASCII white space separates, with A to Z in lower case.  A text of
    fewer words has one shingle; one without words gives 0.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, n = b" ".join(found), max(len(found) - words + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    ends = ends[-n:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, n, _CHUNK):
        places = zip(starts[k : k + _CHUNK].tolist(), ends[k : k + _CHUNK].tolist())
        hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in places), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, words: int = 3) -> Column:
    """The fingerprint as a long with the same bits; null counts as empty."""

    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", words) for t in texts], np.uint64).view(np.int64))

    return mark(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8")


def close_pairs(prints: np.ndarray, distance: int, block: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of fingerprints that differ in ``distance`` bits
    at most, block by block.

    One word operation compares a fingerprint with 64 others in one bit.
    Carry-save counters, held as bit planes too, add up the differences, and a
    fingerprint is given up as soon as all others are too far from it.
    """
    n, planes = len(prints), bit_planes(prints)
    everyone = np.arange(planes.shape[1] * 64)
    for first in range(0, n, block):
        mine = np.arange(first, min(first + block, n))
        # Earlier fingerprints, the same one and the padding are out already.
        out = (everyone <= mine[:, None]) | (everyone >= n)
        far = np.packbits(out, axis=1, bitorder="little").view("<u8")
        counts = [np.zeros_like(far) for _ in range(int(distance).bit_length())]
        for bit in range(64):
            own = np.where(prints[mine] >> np.uint64(bit) & np.uint64(1), _ALL, np.uint64(0))
            carry = planes[bit] ^ own[:, None]
            for k, count in enumerate(counts):
                counts[k], carry = count ^ carry, count & carry
            far |= carry
            if bit % 8 == 7:
                far |= _above(counts, distance)
                going = (far != _ALL).any(1)
                if not going.all():
                    mine, far, counts = mine[going], far[going], [c[going] for c in counts]
                if not len(mine):
                    break
        if len(mine):
            near = np.unpackbits(far.view(np.uint8), axis=1, bitorder="little") == 0
            a, b = np.nonzero(near)
            yield mine[a], b


def _above(counts: list[np.ndarray], limit: int) -> np.ndarray | np.uint64:
    """Where the number that the counters spell is larger than ``limit``."""
    above, equal = np.uint64(0), _ALL
    for k in range(len(counts) - 1, -1, -1):
        if limit >> k & 1:
            equal = equal & counts[k]
        else:
            above, equal = above | (equal & counts[k]), equal & ~counts[k]
    return above


def joined_labels(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items the first item that pairs connect it to."""
    labels = np.arange(n)
    for a, b in pairs:
        # Links found so far count again: joining two groups moves their first
        # items, and the others must follow.
        linked = np.flatnonzero(labels != np.arange(n))
        a, b = np.concatenate([a, linked]), np.concatenate([b, labels[linked]])
        while True:
            low, before = np.minimum(labels[a], labels[b]), labels.copy()
            for old in (labels[a], labels[b], a, b):
                np.minimum.at(labels, old, low)
            labels = labels[labels]
            if (labels == before).all():
                break
    return labels


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Rows ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct longs in ``fingerprint``.  Of ``distance`` + 1
    bands of bits, two such fingerprints agree in one at least, so only those
    that meet in a band's cell are compared.  There are as many cells as keep
    them near one size; a fuller cell is cut into parts and every pair of
    parts is compared on its own.  Each comparison returns one link per
    connected fingerprint and not all pairs.
    """
    total, bands = prints.count(), distance + 1
    cells, width = max(1, total // _TILE), 64 // bands
    bits = [
        F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(F.lit((1 << width) - 1))
        if k < bands - 1
        else F.shiftrightunsigned("fingerprint", k * width)
        for k in range(bands)
    ]
    cell = F.transform(
        F.arrays_zip(F.array(*[F.lit(k) for k in range(bands)]).alias("band"), F.array(*bits).alias("bits")),
        lambda b: F.struct(b["band"].alias("band"), F.pmod(F.xxhash64(b["band"], b["bits"]), F.lit(cells)).alias("number")),
    )
    banded = prints.select("fingerprint", F.explode(cell).alias("cell"))
    parts = banded.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * _TILE)).alias("parts"))
    mine = F.pmod(F.xxhash64(F.lit(1), "fingerprint"), "parts")
    tiles = (
        banded.join(parts, "cell")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", "cell", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    )

    def connect(tile: pd.DataFrame) -> pd.DataFrame:
        found = tile["fingerprint"].to_numpy()
        labels = joined_labels(len(found), close_pairs(found.view(np.uint64), distance))
        linked = np.flatnonzero(labels != np.arange(len(found)))
        return pd.DataFrame({"a": found[linked], "b": found[labels[linked]]})

    return tiles.groupBy("cell", "low", "high").applyInPandas(connect, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``) the smallest node it is
    connected to: rows ``(a, b)`` with ``b`` the smallest.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    The steps' tables are stored, and no node's neighbours are gathered.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())

    current = stored(links.where("a <> b").distinct(), "links")
    seen = state(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        down = stored(down, "links")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        current = stored(small.where("a <> b").distinct(), "links")
        before, seen = seen, state(current)
        if seen == before:
            break
    return current


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``
    (long), ``component_id``, the smallest ``doc_id`` that links reach from it,
    and ``component``, a number that the component's rows share.

    Texts with equal fingerprints are one node of the search, however many
    there are.  Null and empty texts have fingerprint 0 and are linked like
    others.  ``component_id`` is null where all ids of a component are.
    """
    marked = stored(
        docs.select("doc_id", _text_hash().alias("text_hash"), simhash("text", words).alias("fingerprint")), "fingerprints"
    )
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(fingerprint_links(prints.select("fingerprint"), distance))
    rooted = prints.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("b", "fingerprint")
    )
    firsts = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(firsts, "component").select("fingerprint", "component_id", "component"), "components")
    return marked.join(classes, "fingerprint").select(*marked.columns, "component_id", "component")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates, with all its columns:
    that with the smallest id, and of rows that share it any one whose text
    has the smallest hash.  Null ids come last."""
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    kept = near_duplicates(docs, words, distance).groupBy("component").agg(F.min(key).alias("_key")).select("_key")
    marked = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", _text_hash().alias("text_hash")))
    return marked.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
