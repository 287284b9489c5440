"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch is the ascending array of the ``k`` smallest distinct hashes of a
text's shingles.  Equal texts have equal sketches, and the sketch of several
parts follows from the parts' sketches.  All expressions are built-in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswatch.llm.tables import let

_RANGE = float(2**64)


def sketch(text: Column, k: int = 128, words: int = 5) -> Column:
    """The sketch of a text's shingles of ``words`` words.

    A text of fewer words has one shingle, all of it; null texts and those
    without words have an empty sketch.
    """
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        n = F.greatest(F.size(hashes) - (words - 1), F.lit(1))
        shifted = [F.slice(hashes, i + 1, n) for i in range(words)]
        return F.transform(F.arrays_zip(*shifted), lambda s: F.xxhash64(s))

    hashes = let(F.transform(found, lambda w: F.xxhash64(w)), shingles)
    kept = F.slice(F.array_sort(F.array_distinct(hashes)), 1, k)
    return F.when(F.size(found) > 0, kept).otherwise(F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, k: int = 128) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def _shared(a: Column, b: Column, k: int, share: Callable[[Column, Column], Column]) -> Column:
    """``share`` of the joint sketch and of its members that both parts have."""
    return let(merged(a, b, k), lambda u: share(u, F.array_intersect(u, F.array_intersect(a, b))))


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated shingles in both texts over shingles in either; two empty
    sketches resemble each other fully."""
    share = _shared(a, b, k, lambda union, both: F.size(both) / F.size(union))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(share)


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for
    an empty first text."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(both / distinct_shingles(a, k), F.lit(1.0)))


def printed(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
