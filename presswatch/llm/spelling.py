"""Spelling variants: words of a corpus that differ by one character.

Two words within one edit share one of two disjoint two-character grams of
either.  Each word is filed under two such *pivots*, chosen among its rarest
grams, and meets only words that hold a pivot among their own rarest grams, at
nearly the same place.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import stored

#: Maximal runs of the letters that words are made of.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Grams are counted by a hash of this many values.
_GRAMS = 1 << 16
#: Grams among which two of three are disjoint.
_PREFIX = 3
#: Slices of a word's part beside a pivot, one of which may differ.
_SLICES = 2
#: Words that one pivot meets in one task, about.
_CELL = 4096

Gram = tuple[int, str, int]  # how often it occurs, the gram, its place


def word_counts(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: how often the whole texts hold it, A to Z in lower
    case and other letters as written.  Null texts hold none."""
    runs = re.compile(pattern)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column("text"):
                # Only ASCII letters change among bytes.
                words.update(runs.findall((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"]
            )

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(word: str) -> Iterator[tuple[str, int]]:
    return ((word[i : i + 2], i) for i in range(len(word) - 1))


def _slot(gram: str) -> int:
    return (ord(gram[0]) * 31337 + ord(gram[1])) % _GRAMS


def prefix(word: str, counts: Sequence[int]) -> list[Gram]:
    """The rarest grams of a word: ``_PREFIX`` of them and those that equal the
    last one.  All words rank grams alike, by count and then by the gram."""
    ranked = sorted((counts[_slot(gram)], gram, place) for gram, place in _grams(word))
    last = ranked[min(_PREFIX, len(ranked)) - 1][:2] if ranked else None
    return [g for g in ranked if g[:2] <= last]


def pivots(grams: list[Gram], wanted: int = 2) -> list[Gram]:
    """The ``wanted`` grams that do not overlap and occur least in all.

    ``best[k]`` is the cheapest choice of ``k`` grams so far, going through the
    places from left to right; it grows from the choice as it stood before the
    places that a gram overlaps.
    """
    nothing: list[tuple[float, list[Gram]]] = [(0, [])] + [(math.inf, [])] * wanted
    history = {-2: nothing, -1: nothing}
    for place in range(max((g[2] for g in grams), default=-1) + 1):
        best = list(history[place - 1])
        for gram in grams:
            if gram[2] == place:
                for k in range(1, wanted + 1):
                    cost, chosen = history[place - 2][k - 1]
                    best[k] = min(best[k], (cost + gram[0], [*chosen, gram]))
        history[place] = best
    return history[max(history)][wanted][1]


def _signed(words: DataFrame) -> DataFrame:
    """``words`` with the places of their pivots and prefixes, stored."""
    grams = F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")
    slot = F.pmod(F.ascii("gram") * 31337 + F.ascii(F.substring("gram", 2, 1)), F.lit(_GRAMS))
    counts = [0] * _GRAMS
    for r in words.where("length(word) > 1").select(F.explode(grams).alias("gram")).groupBy(slot.alias("slot")).count().collect():
        counts[r.slot] = r["count"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [prefix(word, counts) for word in batch.column("word").to_pylist()]
            places = ([[place for _, _, place in grams] for grams in some] for some in (map(pivots, rare), rare))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(p, pa.list_(pa.int32())) for p in places)], names=[*batch.schema.names, "pivots", "prefix"]
            )

    return stored(words.select("word", "n").mapInArrow(sign, "word string, n long, pivots array<int>, prefix array<int>"), "signed-words")


def _key(low: str, high: str, grown: str) -> str:
    """SQL for a hash of a word without stretch ``slice`` of the ``_SLICES``
    that lie between the places ``low`` and ``high``.  Places are those of the
    filed word; a word that is shorter than it by ``grown`` lacks as much of
    the stretch."""
    cut = f"({low} + ({high} - {low}) * (slice + %d) div {_SLICES})"
    start, end = cut % 0, f"{cut % 1} - {grown}"
    words = f"substring(word, 1, {start}), substring(word, {end} + 1)"
    return f"CASE WHEN {end} >= {start} THEN xxhash64(length(word) + {grown}, {start}, {end} + {grown}, {words}) END"


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every ordered pair of words that
    differ by exactly one inserted, deleted or replaced character.

    ``words`` has distinct words of at least four characters in ``word`` and
    their counts in ``n``.

    An edit leaves one pivot whole and lies on a known side of it: behind the
    first pivot or before the second.  That side is cut into slices, and all
    but one slice are equal in both words.  So words meet where everything
    outside a slice agrees, and few pairs are left to verify.
    """
    signed = _signed(words)
    slices = F.explode(F.sequence(F.lit(0), F.lit(_SLICES - 1))).alias("slice")
    filed = signed.select("word", "n", F.explode("prefix").alias("place")).select("*", slices)
    before, behind = _key("0", "place", "0"), _key("(place + 2)", "length(word)", "0")
    filed = filed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(F.expr(before), F.expr(behind))).alias("cell"))
    # Cells are counted in groups, so that few rows are shuffled for it.  Full
    # groups are cut into parts, and pivots go to every part.
    entries = (signed.agg(F.sum(F.size("prefix"))).first()[0] or 0) * 2 * _SLICES
    group = F.pmod("cell", F.lit(max(1, 4 * entries // _CELL))).alias("group")
    full = stored(filed.groupBy(group).agg(F.ceil(F.count("near") / _CELL).alias("parts")).where("parts > 1"), "full-cells")
    filed = (
        filed.join(full, group == full["group"], "left")
        .withColumn("part", F.pmod(F.xxhash64("near"), F.coalesce("parts", F.lit(1))).cast("int"))
        .drop("group", "parts")
    )
    looking = signed.select("word", "n", "pivots", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("grown")).select("*", slices)
    before, behind = _key("0", "(pivots[1] + grown)", "grown"), _key("(pivots[0] + 2)", "(length(word) + grown)", "grown")
    looking = (
        looking.select("word", "n", F.explode(F.array(F.expr(before), F.expr(behind))).alias("cell"))
        .where("cell IS NOT NULL")
        .join(full, group == full["group"], "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)).cast("int") - 1)))
        .drop("group", "parts")
    )
    # Spark checks this while it joins, so pairs that fail are never rows.
    one_edit = F.levenshtein("word", "near", 1) == 1
    met = looking.join(filed, ["cell", "part"]).where(one_edit)
    # Most pairs meet in several cells, and from both sides.
    ends = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    pairs = met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    ways = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ways)))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word with the more frequent word that it is probably a variant of.

    ``form`` is its near word with the largest count, the first in code-point
    order among equals, if that is at least ``times`` as frequent as the word;
    ``root`` is where a chain of forms ends.  ``n_near`` counts near words and
    ``form_n`` is the form's count.  Words without a form have null there and
    are their own root.
    """
    words = stored(words, "counted-words")
    near = near_words(words).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    linked = words.join(near, "word", "left").withColumn("is_variant", F.expr(f"-best.less >= {times} * n"))
    formed = stored(
        linked.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("is_variant"), F.col("best.near")).alias("form"),
            F.when(F.col("is_variant"), -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow along a chain, so it ends; each step doubles its reach.
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left"), "word-roots")
        done = roots.where("next is not null").isEmpty()
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))
        if done:
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
