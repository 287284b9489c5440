"""Finding tracked people in a long watchlist: the same names as by trying
every pattern, which Python does here.  All names are made up."""

import re
import time

import pytest
from pyspark.sql import functions as F

from presswatch.config import Person, Watchlist
from presswatch.functions import text as names

SPECIAL = [
    r"\bqiao\s+v(?:en|enlun)\b|\bqiao\bvenlun\b",
    r"orlen",  # may be part of a word
    r"\bmarlo\s*vey\b",
    r"\b(?:tess|tessa) corvin\b",
    r"\bворлакис\b",
    r"\bkessig\b",
    r"\bstraße\b",
    r"\bdel[aá]n\b",
]
TEXTS = [
    "Qiao Venlun met PERSON7X and person12x",
    "qiao ven; qiaovenlun; Borlenko",
    "MarloVey and marlo  vey",
    "Tessa Corvin, Tess corvin",
    "ВОРЛАКИС. ворлакиса",
    "\u212aessig or Ke\u017f\u017fig",
    "STRASSE Straße delán Delan",
    "person7xy, _person8x, person9x_",
    "person9x-person9x\u00a0person3x",
    "",
    None,
]


def _watchlist(n: int) -> Watchlist:
    patterns = SPECIAL + [rf"\bperson{i}x\b" for i in range(n)]
    return Watchlist(tuple(Person(i + 1, f"P{i}", "", p) for i, p in enumerate(patterns)))


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        (r"\bvorlakis\b", ["VORLAKIS"]),
        (SPECIAL[0], ["QIAO", "VENLUN"]),
        (r"(?x)\bann bo\b", None),
        (r"\bann\b|\bbo\s+lind\b", ["ANN", "BO"]),
        (r"vorlakis", None),
        (r"\bvorlakis", None),
        (r"\bann\b|lind", None),
        (r"\bmarlo\s*vey\b", None),
        (r"\bmarlo\s?vey\b", None),
        (r"\bdel[aá]n\b", None),
        (r"\bann(?:a|e)\b", None),
        (r"(\bann\b)?lind", None),
        (r"\\bann\b", None),
        (r"\bstraße\b", None),
        ("", None),
    ],
)
def test_anchor_words(pattern, words):
    assert names.anchor_words(pattern) == words


def test_long_watchlist_finds_the_same_names(spark, monkeypatch):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    people = _watchlist(40)

    def hits():
        found = names.entity_hits(people, names.article_text(F.col("t"), F.lit(None)))
        return {r.i: r.hits for r in texts.select("i", found.alias("hits")).collect()}

    by_anchor = hits()
    monkeypatch.setattr(names, "FEW_PATTERNS", 1000)
    assert by_anchor == hits()
    for i, text in enumerate(TEXTS):
        if text is not None and text.isascii():
            assert by_anchor[i] == [p.name for p in people.people if re.search(p.pattern, text.lower())]
    assert by_anchor[5] == ["P5"] and by_anchor[10] == []


def test_cost_hardly_grows_with_the_watchlist(spark):
    articles = spark.range(20_000).select(
        F.concat(F.lit("person"), F.col("id") % 3000, F.lit("x "), F.repeat(F.lit("some other words "), 30)).alias("t")
    )

    def seconds(n: int) -> float:
        found = articles.select(F.size(names.entity_hits(_watchlist(n), F.lower("t"))).alias("n"))
        times = []
        for _ in range(2):
            start = time.perf_counter()
            found.agg(F.sum("n")).collect()
            times.append(time.perf_counter() - start)
        return min(times)

    few, many = seconds(100), seconds(3000)
    print(f"100 people {few:.2f} s, 3000 people {many:.2f} s")
    assert many < 10 * few
