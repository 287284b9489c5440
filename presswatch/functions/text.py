"""Text expressions: Unicode trimming and tracked-person detection."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswatch.config import MIXED, Watchlist

# Java regex flags: case-insensitive, Unicode case folding and Unicode
# character classes, so \b, \w and \s follow Unicode rules (a no-break space
# is white space, "é" is a word character).
_UNICODE_CI = "(?iuU)"


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips
    ASCII spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def article_text(title: Column, content: Column) -> Column:
    """Lower-case title, one space, lower-case content (null as '')."""
    return F.concat(
        F.lower(F.coalesce(title, F.lit(""))), F.lit(" "), F.lower(F.coalesce(content, F.lit("")))
    )


def java_regex(pattern: str) -> str:
    r"""A watchlist pattern written in Python's regex dialect, in Java's:
    named groups ``(?P<n>...)`` and back-references ``(?P=n)`` take Java's
    spelling, and ``\Z`` (end of text) becomes ``\z``.  Everything else
    used in watchlist patterns reads the same in both."""
    out = re.sub(r"\(\?P<([A-Za-z][A-Za-z0-9]*)>", r"(?<\1>", pattern)
    out = re.sub(r"\(\?P=([A-Za-z][A-Za-z0-9]*)\)", r"\\k<\1>", out)
    return re.sub(r"(?<!\\)((?:\\\\)*)\\Z", r"\1\\z", out)


_GROUP = re.compile(r"\((?:\?:)?(?!\?)[^()\[\]\\]*\)")
_TOKEN = re.compile(r"\\.|\w+|.", re.DOTALL)
#: Up to so many patterns are simply tried one by one, which costs less than
#: cutting every text into words.
FEW_PATTERNS = 30


def anchor_words(pattern: str) -> list[str] | None:
    """Words, in upper case, one of which a text must contain to match
    ``pattern``; None if the pattern names no such words.

    Each alternative needs a word with a word boundary before it and a boundary
    or white space after it.  Patterns that go beyond plain groups are not
    looked into, and neither are words whose upper case has another length.
    """
    plain = _GROUP.sub("\0", pattern)
    if re.search(r"[()\[\]]|\\[QE]", plain):
        return None
    found = []
    for alternative in plain.split("|"):
        parts = ["", *_TOKEN.findall(alternative), "", ""]
        words = [
            word.upper()
            for before, word, after, repeat in zip(parts, parts[1:], parts[2:], parts[3:])
            if before == r"\b" and re.fullmatch(r"\w+", word) and all(len(c.upper()) == 1 for c in word)
            and (after == r"\b" or after in (r"\s", " ")) and repeat not in ("*", "?", "{")
        ]
        if not words:
            return None
        found.append(max(words, key=len))
    return sorted(set(found))


def _tried(watchlist: Watchlist, text: Column, people: list[int]) -> Column:
    """Places in the watchlist of those ``people`` whose pattern matches."""
    tests = [F.when(text.rlike(_UNICODE_CI + java_regex(watchlist.people[i].pattern)), F.lit(i)) for i in people]
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<int>")


def entity_hits(watchlist: Watchlist, text: Column) -> Column:
    """Names whose pattern matches ``text``, in watchlist order, no repeats.

    In a long watchlist, patterns are filed under their :func:`anchor_words`,
    and a text meets only those filed under one of its words.  Patterns without
    such words are always tried.
    """
    names = F.lit(watchlist.names) if watchlist.people else F.array().cast("array<string>")
    anchors = {i: anchor_words(p.pattern) for i, p in enumerate(watchlist.people)}
    if len(anchors) <= FEW_PATTERNS:
        hits = _tried(watchlist, text, list(anchors))
    else:
        filed: dict[str, list[dict]] = {}
        for i, words in anchors.items():
            for word in words or []:
                filed.setdefault(word, []).append({"i": i, "regex": _UNICODE_CI + java_regex(watchlist.people[i].pattern)})
        index = F.from_json(F.lit(json.dumps(filed)), "map<string,array<struct<i:int,regex:string>>>")
        words = F.array_intersect(F.split(F.upper(text), r"(?U)\W+"), F.map_keys(index))
        near = F.flatten(F.transform(words, lambda word: F.element_at(index, word)))
        matching = F.filter(near, lambda person: F.regexp_like(text, person["regex"]))
        always = _tried(watchlist, text, [i for i, words in anchors.items() if words is None])
        hits = F.array_sort(F.array_union(F.transform(matching, lambda person: person["i"]), always))
    return F.transform(hits, lambda i: F.get(names, i))


def hits_label(hits: Column) -> Column:
    """The single person named, ``Mixed`` for several, null for none."""
    return F.when(F.size(hits) > 1, F.lit(MIXED)).when(F.size(hits) == 1, F.get(hits, 0))


def phrase_pattern(phrase: str) -> str:
    """Java regex for a whole-phrase match of ``phrase`` in lower-cased text:
    not preceded or followed by a letter, digit or underscore, white space
    matched exactly (the phrase is quoted literally)."""
    quoted = phrase.lower().replace("\\E", "\\E\\\\E\\Q")
    return _UNICODE_CI + r"(?<![\p{L}\p{N}_])\Q" + quoted + r"\E(?![\p{L}\p{N}_])"
