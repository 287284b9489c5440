"""Personal data in texts: written patterns and a trained character tagger."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tagger import PAD, Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

#: Every kind of personal data holds one of these characters.
_EVIDENCE = re.compile("[0-9@]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: later starts end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STEP = 64, 32
_BATCH = 512


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long runs of letters cost no more than
    their length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the written patterns find, by start and then kind.

    Per kind, matches are leftmost and do not overlap; an address with a part
    over 255, a card number without 14 to 19 digits that pass the Luhn check
    and a phone number without 10 to 15 digits are dropped.
    """
    if not _EVIDENCE.search(text):
        return []
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _plausible(whole: str, span: Span) -> bool:
    """Whether a tagged stretch stands alone, not inside a word or number, and
    has what its kind cannot do without."""
    start, end, kind = span
    text = whole[start:end]
    if whole[max(start - 1, 0) : start].isalnum() or whole[end : end + 1].isalnum():
        return False
    n = len(_digits(text))
    if kind == "email":
        return "@" in text[1:-1]
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 14 <= n <= 19 if kind == "card" else 10 <= n <= 15


def _windows(text: str) -> Iterator[int]:
    """Starts of the overlapping windows that hold any evidence."""
    last = -1
    for m in _EVIDENCE.finditer(text):
        top = m.start() // STEP
        for k in range(max(last + 1, top - WINDOW // STEP + 1), top + 1):
            yield k * STEP
        last = max(last, top)


def _tags_to_spans(tags: np.ndarray) -> Iterator[Span]:
    """Tag 0 is none; kind k starts with 2k + 1 and goes on with 2k + 2."""
    start = 0
    for value, run in groupby(np.where(tags > 0, (tags + 1) // 2, 0).tolist()):
        end = start + len(list(run))
        if value:
            heads = [start, *(i for i in range(start + 1, end) if tags[i] % 2)]
            yield from ((a, b, KINDS[value - 1]) for a, b in zip(heads, [*heads[1:], end]))
        start = end


def reconcile(spans: list[Span]) -> list[Span]:
    """One set of spans from those of overlapping windows: what touches or
    overlaps within a kind is one span, and where kinds compete the longest
    span wins, then the earliest."""
    joined: list[Span] = []
    for kind in KINDS:
        for a, b, _ in sorted(s for s in spans if s[2] == kind):
            if joined and joined[-1][2] == kind and a < joined[-1][1]:
                joined[-1] = (joined[-1][0], max(b, joined[-1][1]), kind)
            else:
                joined.append((a, b, kind))
    kept: list[Span] = []
    ends = 0
    for group in _overlapping(joined):
        for s in sorted(group, key=lambda s: (s[0] - s[1], s[0])):
            if all(s[1] <= k[0] or k[1] <= s[0] for k in kept[ends:]):
                kept.append(s)
        ends = len(kept)
    return sorted(kept)


def _overlapping(spans: list[Span]) -> Iterator[list[Span]]:
    """Runs of spans that hang together by overlaps."""
    group: list[Span] = []
    end = 0
    for s in sorted(spans):
        if group and s[0] >= end:
            yield group
            group = []
        group.append(s)
        end = max(end, s[1]) if len(group) > 1 else s[1]
    if group:
        yield group


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts.

    Windows that overlap by half cover every stretch with a digit or an @;
    others cannot hold personal data.  Each window is decoded on its own, and
    :func:`reconcile` settles each text's spans over all its windows.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places, windows = [], []

    def decode() -> None:
        tags = tagger.decode(np.array(windows).T)
        for w in np.flatnonzero((tags > 0).any(0)):
            row, start = places[w]
            found[row] += [(start + a, start + b, kind) for a, b, kind in _tags_to_spans(tags[:, w])]
        places.clear()
        windows.clear()

    for row, text in enumerate(texts):
        for start in _windows(text):
            window = np.full(WINDOW, PAD, np.uint8)
            some = char_classes(text[start : start + WINDOW])
            window[: len(some)] = some
            places.append((row, start))
            windows.append(window)
            if len(windows) == _BATCH:
                decode()
    if windows:
        decode()
    return [[s for s in reconcile(f) if _plausible(t, s)] for f, t in zip(found, texts)]


def training_windows(text: str, spans: list[Span], seed: int) -> Iterator[tuple[str, list[int]]]:
    """Windows of a labelled text with a tag per character.  Half of the spans
    are respelled, so that the tagger learns more than the patterns."""
    rng = random.Random(seed)
    pieces, tags, end = [], [], 0
    for a, b, kind in spans:
        if a < end:
            continue
        inside = text[a:b]
        if rng.random() < 0.5:
            inside = _respelled(kind, inside, rng)
        pieces += [text[end:a], inside]
        code = 2 * KINDS.index(kind) + 1
        tags += [0] * (a - end) + [code] + [code + 1] * (len(inside) - 1)
        end = b
    text = "".join([*pieces, text[end:]])
    tags += [0] * (len(text) - len(tags))
    for start in _windows(text):
        yield text[start : start + WINDOW], tags[start : start + WINDOW]


def _respelled(kind: str, text: str, rng: random.Random) -> str:
    if kind == "phone":
        return rng.choice([text.removeprefix("+"), text.replace("-", "/"), text.replace(" ", "")])
    if kind == "card":
        return rng.choice("./_").join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", text)))
    if kind == "email":
        return text.replace("@", rng.choice([" @ ", "@ ", "(@)"]))
    return text.replace(".", rng.choice([" . ", "-", ":"]))


def train_tagger(docs: DataFrame, sample: int = 1500, texts: int = 20_000, seed: int = 0) -> Tagger | None:
    """Fit the tagger on windows of ``docs``, labelled by the written patterns.

    The windows come from a random sample of about ``texts`` documents, and at
    most ``sample`` of them are used, the first by a hash; None if there are
    none.  ``docs`` needs ``text`` alone.
    """

    @F.pandas_udf("array<struct<window:string,tags:array<int>>>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"window": w, "tags": g} for w, g in training_windows(t, pattern_spans(t), seed)])

    there = docs.count()
    few = docs.sample(texts / there, seed=seed) if there > texts else docs
    rows = (
        few.where(F.col("text").rlike("[0-9@]"))
        .select(F.explode(cut("text")).alias("w"))
        .select("w.*")
        .orderBy(F.xxhash64(F.lit(seed), "window"), "window")
        .limit(sample)
        .collect()
    )
    if not rows:
        return None
    x, y = np.full((WINDOW, len(rows)), PAD, np.uint8), np.zeros((WINDOW, len(rows)), np.int64)
    for i, r in enumerate(rows):
        x[: len(r.window), i], y[: len(r.tags), i] = char_classes(r.window), r.tags
    return Tagger(2 * len(KINDS) + 1, seed=seed).fit(x, y, seed=seed)


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(tagger: Tagger | None, text: Column | str = "text") -> Column:
    """Struct of ``base``, the spans of the written patterns, and ``spans``,
    these and those that only the tagger finds where no base span is.

    Offsets count code points, ends are exclusive, order is by start and then
    kind.  Null and empty texts have no spans.
    """

    @F.pandas_udf(f"base {_SPANS}, spans {_SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        base = [pattern_spans(t) for t in texts]
        more = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
        both = [with_additions(b, m) for b, m in zip(base, more)]
        return pd.DataFrame({"base": [_rows(b) for b in base], "spans": [_rows(b) for b in both]})

    return find(text)


def with_additions(base: list[Span], more: list[Span]) -> list[Span]:
    """``base`` and those of ``more`` that overlap none of it."""
    taken = sorted((a, b) for a, b, _ in base)
    free, k, end = [], 0, 0
    for s in sorted(more):
        while k < len(taken) and taken[k][0] < s[1]:
            end = max(end, taken[k][1])
            k += 1
        if s[0] >= end:
            free.append(s)
    return sorted([*base, *free], key=lambda s: (s[0], KINDS.index(s[2])))


def _rows(spans: list[Span]) -> list[dict]:
    return [{"kind": kind, "start": a, "end": b} for a, b, kind in spans]


def redacted(tagger: Tagger | None, text: Column | str = "text") -> Column:
    """The text with every span replaced by its kind in angle brackets.  Of
    overlapping spans one replacement remains, named for the first."""

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        given = [t or "" for t in texts]
        more = tagged_spans(tagger, given) if tagger else [[] for _ in given]
        return pd.Series(
            [hidden(t, with_additions(pattern_spans(t), m)) if t else t for t, m in zip(texts, more)], dtype=object
        )

    return hide(text)


def hidden(text: str, spans: list[Span]) -> str:
    pieces, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            pieces += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return "".join([*pieces, text[end:]])
