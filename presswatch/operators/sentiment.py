"""Lexicon-based sentiment scoring as a distributed job.

The score follows the published rule-based method of Hutto and Gilbert
(ICWSM 2014): word valences from a lexicon, adjusted for emphasis (all-caps
words, boosters and dampeners), negation and a contrastive "but", summed and
normalised to a compound score in [-1, 1].  The lexicon and the rule words
are tables; no claim is made to match any particular library's output.

Plan: each article's text is cleaned with regex replacements and split into
tokens;
tokens are exploded with their three predecessors carried as columns (so no
per-token window is needed) and left-joined to the lexicon, which Spark
broadcasts when it is under the broadcast threshold.  Only lexicon hits
and one row per article go on to the rule columns, and they are summed per
article in a single aggregate that combines map-side, so the text is read
once.  Valences are
summed as decimals so the result does not depend on row order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.config import RunParams

_DEC = "decimal(20,6)"


@dataclass(frozen=True)
class SentimentRules:
    """Phrases that change the valences near them, and the scorer's constants.

    ``boosters`` add their weight to the size of a valence up to three words
    later, and ``factors`` (negations above all) multiply it.  ``idioms`` have
    a valence of their own.  A phrase counts as one word, so the weight of
    "at least" replaces that of "least".
    """

    boosters: dict[str, float] = field(default_factory=dict)
    factors: dict[str, float] = field(default_factory=dict)
    idioms: dict[str, float] = field(default_factory=dict)
    contrast: str = "but"
    caps_step: float = 0.733
    distance_scale: tuple[float, float, float] = (1.0, 0.95, 0.9)
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclaim_step: float = 0.292
    exclaim_max: int = 4
    question_step: float = 0.18
    question_cap: float = 0.96
    alpha: float = 15.0

    @classmethod
    def from_df(cls, rules: DataFrame) -> "SentimentRules":
        """Rules from a table of ``phrase``, ``role`` and ``weight``, which is
        read to the driver as configuration."""
        weights: dict[str, dict[str, float]] = {"booster": {}, "factor": {}, "idiom": {}}
        for r in rules.select("phrase", "role", "weight").collect():
            weights[r.role][r.phrase.lower()] = float(r.weight)
        return cls(weights["booster"], weights["factor"], weights["idiom"])

    @property
    def phrases(self) -> list[str]:
        """Rules of several words, those with most words first."""
        several = {p for p in (*self.boosters, *self.factors, *self.idioms) if " " in p}
        return sorted(several, key=lambda p: (-p.count(" "), p))


def _one_word(phrase: str) -> str:
    return phrase.replace(" ", "_")


def _weight(weights: dict[str, float], token: Column) -> Column:
    """The weight of a token, null when it has none."""
    if not weights:
        return F.lit(None).cast("double")
    pairs = [F.lit(x) for phrase, weight in weights.items() for x in (_one_word(phrase), weight)]
    return F.element_at(F.create_map(*pairs), token)


def _dec(x: float | Column) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast(_DEC)


# Punctuation as stripped from token edges.
_PUNCT = r"\p{Punct}\p{IsPunctuation}"
# A whitespace token whose text without edge punctuation keeps at least three
# characters; group 1 is that text.
_STRIPPABLE = rf"(?<!\S)[{_PUNCT}]*([^\s{_PUNCT}]\S+?[^\s{_PUNCT}])[{_PUNCT}]*(?!\S)"
_ONE_CHAR = r"(?<!\S)\S(?!\S)"
# A token with an upper-case letter and no lower-case letter (words in
# scripts without case never count as written in capitals).
_ALL_CAPS = r"(?<!\S)[^\s\p{Ll}\p{Lt}]*\p{Lu}[^\s\p{Ll}\p{Lt}]*(?!\S)"


def _clean_text(text: Column, phrases: list[str]) -> Column:
    """The text with single spaces, edge punctuation stripped from each token
    (kept as written when stripping would leave two characters or fewer),
    one-character tokens dropped and each of ``phrases`` joined to one token.
    Plain regex replacements over the whole text keep this step inside code
    generation."""
    spaced = F.regexp_replace(F.translate(text, "\u2019", "'"), r"(?U)\s+", " ")
    stripped = F.regexp_replace(spaced, _STRIPPABLE, "$1")
    clean = F.trim(F.regexp_replace(F.regexp_replace(stripped, _ONE_CHAR, ""), " +", " "))
    for pattern in _phrase_gaps(phrases):
        clean = F.regexp_replace(clean, pattern, "_")
    return clean


def _phrase_gaps(phrases: list[str]) -> list[str]:
    """Regexes for the spaces inside the phrases: one for all of them, but a
    phrase that may begin with the end of another one has its own, so that the
    first of two such phrases gets the words that both claim."""

    def chained(a: list[str], b: list[str]) -> bool:
        return any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)))) and a != b

    split = [phrase.split(" ") for phrase in phrases]
    alone = [words for words in split if any(chained(words, other) or chained(other, words) for other in split)]
    together = [words for words in split if words not in alone]
    groups = [[words] for words in alone] + ([together] if together else [])
    gaps = [
        [
            rf"(?={re.escape(' '.join(words[k:]))}(?!\S))(?<=(?<!\S){re.escape(' '.join(words[:k]))} )"
            for words in group
            for k in range(1, len(words))
        ]
        for group in groups
    ]
    return [rf"(?iu) (?:{'|'.join(found)})" for found in gaps]


def _tokens(clean: Column) -> Column:
    return F.when(clean == "", F.array().cast("array<string>")).otherwise(F.split(clean, r"\s+"))


def _is_caps(t: Column) -> Column:
    return t.rlike(r"\p{Lu}") & (t == F.upper(t))


def sentiment_scores(articles: DataFrame, lexicon: DataFrame, rules: SentimentRules) -> DataFrame:
    """``(id, compound)`` for every article, from title + space + content
    with case kept; text without lexicon words scores 0."""
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("content"), F.lit("")))
    prepared = articles.select("id", text.alias("_text")).select(
        "id",
        _clean_text(F.col("_text"), rules.phrases).alias("_clean"),
        F.least(F.length(F.regexp_replace("_text", r"[^!]", "")), F.lit(rules.exclaim_max)).alias("excl"),
        F.length(F.regexp_replace("_text", r"[^?]", "")).alias("quest"),
    )
    lowered = _tokens(F.lower(F.col("_clean")))
    n_tokens = F.size(_tokens(F.col("_clean")))
    n_caps = F.regexp_count(F.col("_clean"), F.lit(_ALL_CAPS))
    features = prepared.select(
        "id",
        _tokens(F.col("_clean")).alias("toks"),
        "excl",
        "quest",
        lowered.alias("low"),
        ((n_caps > 0) & (n_caps < n_tokens)).alias("mixed_caps"),
        F.array_position(lowered, rules.contrast).alias("but_at"),
    )
    # posexplode_outer keeps articles without tokens (and stops Spark from
    # re-evaluating the token array in an inferred non-empty filter).
    tokens = features.select(
        "id",
        "excl",
        "quest",
        "mixed_caps",
        "but_at",
        F.posexplode_outer("low").alias("i", "token"),
        "toks",
        "low",
    ).select(
        "id",
        "excl",
        "quest",
        "mixed_caps",
        "but_at",
        "i",
        (F.col("i") + 1).alias("at"),
        "token",
        F.get("toks", F.col("i")).alias("raw"),
        *[F.get("low", F.col("i") - k).alias(f"p{k}") for k in (1, 2, 3)],
        *[F.get("toks", F.col("i") - k).alias(f"r{k}") for k in (1, 2, 3)],
    )
    lex = lexicon.select(F.lower("token").alias("token"), F.col("valence").cast("double").alias("_v"))
    # Idioms and lexicon words carry a valence, boosters never do; every
    # article keeps its first row so that text without such words scores 0.
    token = F.col("token")
    joined = tokens.join(lex, "token", "left").withColumn(
        "v0", F.coalesce(_weight(rules.idioms, token), F.when(_weight(rules.boosters, token).isNull(), F.col("_v")))
    )
    hits = joined.filter(F.col("v0").isNotNull() | F.col("i").isNull() | (F.col("i") == 0))

    # Each rule is its own small column so every stage stays inside
    # whole-stage code generation.
    caps = F.col("mixed_caps")
    staged = hits.select(
        "id",
        "excl",
        "quest",
        "at",
        "but_at",
        "v0",
        F.when(F.col("v0") < 0, F.lit(-1.0)).otherwise(F.lit(1.0)).alias("sign"),
        (caps & _is_caps(F.col("raw"))).alias("caps_word"),
        *[F.coalesce(_weight(rules.boosters, F.col(f"p{k}")), F.lit(0.0)).alias(f"b{k}") for k in (1, 2, 3)],
        *[F.coalesce(caps & _is_caps(F.col(f"r{k}")), F.lit(False)).alias(f"c{k}") for k in (1, 2, 3)],
        reduce(
            mul, (F.coalesce(_weight(rules.factors, F.col(f"p{k}")), F.lit(1.0)) for k in (1, 2, 3))
        ).alias("polarity"),
    )
    boost = sum(
        (
            F.col(f"b{k}")
            + F.when((F.col(f"b{k}") > 0) & F.col(f"c{k}"), F.lit(rules.caps_step))
            .when((F.col(f"b{k}") < 0) & F.col(f"c{k}"), F.lit(-rules.caps_step))
            .otherwise(F.lit(0.0))
        )
        * F.lit(scale)
        for k, scale in zip((1, 2, 3), rules.distance_scale)
    )
    emphasized = staged.select(
        "id",
        "excl",
        "quest",
        "at",
        "but_at",
        "polarity",
        (
            F.col("v0")
            + F.when(F.col("caps_word"), F.lit(rules.caps_step) * F.col("sign")).otherwise(F.lit(0.0))
            + boost * F.col("sign")
        ).alias("v1"),
    )
    negated = F.col("v1") * F.col("polarity")
    contrast = (
        F.when((F.col("but_at") > 0) & (F.col("at") < F.col("but_at")), F.lit(rules.before_contrast))
        .when((F.col("but_at") > 0) & (F.col("at") > F.col("but_at")), F.lit(rules.after_contrast))
        .otherwise(F.lit(1.0))
    )
    v = F.round(negated * contrast, 6)
    summed = emphasized.groupBy("id").agg(
        F.coalesce(F.sum(v.cast(_DEC)), _dec(0)).cast("double").alias("s"),
        F.max("excl").alias("excl"),
        F.max("quest").alias("quest"),
    )
    amp = F.col("excl") * F.lit(rules.exclaim_step) + F.when(
        F.col("quest") > 1,
        F.when(F.col("quest") <= 3, F.col("quest") * F.lit(rules.question_step)).otherwise(F.lit(rules.question_cap)),
    ).otherwise(F.lit(0.0))
    s = F.when(F.col("s") > 0, F.col("s") + amp).when(F.col("s") < 0, F.col("s") - amp).otherwise(F.col("s"))
    compound = F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), 4)
    return summed.select("id", compound.cast("double").alias("compound"))


def sentiment_label(compound: Column, params: RunParams = RunParams()) -> Column:
    """positive above ``positive_above``, negative below ``negative_below``,
    neutral otherwise (the thresholds themselves are neutral)."""
    return (
        F.when(compound > F.lit(params.positive_above), F.lit("positive"))
        .when(compound < F.lit(params.negative_below), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def unscored(news: DataFrame) -> DataFrame:
    """The backlog: stored rows without a sentiment label."""
    return news.filter(F.col("sentiment").isNull()).select("id", "title", "content")
