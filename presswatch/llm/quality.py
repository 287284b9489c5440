"""Document quality scores learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import bounded_sample, stored

#: Groups of characters whose shares of a text's UTF-8 bytes are features.
_GROUPS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\n\r\t",
    ".,;:'?-\"()",
    "!",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_GROUP_OF_BYTE = np.full(256, len(_GROUPS), np.uint8)  # the last group: all others
for _group, _chars in enumerate(_GROUPS):
    _GROUP_OF_BYTE[list(_chars.encode())] = _group


def features(text: str) -> np.ndarray:
    """What a whole text looks like: shares of character groups, how often a
    word follows itself, how many words and lines are new, and lengths."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_GROUP_OF_BYTE[raw], minlength=len(_GROUPS) + 1) / max(len(raw), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    again = sum(map(str.__eq__, words, words[1:])) / n
    shape = [again, len(set(words)) / n, len(set(lines)) / len(lines), np.log1p(n), np.log1p(len(raw) / n)]
    # Square roots tell small shares from none.
    return np.concatenate([shares, np.sqrt(shares), [np.sqrt(again)], shape])


@dataclass(frozen=True)
class QualityModel:
    """Weights over scaled features; ``cut`` is the raw score that becomes
    ``threshold`` on the scale from 0 to 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    threshold: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        # Outliers count as eight deviations.
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        shift = np.log(self.threshold / (1 - self.threshold)) - self.cut
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) + shift, -500, 500)))


def fit_preferences(
    rows: np.ndarray,
    good: np.ndarray,
    threshold: float = 0.3,
    pairs: int = 40_000,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Learn from pairs of a good and a bad document that the good one wins.

    The chance that one document beats another is the logistic function of the
    difference of their scores; gradient descent with momentum fits it to
    ``pairs`` random pairs.  The cut is the quantile of the scores at the
    share of bad documents.  Without both kinds there is nothing to compare:
    every document then scores the same, 0 if all are bad and else 1.
    """
    rng = np.random.default_rng(seed)
    width = rows.shape[1] if rows.ndim == 2 and len(rows) else len(features(""))
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(winners) or not len(losers):
        flat = np.zeros(width)
        return QualityModel(flat, flat + 1, flat, 1e3 if len(losers) else -1e3, threshold)
    mean, scale = rows.mean(0), rows.std(0) + 1e-6
    scaled = np.clip((rows - mean) / scale, -8, 8)
    gaps = scaled[rng.choice(winners, pairs)] - scaled[rng.choice(losers, pairs)]
    weights = speed = np.zeros(width)
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))  # chance given to the loser
        speed = 0.9 * speed + 0.5 * (gaps.T @ lost / pairs - 1e-4 * weights)
        weights = weights + speed
    cut = float(np.quantile(scaled @ weights, 1 - good.mean()))
    return QualityModel(mean, scale, weights, cut, threshold)


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 10_000, threshold: float = 0.3, seed: int = 0
) -> QualityModel:
    """Fit on a random sample of at most ``sample`` labelled documents, and cut
    the scores of all documents at the share of bad ones among all labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a
    null in either do not count.  Only the features of the sample reach the
    driver.  A document with both labels counts once as each.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    chosen = bounded_sample(known, sample, F.xxhash64(F.lit(seed), "doc_id"), "quality", seed=seed)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t or ""))

    # `sample` bounds the side that is broadcast.
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("quality").cast("int").alias("quality"), measure("text").alias("features"))
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    rows = np.array(found["features"].tolist(), np.float64)
    model = fit_preferences(rows, found["quality"].to_numpy() == 1, threshold, seed=seed)
    if not model.weights.any():
        return model

    @F.pandas_udf("double")
    def raw(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.raw(np.array([features(t or "") for t in texts])))

    bad = known.agg(F.avg((F.col("quality") != 1).cast("double"))).first()[0]
    return replace(model, cut=quantile(stored(docs.select(raw("text").alias("score")), "raw-scores"), bad))


def quantile(scores: DataFrame, share: float, ranges: int = 4096) -> float:
    """Where ``share`` of all values of ``score`` are smaller.

    Values are counted in equal ranges, then those of the range that holds the
    place in finer ones, so at most ``ranges`` counts reach the driver at once.
    """
    total, low, high = scores.agg(F.count("score"), F.min("score"), F.max("score")).first()
    left = min(int(share * total), total - 1)
    for _ in range(3):
        step = (high - low) / ranges
        if not step:
            break
        place = F.least(F.floor((F.col("score") - low) / step), F.lit(ranges - 1)).alias("place")
        inside = scores.where(F.col("score").between(low, high)).groupBy(place).count().orderBy("place").collect()
        for at, n in inside:
            if left < n:
                break
            left -= n
        low, high = low + at * step, low + (at + 1) * step
    return low


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """The score of each whole text, from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.array([features(t or "") for t in texts])))

    return score(text)
