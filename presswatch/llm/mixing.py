"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import hash_fraction, running_total, stored

#: Blocks that a source's documents are dealt into; each pass over the source
#: visits the blocks in another order.
BLOCKS = 256
_BISECTIONS = 24
_TOKEN_BYTES = 4


def rough_tokens(text: Column | str) -> Column:
    """About how many tokens a text has, in any script: a quarter of its UTF-8
    bytes, and 1 at least."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / _TOKEN_BYTES), F.lit(1))


def _bisect(holds: Callable[[float], bool]) -> tuple[float, float]:
    """Where in [0, 1] a condition that holds for low exponents ends: the last
    exponent tried at which it holds and the first at which it does not."""
    if holds(1.0):
        return 1.0, 1.0
    if not holds(0.0):
        return 0.0, 0.0
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low, high


def temperature_for_entropy(shares: DataFrame, target: float) -> float:
    """The largest exponent whose weights have at least ``target`` nats of
    entropy; 0, even weights, if the target is out of reach.

    ``shares`` has one row per source with its token share in ``share``."""

    def meets(exponent: float) -> bool:
        weight = F.pow("share", F.lit(exponent))
        total, logs = shares.agg(F.sum(weight), F.sum(weight * F.log("share"))).first()
        return total is None or math.log(total) - exponent * logs / total >= target

    return _bisect(meets)[0]


def temperature_for_repeats(shares: DataFrame, most_repeats: float) -> float:
    """The smallest exponent, and so the most even mixture, at which the
    source read most often is read at most ``most_repeats`` times while every
    source is read once at least."""
    least, most = shares.agg(F.min("share"), F.max("share")).first()
    if least is None or least == most:
        return 1.0

    def exceeds(exponent: float) -> bool:
        return (most / least) ** (1 - exponent) > most_repeats

    return _bisect(exceeds)[1]


def mixing_plan(
    rows: DataFrame,
    identity: Sequence[str],
    tokens: str = "tokens",
    source: str = "source",
    most_repeats: float | None = None,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 11,
) -> DataFrame:
    """One row per source: its ``weight``, the ``passes`` over it and where
    the last pass ends.

    Weights are token shares raised to an exponent and normalised.  The
    exponent is found by bisection for a target ``entropy`` (nats) or for a
    repetition limit ``most_repeats``.  ``budget`` is the number of tokens to
    realise; by default it is the smallest that reads every source once.  A
    source's last pass ends at ``cut``, a place in that pass's block order
    found from exact running token totals, so a source meets its budget to
    within one document.

    Rows of no tokens count as one token.  Null sources form a source.
    """
    if (most_repeats is None) == (entropy is None):
        raise ValueError("give either most_repeats or entropy")
    counted = rows.withColumn("_tokens", F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)))
    key = F.struct(source).alias("_source")
    totals = stored(counted.groupBy(key).agg(F.sum("_tokens").alias("_all")), "mixing-totals")
    whole = totals.agg(F.sum("_all")).first()[0] or 1
    shares = totals.withColumn("share", F.col("_all") / F.lit(whole))
    exponent = (
        temperature_for_repeats(shares, most_repeats)
        if entropy is None
        else temperature_for_entropy(shares, entropy)
    )
    power = F.pow("share", F.lit(exponent))
    scale, once = shares.agg(F.sum(power), F.max(F.col("share") / power)).first()
    weight = power / F.lit(scale or 1.0)
    wanted = F.lit(float(budget)) if budget else F.lit((once or 1.0) * (scale or 1.0) * whole)
    # A whole number of passes may come out a hair below it.
    passes = F.round(weight * wanted / F.col("_all"), 9)
    plan = shares.select("_source", "_all", weight.alias("weight"), passes.alias("passes"))
    last = (
        counted.withColumn("_source", F.struct(source))
        .join(plan, "_source")
        .withColumn("_pass", F.floor("passes").cast("int"))
        .withColumn("_at", pass_order(seed, F.col("_pass"), identity))
    )
    ended = running_total(last, ["_source"], "_at", identity, F.col("_tokens"), "_before")
    allowed = (F.col("passes") - F.col("_pass")) * F.col("_all")
    cuts = ended.groupBy("_source").agg(F.max(F.when(F.col("_before") < allowed, F.col("_at"))).alias("cut"))
    return stored(
        plan.join(cuts, "_source").select(
            F.col(f"_source.{source}").alias(source), "weight", "passes", F.coalesce("cut", F.lit(-1.0)).alias("cut")
        ),
        "mixing-plan",
    )


def pass_order(seed: int, number, identity: Sequence[str]):
    """A document's place in [0, 1) in pass ``number`` over its source: the
    blocks in a permuted order, each with its documents shuffled."""
    block = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(BLOCKS))
    step = F.pmod(F.xxhash64(F.lit(seed + 1), number), F.lit(BLOCKS // 2)) * 2 + 1
    start = F.pmod(F.xxhash64(F.lit(seed + 2), number), F.lit(BLOCKS))
    # An odd step is coprime to the number of blocks, a power of two.
    place = F.pmod(block * step + start, F.lit(BLOCKS))
    return (place + hash_fraction(seed + 3, number, *identity)) / BLOCKS


def mix(
    rows: DataFrame,
    plan: DataFrame,
    identity: Sequence[str],
    source: str = "source",
    seed: int = 11,
    copy: str = "copy",
    place: str = "mix_order",
) -> DataFrame:
    """Each row as often as the plan reads it, with its number among its copies
    (from 0) in ``copy`` and its place in ``place``: sorted by it, every
    stretch of the output holds the sources at their weights.  Columns of these
    two names are replaced.

    Only the plan, one row per source, is joined to ``rows``, so texts are not
    shuffled while the plan is small.  Rows equal in ``identity`` share their
    place and are kept or left together.
    """
    known = plan.select(F.struct(source).alias("_source"), F.col("passes").alias("_passes"), F.col("cut").alias("_cut"))
    full = F.floor("_passes").cast("int")
    last = F.when(pass_order(seed, full, identity) <= F.col("_cut"), 1).otherwise(0)
    copies = full + last
    return (
        rows.withColumn("_source", F.struct(source))
        .join(known, "_source")
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .withColumn(place, (F.col(copy) + pass_order(seed, F.col(copy), identity)) / F.col("_passes"))
        .drop("_source", "_passes", "_cut", "_copies")
    )
