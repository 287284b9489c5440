"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.tables import hash_fraction, running_total


def stratified_shards(
    rows: DataFrame, identity: Sequence[str], shards: int, source: str = "source", seed: int = 7
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in it);
    columns of these names are replaced.

    Every source's rows are shuffled by a seeded hash of ``identity`` and get
    their fractional rank in the source.  The order of these ranks interleaves
    all sources in proportion, and equal cuts of that order give shards whose
    row counts differ by one at most and whose share of each source is that of
    the whole table, to within about a row.

    ``identity`` names the columns that tell rows apart.  Rows equal in all of
    them are interchangeable: they sit next to each other in the shuffle.
    Null sources form a source of their own.  An empty table stays empty; with
    fewer rows than shards some shards are empty.  ``rows`` is read several
    times, so pass a stored table of narrow columns.
    """
    one = F.lit(1)
    sizes = rows.groupBy(F.struct(source).alias("_source")).agg(F.count(one).alias("_size"))
    shuffled = rows.withColumn("_shuffle", hash_fraction(seed, *identity))
    ranked = running_total(shuffled, [source], "_shuffle", identity, one, "_rank")
    mixed = (
        ranked.withColumn("_source", F.struct(source))
        .join(sizes, "_source")
        .withColumn("_fraction", (F.col("_rank") + F.col("_shuffle")) / F.col("_size"))
    )
    placed = running_total(mixed, [], "_fraction", [source, "_rank"], one, "_place", slices=4096)
    # The first `longer` shards hold one row more than the others.
    size, longer = divmod(rows.count(), shards)
    place, border = F.col("_place"), longer * (size + 1)
    shard = F.when(place < border, F.floor(place / (size + 1))).otherwise(
        longer + F.floor((place - border) / max(size, 1))
    )
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", place - F.col("shard") * size - F.least("shard", F.lit(longer)))
        .drop("_shuffle", "_rank", "_source", "_size", "_fraction", "_place")
    )
