"""Consecutive numbering of a DataFrame in a global order, without a
single-partition window.

The rows are range-partitioned on the order, sorted inside each partition
and checkpointed so that partitions and their order are fixed.  Each row's
position is the number of rows in earlier partitions (a prefix sum over one
count per partition) plus its index inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index in the upper 31
# bits and the row index inside the partition in the lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str], first: Column | int, name: str = "id"
) -> DataFrame:
    """Add ``name`` = ``first`` + 0, 1, 2, ... in ``order`` (which must be a
    total order).  ``first`` may be a literal or a one-row scalar column
    expression such as a scalar subquery result."""
    # The range partitioner samples its input before the shuffle; keep the
    # input so that the sample and the shuffle read it once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fixed = (
            # No explicit partition count: adaptive execution may merge
            # adjacent ranges to its target size, which keeps the order.
            source.repartitionByRange(*[F.col(c) for c in order])
            .sortWithinPartitions(*order)
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    tagged = fixed.withColumn("_rn_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_rn_mid"), _ROW_BITS).alias("_rn_part"),
        F.col("_rn_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_rn_local"),
    )
    # One row per partition: bounded by the partition count, safe to
    # broadcast and to order in a single window.
    offsets = (
        tagged.groupBy("_rn_part")
        .agg(F.count(F.lit(1)).alias("_rn_n"))
        .withColumn(
            "_rn_offset",
            F.coalesce(
                F.sum("_rn_n").over(
                    Window.orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_rn_part", "_rn_offset")
    )
    start = first if isinstance(first, Column) else F.lit(first)
    return (
        tagged.join(F.broadcast(offsets), "_rn_part")
        .withColumn(name, (start + F.col("_rn_offset") + F.col("_rn_local")).cast("long"))
        .drop("_rn_mid", "_rn_part", "_rn_local", "_rn_offset")
    )
