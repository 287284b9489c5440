"""Steps that several corpus operators share: stored intermediate tables and
running totals that stay spread when one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.session import new_run_dir

#: Hash values are cut to this many bits before they become fractions, so
#: that every value is exact as a double.
_FRACTION_BITS = 52
_LEAST_DRAWN = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it again: work
    done once stays done when executors are lost."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, most: int, *order: Column | str, seed: int = 0) -> DataFrame:
    """At most ``most`` rows of ``df``: the first in ``order``, out of a random
    few times as many, so that tasks together send no more than that however
    many there are.  Small samples come from ``_LEAST_DRAWN`` rows, about, as
    a draw of a few rows can come out empty."""
    rows, drawn = df.count(), max(4 * most, _LEAST_DRAWN)
    few = df.sample(fraction=drawn / rows, seed=seed) if rows > drawn else df
    return few.orderBy(*order).limit(most)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def hash_fraction(*values: Column | str | int) -> Column:
    """A value in [0, 1) that looks random but depends on ``values`` alone."""
    cols = [F.lit(v) if isinstance(v, int) else v for v in values]
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _FRACTION_BITS) / F.lit(
        float(1 << _FRACTION_BITS)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    fraction: str,
    ties: Sequence[str],
    amount: Column,
    name: str,
    slices: int = 1024,
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``keys``
    that come earlier in the order of ``fraction`` (in [0, 1]), then ``ties``.

    A key's rows are cut into ``slices`` ranges of the fraction.  Totals of
    earlier ranges come from one row per range, the rest from a window over a
    single range, so no task holds all rows of a key.  Nulls are keys like
    any other.
    """
    group = F.struct(
        *[F.col(k) for k in keys],
        F.least(F.floor(F.col(fraction) * slices), F.lit(slices - 1)).alias("_total_slice"),
    )
    cut = df.withColumn("_total_group", group).withColumn("_total_amount", amount)
    earlier = Window.partitionBy(*[F.col(f"_total_group.{k}") for k in keys]).orderBy("_total_group._total_slice")
    before = (
        cut.groupBy("_total_group")
        .agg(F.sum("_total_amount").alias("_total_sum"))
        .withColumn("_total_before", F.sum("_total_sum").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
        .select("_total_group", "_total_before")
    )
    inside = (
        Window.partitionBy("_total_group")
        .orderBy(fraction, *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = F.lit(0)
    return (
        cut.withColumn("_total_inside", F.sum("_total_amount").over(inside))
        .join(before, "_total_group")
        .withColumn(name, F.coalesce("_total_before", zero) + F.coalesce("_total_inside", zero))
        .drop("_total_group", "_total_amount", "_total_inside", "_total_before")
    )
