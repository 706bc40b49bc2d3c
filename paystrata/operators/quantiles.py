"""Exact order statistics for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in a single task's memory. This module
instead counts each value, sums the counts into narrow buckets, and sorts only the few buckets that
contain a requested rank.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnan, log1p, signum, when

from paystrata.operators.joins import join_parent

# A bucket's width is about 1 / BAND_RESOLUTION of the magnitude of its values.
BAND_RESOLUTION = 20_000


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    get_ranks: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group with its value count (``measured``) and the values at given ranks.

    ``get_ranks`` takes the count and returns zero-based ascending ranks, keyed by output column
    name. Nulls and NaNs are ignored, and groups with no other values are omitted.
    """
    counts = (
        df.select(*keys, value.cast("double").alias("_value"))
        .groupBy(*keys, "_value")
        .agg(F.count(when(~isnan("_value"), col("_value"))).alias("_count"))
        .filter(col("_count") > 0)
        .withColumn("_band", _band(col("_value")))
    )
    target_ranks = get_ranks(col("measured"))

    def contains_rank(rank: Column, count_col: str) -> Column:
        return (col("_below") <= rank) & (rank < col("_below") + col(count_col))

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("measured", F.sum("_size").over(group_window))
        .withColumn(
            "_below", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .filter(
            reduce(
                or_, (contains_rank(rank, "_size") for rank in target_ranks.values())
            )
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        join_parent(counts, target_buckets, [*keys, "_band"])
        .withColumn(
            "_below",
            col("_below") + F.sum("_count").over(bucket_window) - col("_count"),
        )
        .groupBy(*keys, "measured")
        .agg(
            *(
                F.max(when(contains_rank(rank, "_count"), col("_value"))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``measured`` and the named quantiles, linearly interpolated."""

    def get_bounding_ranks(count: Column) -> dict[str, Column]:
        return {
            f"{name}_{bound}": round_fn((count - 1) * fraction)
            for name, fraction in fractions.items()
            for bound, round_fn in (("low", floor), ("high", ceil))
        }

    def interpolate(name: str, fraction: float) -> Column:
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        weight = (col("measured") - 1) * fraction % 1
        return when(low == high, low).otherwise(low + (high - low) * weight).alias(name)

    return values_at_ranks(df, keys, value, get_bounding_ranks).select(
        *keys,
        "measured",
        *(interpolate(name, fraction) for name, fraction in fractions.items()),
    )


def _band(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * BAND_RESOLUTION)
