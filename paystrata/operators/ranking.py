"""Top-k queries, global ranking and running totals over tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from paystrata.sources.parquet import materialize

Order = Sequence[Column | str]


def desc_order(measure: Column, *tie_breakers: str) -> list[Column]:
    """Build a total ordering: ``measure`` descending, then the tie-breakers, with nulls last."""
    return [measure.desc_nulls_last(), *map(asc_nulls_last, tie_breakers)]


def asc_order(measure: Column, *tie_breakers: str) -> list[Column]:
    """Build a total ordering: ``measure`` ascending, then the tie-breakers, with nulls last."""
    return [measure.asc_nulls_last(), *map(asc_nulls_last, tie_breakers)]


def rank_summary(summary: DataFrame, order_by: Order) -> DataFrame:
    """Prepend a ``position`` column to a small summary, such as one row per payment method.

    The sort runs in a single task. For tables that grow with the data, use ``rank_all``.
    """
    return summary.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    return rank_summary(df.orderBy(*order_by).limit(k), order_by)


def rank_all(
    df: DataFrame, order_by: Order, running_sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``position`` (from 1, without gaps) and ``row_count`` to a table of any size.

    Each entry of ``running_sums`` adds a cumulative sum as ``<name>`` and the grand total as
    ``<name>_total``. The ordering must have no ties, which also keeps the partitions balanced.

    Rows are range-partitioned, sorted and materialized, so that partition boundaries cannot change
    when a task is retried. Only one subtotal row per partition is gathered and broadcast back.
    """
    running_sums = running_sums or {}
    partitioned = _range_partition_and_sort(df, order_by)
    subtotals = partitioned.groupBy("_slice").agg(
        F.min("_id").alias("_first_id"),
        count("*").alias("_rows"),
        *(F.sum(value).alias(name) for name, value in running_sums.items()),
    )

    def sum_preceding(name: str) -> Column:
        preceding_window = Window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce(F.sum(name).over(preceding_window), lit(0))

    def sum_all(name: str) -> Column:
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(name).over(Window.orderBy("_slice").rowsBetween(*unbounded_frame))

    offsets = subtotals.select(
        "_slice",
        (sum_preceding("_rows") + 1 - col("_first_id")).alias("position"),
        sum_all("_rows").alias("row_count"),
        *(sum_preceding(name).alias(name) for name in running_sums),
        *(sum_all(name).alias(f"{name}_total") for name in running_sums),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_values = {
        name: F.sum(value).over(running_window) for name, value in running_sums.items()
    }
    local_values["position"] = col("_id")
    return (
        partitioned.join(broadcast(offsets), "_slice")
        .withColumns({name: col(name) + value for name, value in local_values.items()})
        .drop("_slice", "_id")
    )


def running_maximum(
    df: DataFrame, key: str, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` per key in the given order.

    A key may span many partitions. Each partition carries forward one row: its last key's maximum.
    """
    partitioned = _range_partition_and_sort(df, [key, *order_by])
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_key_maxima = partitioned.groupBy("_slice").agg(
        F.max(struct(key, value_col)).alias("_last")
    )
    preceding_maxima = last_key_maxima.select(
        "_slice", F.max("_last").over(preceding_window).alias("_carry")
    )
    preceding_max = when(
        col("_carry")[key].eqNullSafe(col(key)), col("_carry")[value_col]
    )
    local_max = F.max(value_col).over(Window.partitionBy("_slice", key).orderBy("_id"))
    return (
        partitioned.join(broadcast(preceding_maxima), "_slice")
        .withColumn(output_col, greatest(local_max, preceding_max))
        .drop("_slice", "_id", "_carry")
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "ranked",
    )
