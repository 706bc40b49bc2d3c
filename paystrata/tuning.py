"""Library-specific Spark session settings. These affect query plans, never results."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Minimum table size at which hot key detection and pre-shuffle filtering are worth their cost.
LARGE_TABLE_BYTES = "spark.paystrata.largeTableBytes"
# Join keys with more rows than this are salted into buckets of roughly this size.
HOT_KEY_ROWS = "spark.paystrata.hotKeyRows"
# Target rows per task when sorting and joining large tables, so that each task fits in memory.
TASK_ROWS = "spark.paystrata.taskRows"

_DEFAULTS = {LARGE_TABLE_BYTES: 32 * 2**20, HOT_KEY_ROWS: 50_000, TASK_ROWS: 750_000}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a tuning setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's size in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def is_large(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is at least ``LARGE_TABLE_BYTES``."""
    return estimated_bytes(rows) >= get_setting(rows.sparkSession, LARGE_TABLE_BYTES)


def estimate_shuffle_partitions(*tables: DataFrame) -> int | None:
    """Return a partition count that avoids shuffle spill for these tables, or None to defer to Spark.

    AQE coalesces small partitions but does not add any, so task size would grow with the data.
    """
    spark = tables[0].sparkSession
    rows_per_task = get_setting(spark, TASK_ROWS)
    if (
        not any(map(is_large, tables))
        or sum(map(estimated_bytes, tables)) <= rows_per_task
    ):
        return None
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = ceil(sum(df.count() for df in tables) / rows_per_task)
    needs_override = (
        min(configured_partitions, spark.sparkContext.defaultParallelism)
        < required_partitions
    )
    return max(configured_partitions, required_partitions) if needs_override else None
