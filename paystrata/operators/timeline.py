"""Skew-resistant time windows and time series gap filling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lead,
    sequence,
    when,
    zeroifnull,
)

from paystrata.functions.dates import epoch_seconds

# Temporary epoch-seconds column, available while ``add_range_window_columns`` computes its windows.
SECOND = "_second"
# Bucket width as a multiple of the window length. One row in this many is shuffled twice.
BUCKET_TO_WINDOW_RATIO = 12


def add_range_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``back`` seconds back and ``ahead`` seconds ahead.

    Partitioning by the keys alone would sort a hot key's entire history in one task. Instead, each
    key is split into time buckets, and rows near a boundary are replicated to the adjacent bucket.
    ``build_columns`` receives the unordered window, and each column may reference earlier ones. The
    window contains every row in range plus some out of range, which the caller must exclude.
    """
    event_seconds = col(SECOND)
    bucket_width = BUCKET_TO_WINDOW_RATIO * (back + ahead)
    bucket_ids = sequence(
        floor((event_seconds - ahead) / bucket_width),
        floor((event_seconds + back) / bucket_width),
    )
    bucketed = df.withColumn(SECOND, epoch_seconds(col(time_col)))
    bucketed = bucketed.withColumn("_slice", explode(bucket_ids))
    for name, column in build_columns(Window.partitionBy(*keys, "_slice")).items():
        bucketed = bucketed.withColumn(name, column)
    return bucketed.filter(col("_slice") == floor(event_seconds / bucket_width)).drop(
        "_slice", SECOND
    )


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Mapping[str, Column],
    window_seconds: int,
    include_now: bool = True,
) -> DataFrame:
    """Sum ``values`` over the trailing ``window_seconds`` per key and whole-second ``time_col`` value.

    Rows are pre-aggregated per second, so the size of each bucket and window frame is bounded by
    its duration, regardless of how many rows share a timestamp.
    """

    def build_sums(window: WindowSpec) -> dict[str, Column]:
        frame = window.orderBy(SECOND).rangeBetween(
            -window_seconds, 0 if include_now else -1
        )
        return {name: zeroifnull(F.sum(name).over(frame)) for name in values}

    per_second = df.groupBy(*keys, time_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    return add_range_window_columns(
        per_second, keys, time_col, build_sums, back=window_seconds
    )


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    step: str,
    measures: Sequence[str],
    through: Column | None = None,
) -> DataFrame:
    """Add rows with zero measures for the dates or integers missing from the ``step`` column.

    Each key's series runs from its first step to its last, or to ``through``. Other columns are
    forward-filled. The input has one row per key and step, so the step range bounds the window size.
    """
    next_step = lead(step).over(Window.partitionBy(*keys).orderBy(step))
    gap_end = coalesce(next_step - 1, col(step) if through is None else through)
    is_original_row = col("_step") == col(step)
    return (
        series.withColumn("_gap_end", gap_end)
        .withColumn("_step", explode(sequence(step, "_gap_end")))
        .withColumns(
            {name: when(is_original_row, col(name)).otherwise(0) for name in measures}
        )
        .withColumn(step, col("_step"))
        .drop("_gap_end", "_step")
    )
