"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from paystrata.operators.lookups import split_by_key_bitmap
from paystrata.operators.skew import find_hot_keys
from paystrata.sources.parquet import materialize
from paystrata.tuning import is_large, estimate_shuffle_partitions


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys are treated as equal.

    ``dropDuplicates`` would keep an arbitrary row. Spark applies the rank filter in each task
    before the shuffle, so even a heavily duplicated key shuffles only one row per task.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_copy", rank).filter(col("_copy") == 1).drop("_copy")


def repartition_and_deduplicate(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Deduplicate a materialized DataFrame, repartitioning by key before sorting.

    A whole input split may not fit in memory, so only hot keys are deduplicated before the shuffle.
    """
    if hot := find_hot_keys(df, key, spread_by="row_no"):
        df = deduplicate_by_key(df.filter(hot.is_hot()), key).union(
            df.filter(~hot.is_hot())
        )
    return deduplicate_by_key(df.repartition(num_partitions, key), key)


def deduplicate_with_minimal_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialized DataFrame when no downstream step needs it partitioned by key.

    Most rows have no duplicate, and those are neither sorted nor shuffled.
    """
    candidates, unique_rows = split_duplicate_candidates(df, key)
    return deduplicate_by_key(candidates, key).union(unique_rows)


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into possible duplicates and rows known to have a unique key.

    Only the keys are shuffled. Small inputs are not worth splitting, so all rows are candidates.
    """
    if not is_large(df):
        return df, df.limit(0)
    return split_by_key_bitmap(df, repeated_keys(df, key), [key])


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a materialized DataFrame of the keys that occur more than once, including null.

    Map-side aggregation fills memory and barely reduces the row count, so for very large inputs
    it is used only for hot keys.
    """

    def count_by_key(keys: DataFrame) -> DataFrame:
        return keys.groupBy(key).agg(count("*").alias("_copies"))

    keys = df.select(key)
    if not (num_partitions := estimate_shuffle_partitions(df)):
        counts = count_by_key(keys)
    elif hot := find_hot_keys(df, key, spread_by=key):
        non_hot_keys = keys.filter(~hot.is_hot()).repartition(num_partitions, key)
        counts = count_by_key(non_hot_keys).union(
            count_by_key(keys.filter(hot.is_hot()))
        )
    else:
        counts = count_by_key(keys.repartition(num_partitions, key))
    return materialize(counts.filter("_copies > 1").select(key), "repeated-keys")
