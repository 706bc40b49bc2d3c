"""Duplicate hash detection in a single shuffle, salted to handle hot keys.

Each shard numbers its occurrences of a hash and uses that index as the salt. A window partition
therefore holds at most one row per shard, however common the hash is. No duplicates are missed:
first occurrences from all shards share a salt, and duplicates within a shard are counted locally.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paystrata.llm.documents import KEY, select_keyed_texts
from paystrata.llm.vectors import expand_indices, find_run_starts

COPIES_SCHEMA = "salt int, copies int"


def sort_deterministically(docs: DataFrame) -> DataFrame:
    """Sort keyed texts within partitions so that a retried task produces the same shards."""
    return select_keyed_texts(docs).sortWithinPartitions(*KEY)


def count_shard_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's occurrence index (its salt) and occurrence count within the shard."""
    sort_order = np.argsort(hashes, stable=True)
    group_sizes = np.diff(find_run_starts(hashes[sort_order]), append=len(hashes))
    salts, counts = np.empty((2, len(hashes)), np.int32)
    group_indices, salts[sort_order] = expand_indices(group_sizes)
    counts[sort_order] = group_sizes[group_indices]
    return salts, counts


def find_duplicate_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Return the rows whose hash occurs more than once.

    Requires the ``salt`` and ``copies`` columns computed by ``count_shard_duplicates``.
    """
    total_copies = F.sum("copies").over(Window.partitionBy(*hash_columns, "salt"))
    return (
        df.withColumn("copies", total_copies)
        .filter(col("copies") > 1)
        .drop("salt", "copies")
    )
