"""Hot key detection and salting for skewed joins."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from paystrata.tuning import HOT_KEY_ROWS, is_large, get_setting

SALT = "_salt"
MAX_HOT_KEYS = 5_000
MAX_SALTS = 10_000
# Use the smallest sample in which a key at the hot threshold is expected to have this many rows.
_SAMPLED_ROWS = 50


@dataclass(frozen=True)
class HotKeys:
    """Hot values of ``key`` and their salt counts. Rows are salted by a hash of ``spread_by``."""

    key: str
    salts: Mapping[object, int]
    spread_by: str

    def is_hot(self) -> Column:
        """Return whether a row's key has more than one salt. Never null."""
        return self._count() > 1

    def scatter(self, child: DataFrame) -> DataFrame:
        """Assign one salt to each row. The salt is hash-based, so task retries are deterministic."""
        return child.withColumn(
            SALT, pmod(xxhash64(self.spread_by), self._count()).cast("int")
        )

    def replicate(self, parent: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt. All other rows appear once."""
        return parent.withColumn(SALT, explode(sequence(lit(0), self._count() - 1)))

    def _count(self) -> Column:
        """Return a row's salt count, rounded up to a power of two to limit ``isin`` lookups."""
        values_by_tier = defaultdict(list)
        for value, salt_count in self.salts.items():
            values_by_tier[2 ** (salt_count - 1).bit_length()].append(value)
        salt_count = when(isnull(self.key), self.salts.get(None, 1))
        for tier, values in values_by_tier.items():
            salt_count = salt_count.when(col(self.key).isin(values), tier)
        return salt_count.otherwise(1)


def find_hot_keys(df: DataFrame, key: str, spread_by: str) -> HotKeys | None:
    """Find the key values frequent enough to cause straggler tasks, if any.

    This eagerly scans one column of a large table, so ``df`` should be materialized; it may be an
    earlier stage of the table being joined. Sampling affects only how work is distributed.
    """
    if not is_large(df):
        return None
    return find_keys_above_threshold(
        df, key, spread_by, get_setting(df.sparkSession, HOT_KEY_ROWS)
    )


def find_keys_above_threshold(
    df: DataFrame, key: str, spread_by: str, threshold: int
) -> HotKeys | None:
    """Sample for keys with over ``threshold`` rows, allocating one salt per ``threshold`` rows."""
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_seen"))
    )
    salt_counts = counts.select(
        key, (col("_seen") / fraction / threshold).alias("_pieces")
    )
    hot_keys = (
        salt_counts.filter("_pieces > 1").orderBy(desc("_pieces")).take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return HotKeys(
        key,
        {value: min(ceil(salt_count), MAX_SALTS) for value, salt_count in hot_keys},
        spread_by,
    )
