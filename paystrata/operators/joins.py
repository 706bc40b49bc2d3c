"""Null-safe many-to-one joins that spread hot keys across tasks.

Skew is handled in two ways. Keys that the caller passes as ``hot`` are salted. Other oversized
partitions are left to adaptive query execution (AQE), which splits them only if both sides come
directly from a shuffle and no downstream step relies on the join's partitioning. A regular join
next to a deduplication or aggregation on the same key would share their partitioning and lose AQE
skew handling; a null-safe join is partitioned on its own key expressions, so it keeps it.

Parent tables grow with the data, so broadcasting them is never forced: Spark decides by size.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from paystrata.operators.lookups import split_by_key_bitmap
from paystrata.operators.skew import SALT, HotKeys
from paystrata.sources.parquet import materialize
from paystrata.tuning import fits_broadcast, is_large

ORPHAN_COLUMN = "_orphan"


def parent_key(key: str) -> str:
    """Return the column name that ``join_parent_keep_keys`` gives the parent's join key."""
    return f"_parent_{key}"


def join_parent_keep_keys(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on null-safe key equality and the extra condition ``also``, keeping both sides' keys."""
    if hot:
        salted = join_parent_keep_keys(
            hot.scatter(child), hot.replicate(parent), [*keys, SALT], how, also
        )
        return salted.drop(SALT, parent_key(SALT))
    keys_match = expr(" AND ".join(f"`{key}` <=> `{parent_key(key)}`" for key in keys))
    renamed = parent.withColumnsRenamed({key: parent_key(key) for key in keys})
    return child.join(renamed, keys_match if also is None else keys_match & also, how)


def join_parent(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a null-safe join to a parent table with one row, or very few, per key."""
    return join_parent_keep_keys(child, parent, keys, how, also, hot).drop(
        *map(parent_key, keys)
    )


def inner_join_parent(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    hot: HotKeys | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner join on a key already checked by ``find_hot_keys``. Null keys never match.

    Without hot keys, no skew handling is needed and either side's existing partitioning is reused.
    ``num_partitions`` fixes the task count, in which case only salting keeps the tasks balanced.
    Salted rows then keep their ``_salt``, so that grouping by key and salt needs no shuffle.
    """
    child = child.filter(isnotnull(key)).drop(SALT)
    if not num_partitions or fits_broadcast(parent):
        return (
            join_parent(child, parent, [key], hot=hot)
            if hot
            else child.join(parent, key)
        )
    if not hot:
        return child.repartition(num_partitions, key).join(parent, key)
    salted = hot.scatter(child).repartition(num_partitions, key, SALT)
    return salted.join(hot.replicate(parent), [key, SALT])


def drop_unmatched_hot_keys(
    child: DataFrame, parent: DataFrame, hot: HotKeys | None
) -> tuple[DataFrame, HotKeys | None]:
    """Drop unmatched hot keys before ``inner_join_parent``; return the remaining rows and hot keys.

    A placeholder is often the only hot key, and salting for it would shuffle the parent again.
    """
    if not hot:
        return child, None
    matched_keys = _find_existing_keys(parent, hot.key, hot.salts) - {None}
    filtered = child.filter(
        ~_null_safe_isin(hot.key, set(hot.salts) - matched_keys).eqNullSafe(True)
    )
    salts = {
        value: count for value, count in hot.salts.items() if value in matched_keys
    }
    return filtered, HotKeys(hot.key, salts, hot.spread_by) if salts else None


def semi_join_stored_parent(
    child: DataFrame, parent: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Like ``semi_join_parent``, but avoid shuffling a parent partitioned or bucketed by the key.

    Null and hot keys are looked up eagerly instead, so their rows bypass the join.
    """
    bypass_keys = {None, *(hot.salts if hot else ())}
    joined = child.filter(~_null_safe_isin(key, bypass_keys)).join(
        parent.select(key), key, "left_semi"
    )
    return child.filter(
        _null_safe_isin(key, _find_existing_keys(parent, key, bypass_keys))
    ).unionByName(joined)


def flag_orphans(
    child: DataFrame,
    child_source: DataFrame,
    parent: DataFrame,
    key: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean ``_orphan`` column that is true where the key is missing from ``parent``.

    ``child_source`` is a materialized upstream stage of ``child`` containing all its keys, and is
    used to compute the orphan keys first. These are usually small enough to broadcast, which avoids
    shuffling ``child``. Otherwise, only the rows that may have an orphan key are shuffled.
    """
    orphan_keys = materialize(
        anti_join_parent(child_source.select(key).distinct(), parent, key), "orphans"
    )
    orphan_flags = orphan_keys.withColumn(ORPHAN_COLUMN, lit(True))

    def add_orphan_flag(df: DataFrame) -> DataFrame:
        joined = join_parent(df, orphan_flags, [key], "left", hot=hot)
        return joined.withColumn(ORPHAN_COLUMN, isnotnull(ORPHAN_COLUMN))

    if fits_broadcast(orphan_flags) or not is_large(child_source):
        return add_orphan_flag(child)
    candidates, matched = split_by_key_bitmap(child, orphan_keys, [key])
    return add_orphan_flag(candidates).unionByName(
        matched.withColumn(ORPHAN_COLUMN, lit(False))
    )


def semi_join_parent(
    child: DataFrame, parent: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the child rows whose key exists in ``parent``, which may contain duplicate keys."""
    return join_parent(
        child, parent.select(key).distinct(), [key], "left_semi", hot=hot
    )


def anti_join_parent(
    child: DataFrame, parent: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the child rows whose key does not exist in ``parent``."""
    return join_parent(
        child, parent.select(key).distinct(), [key], "left_anti", hot=hot
    )


def flag_parent_exists(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true where the key exists in ``parent``."""
    parent_keys = parent.select(key).distinct().withColumn(flag_col, lit(True))
    return join_parent(child, parent_keys, [key], "left", hot=hot).withColumn(
        flag_col, isnotnull(flag_col)
    )


def _null_safe_isin(key: str, values: Collection) -> Column:
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | isnull(key) if None in values else in_values


def _find_existing_keys(parent: DataFrame, key: str, values: Collection) -> set:
    matches = parent.filter(_null_safe_isin(key, values)).select(key).distinct()
    return {value for (value,) in matches.collect()}
