"""Exact-size samples that any system can reproduce from the seed.

A sample consists of the rows with the lowest digests of their unique key. Only the cutoff digest is
searched for. Membership is then a row-level predicate, which avoids a full table sort.
"""

from fractions import Fraction
from math import sqrt

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from paystrata.functions.draws import seeded_md5
from paystrata.operators.ranking import top_k

# Initial search margin around the expected cutoff digest, in standard deviations.
SEARCH_DEVIATIONS = 8.0


def sample_rows(
    rows: DataFrame, key: str, sample_size: int, seed: int, purpose: str
) -> DataFrame:
    """Return a small sample of ``sample_size`` rows (all if fewer) with a ``position`` column."""
    sampled = rows.filter(sample_count_condition(rows, key, sample_size, seed, purpose))
    return top_k(sampled, [seeded_md5(seed, purpose, col(key)), key], sample_size)


def sample_count_condition(
    rows: DataFrame, key: str, sample_size: int, seed: int, purpose: str
) -> Column:
    """Return a predicate matching exactly ``sample_size`` rows, or all rows if there are fewer."""
    return _lowest_n_condition(
        rows, _sample_key(key, seed, purpose), sample_size, rows.count()
    )


def sample_fraction_condition(
    rows: DataFrame, key: str, fraction: float, seed: int, purpose: str
) -> Column:
    """Return a predicate matching exactly ``fraction`` of the rows, rounding half to even."""
    total_rows = rows.count()
    return _lowest_n_condition(
        rows,
        _sample_key(key, seed, purpose),
        round(total_rows * Fraction(str(fraction))),
        total_rows,
    )


def _sample_key(key: str, seed: int, purpose: str) -> Column:
    return struct(
        seeded_md5(seed, purpose, col(key)).alias("draw"), col(key).alias("key")
    )


def _select_sample_keys(rows: DataFrame, sample_key: Column) -> DataFrame:
    """Select the sample keys. ``inline`` stops the optimizer from repeating the digest at each use."""
    return rows.select(inline(array(sample_key)))


def _cutoff_condition(sample_key: Column, cutoff: Row, is_tied: bool) -> Column:
    if is_tied:
        raise ValueError(
            f"A sample of an exact size needs unique keys, but {cutoff.key} is repeated"
        )
    return sample_key <= struct(
        lit(cutoff.draw).alias("draw"), lit(cutoff.key).alias("key")
    )


def _lowest_n_condition(
    rows: DataFrame, sample_key: Column, n: int, total_rows: int
) -> Column:
    """Return a predicate matching the ``n`` lowest sample keys.

    Digests are uniform, so the cutoff search starts near ``n / total_rows`` and widens on a miss.
    """
    if not 0 < n < total_rows:
        return lit(n > 0)
    sample_keys = _select_sample_keys(rows, sample_key)
    margin = SEARCH_DEVIATIONS * sqrt(n)
    cutoff = None
    while cutoff is None:
        cutoff = _find_sample_key_at_rank(
            sample_keys, n, (n - margin) / total_rows, (n + margin) / total_rows
        )
        margin *= 4
    return _cutoff_condition(sample_key, cutoff.ticket, is_tied=cutoff.rank > n)


def _find_sample_key_at_rank(
    sample_keys: DataFrame, rank: int, low: float, high: float
) -> Row | None:
    """Find the sample key at ``rank``, or return None if it is outside ``low`` to ``high``.

    The bounds are fractions of the digest range. Keys below ``low`` are only counted. Keys within
    the bounds are sorted, and their number is proportional to the square root of ``rank``.
    """
    key_in_range = when(col("draw") >= _digest_at_fraction(low), struct("draw", "key"))
    return (
        sample_keys.filter(col("draw") <= _digest_at_fraction(high))
        .groupBy(key_in_range.alias("ticket"))
        .count()
        .withColumn("rank", F.sum("count").over(Window.orderBy("ticket")))
        .filter((col("rank") - col("count") < rank) & (col("rank") >= rank))
        .filter(isnotnull("ticket"))
        .first()
    )


def _digest_at_fraction(fraction: float) -> str:
    max_digest = 2**128 - 1
    return f"{min(max(int(fraction * max_digest), 0), max_digest):032x}"
