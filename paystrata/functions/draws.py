"""Seeded random draws that are functions of a row's key.

Unlike ``rand``, a draw is the same under any partitioning and when a task is run again. Draws for
different ``purpose`` texts are independent of each other.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    cos,
    floor,
    get,
    lit,
    log,
    md5,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)


def seeded_md5(seed: int, purpose: str, key: Column) -> Column:
    """The hexadecimal MD5 of ``seed:purpose:key``, a draw that any other system can repeat."""
    return md5(concat(lit(f"{seed}:{purpose}:"), key.cast("string")))


def random_uniform(seed: int, purpose: str, key: Column) -> Column:
    """A double in [0, 1), much cheaper than ``digest``."""
    return shiftrightunsigned(xxhash64(key, lit(f"{seed}:{purpose}")), 11) / float(
        2**53
    )


def random_int(seed: int, purpose: str, key: Column, below: int) -> Column:
    """A whole number from 0 up to, but not including, ``below``."""
    return floor(random_uniform(seed, purpose, key) * below)


def normal(seed: int, purpose: str, key: Column) -> Column:
    """A standard normal value, by the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - random_uniform(seed, f"{purpose}:radius", key)))
    return radius * cos(math.tau * random_uniform(seed, f"{purpose}:angle", key))


def choice(
    seed: int, purpose: str, key: Column, options: Sequence[str | Column]
) -> Column:
    """One of the options, all equally likely."""
    return get(array(*map(lit, options)), random_int(seed, purpose, key, len(options)))


def weighted_choice(seed: int, purpose: str, key: Column, weights: Mapping) -> Column:
    """One of the mapping's keys, with a chance proportional to its weight."""
    point = random_uniform(seed, purpose, key) * sum(weights.values())
    *leading, last = zip(weights, accumulate(weights.values()))
    return coalesce(
        *(when(point < bound, option) for option, bound in leading), lit(last[0])
    )
