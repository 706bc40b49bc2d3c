"""Null-preserving numeric column expressions."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import isnan, log, nanvl, sqrt, when


def is_positive(value: Column) -> Column:
    """Check for a positive value. False for null and NaN (which Spark ranks above every number)."""
    return value.isNotNull() & (value > 0) & ~isnan(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the range ``[lower, upper]``."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def truncate(value: Column, step: float = 1.0) -> Column:
    """Truncate a double of any magnitude toward zero to a multiple of ``step``."""
    return nanvl(value - value % step, value)


def log_amount(amount: Column) -> Column:
    """Return the natural log of a positive amount, clamping the input to keep the result finite."""
    return log(clamp(amount, sys.float_info.min, sys.float_info.max))


def logit(probability: Column) -> Column:
    """Return the log-odds of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def smoothed_rate(
    successes: Column, trials: Column, prior: Column | float, weight: float
) -> Column:
    """Smooth ``successes / trials`` toward ``prior`` using ``weight`` pseudo-observations."""
    return (successes + weight * prior) / (trials + weight)


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion.

    The lower bound is exactly 0 with no successes, and the upper bound exactly 1 with no failures.
    """
    proportion = successes / trials
    centre = proportion + z * z / (2 * trials)
    margin = z * sqrt((proportion * (1 - proportion) + z * z / (4 * trials)) / trials)
    denominator = 1 + z * z / trials
    return (
        when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )
