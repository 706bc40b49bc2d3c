"""Monetary aggregations that do not depend on summation order.

Amounts are doubles, so the rounding error of a plain sum varies with partitioning. Whole cents are
integers, which doubles add exactly up to 2**53 (about 90 trillion currency units). Unlike a
decimal type, this cannot overflow and preserves any fractional cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide, when


def round_to_cents(amount: Column) -> Column:
    """Convert the amount to the nearest whole number of cents, for ranking and comparison."""
    return rint(amount * 100)


def cents(amount: Column) -> Column:
    """Convert the amount to cents, giving an exact integer if it has at most two decimal places."""
    rounded_cents = round_to_cents(amount)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def money_sum(amount: Column, where: Column | None = None) -> Column:
    """Sum the amounts. Rows that do not match ``where`` contribute 0."""
    value = (
        cents(amount) if where is None else when(where, cents(amount)).otherwise(0.0)
    )
    return F.sum(value) / 100


def weighted_money_sum(amount: Column, weight: Column) -> Column:
    """Sum ``amount * weight``. Rows without a positive weight contribute 0."""
    return F.sum(when(weight > 0, cents(amount) * weight).otherwise(0.0)) / 100


def money_mean(amount: Column) -> Column:
    """Compute the mean amount with a single division of the exact total."""
    return try_divide(F.sum(cents(amount)), count(amount) * 100)
