"""Locale-independent display formatting that rounds half to even and preserves nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, format_number, lit, replace

from paystrata.functions.dates import format_day
from paystrata.functions.numbers import truncate


def as_count(value: Column) -> Column:
    """Format as an integer with thousands separators, e.g. ``12,345``."""
    return format_number(value, 0)


def as_whole(value: Column, unit: str = "") -> Column:
    """Format as an integer with an optional unit, e.g. ``1204`` or ``38%``."""
    return _format_with_unit(value, 0, unit)


def format_plain_number(value: Column) -> Column:
    """Format with all digits and no scientific notation, e.g. ``6686254262.17``."""
    return call_function("format_number", value, lit("0.0" + "#" * 30))


def as_truncated(value: Column) -> Column:
    """Truncate toward zero and format as a count, e.g. ``1,204`` for 1204.9."""
    return as_count(truncate(value))


def as_money(value: Column) -> Column:
    """Format as whole dollars, e.g. ``$12,345``."""
    return concat(lit("$"), as_count(value))


def as_percent(rate: Column) -> Column:
    """Format a rate as a percentage, e.g. ``81.4%`` for 0.814."""
    return _format_with_unit(rate * 100, 1, "%")


def as_milliseconds(value: Column) -> Column:
    """Format as whole milliseconds, e.g. ``1204 ms``."""
    return _format_with_unit(value, 0, " ms")


def as_ratio(value: Column) -> Column:
    """Format as a ratio with one decimal place, e.g. ``3.1×``."""
    return _format_with_unit(value, 1, "×")


def format_period(start: Column, end: Column) -> Column:
    """Format a date range, e.g. ``2024-02-03 → 2025-01-09``."""
    return concat(format_day(start), lit(" → "), format_day(end))


def _format_with_unit(value: Column, decimals: int, unit: str) -> Column:
    return concat(replace(format_number(value, decimals), lit(",")), lit(unit))
