"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    format_string,
    lit,
    month,
    raise_error,
    substring_index,
    trunc,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_DATE_WITH_OPTIONAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def timestamp_literal(moment: date) -> Column:
    """Convert a date or naive ``datetime`` to a ``timestamp_ntz`` literal.

    Using ``lit`` directly would attach the local time zone.
    """
    return lit(moment.isoformat()).cast("timestamp_ntz")


def read_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss``, returning null for anything else."""
    return when(text.rlike(_DATE_WITH_OPTIONAL_TIME), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column, record_label: Column) -> Column:
    """Parse like ``read_timestamp``, but fail on invalid text, reporting ``record_label``."""
    error_message = format_string(
        "'%s' in a record of %s is not a date", text, record_label
    )
    return coalesce(
        read_timestamp(text), when(text.isNotNull(), raise_error(error_message))
    )


def epoch_seconds(moment: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (moment - timestamp_literal(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of ``epoch_seconds``."""
    return add_seconds(timestamp_literal(_EPOCH), seconds)


def add_seconds(moment: Column, seconds: Column) -> Column:
    """Add seconds to a ``timestamp_ntz``, without daylight saving adjustments."""
    return moment + lit(timedelta(seconds=1)) * seconds


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / HOUR


def days_between(start: Column, end: Column) -> Column:
    """Return calendar days from ``start`` to ``end``: 23:50 to 00:10 the next day counts as 1."""
    return datediff(end.cast("date"), start.cast("date"))


def month_start(moment: Column) -> Column:
    """Return the first day of the month."""
    return trunc(moment.cast("date"), "month")


def month_index(moment: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(moment) * 12 + month(moment)


def format_day(moment: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return moment.cast("date").cast("string")


def format_month(moment: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring_index(format_day(moment), "-", 2)
