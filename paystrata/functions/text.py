"""Text normalization, casing, ids and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    substr,
    transform,
    upper,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def normalize(text: Column) -> Column:
    """Lower-case the text and trim leading and trailing Unicode whitespace."""
    return btrim(lower(text), lit(WHITE_SPACE))


def capitalize(text: Column) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``bank_transfer`` becomes ``Bank_Transfer``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """Build an id from a prefix and a number zero-padded to ``width``, without truncating it."""
    digits = number.cast("string")
    return concat(lit(prefix), repeat(lit("0"), width - length(digits)), digits)


def read_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    A plain cast would also accept values such as ``1d`` or ``inf``.
    """
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
