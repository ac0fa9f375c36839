"""Strict numeric parsing and related column helpers.

Spark's built-in casts also accept padding, ``NaN``, ``Infinity`` and suffixes such as ``1d``. In a
feed those values are text, so these parsers return null, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("bigint")


def to_number(text: Column | str) -> Column:
    """Parse a decimal with optional sign and exponent as a double; null on invalid input."""
    return _null_unless_matches(text, _NUMBER_PATTERN).try_cast("double")


def round_half_even(number: Column | str) -> Column:
    """Round to the nearest bigint, with ties to even; null on overflow."""
    rounded = F.rint(number)
    return F.when(rounded < float(2**63), rounded).try_cast("bigint")


def null_if_nan(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def total(column: Column | str) -> Column:
    """Sum a count column as a bigint, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    text = (F.col(text) if isinstance(text, str) else text).cast("string")
    return F.when(text.rlike(pattern), text)
