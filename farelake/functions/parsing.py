"""Strict parsing of CSV strings into typed values.

Spark's casts accept many values that are invalid in a feed (``1d``, ``NaN``, ``2024-3``), so every
parser validates the format first. Parsers never raise: malformed input returns null, and the
``is_*`` predicates distinguish malformed values from missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# The capture groups are the digits before and after the decimal point.
_NUMBER = r"\A *+[+-]?(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE][+-]?\d++)? *+\z"
_SHORT_INTEGER = r"\A-?\d{1,9}\z"
_NONZERO_PREFIX = r"\A[ +\-0.]*+[1-9]"
# Limit significant digits: enough for any 32-bit integer, and within the precision of a double.
_LIMITED_PRECISION_NUMBER = rf"(?!{_NONZERO_PREFIX}[\d.]{{10}}[0.]*+[1-9]){_NUMBER}"
_TIMESTAMP = r"\A *+(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})? *+\z"
_MONTH_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_FALSE = r"(?i)\A *+(?:false|f|no|n|0) *+\z"
_TRUE = r"(?i)\A *+(?:true|t|yes|y|1) *+\z"


def is_not_blank(text: Column) -> Column:
    """Return true if the string contains a non-space character. Never returns null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def parse_double(text: Column) -> Column:
    """Parse an ASCII decimal number with an optional sign and exponent."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer in any decimal notation, such as ``3200``, ``3200.0`` or ``32e2``."""
    value = text.try_cast("double")
    underflows = (value == 0) & text.rlike(_NONZERO_PREFIX)
    is_integer = (
        text.rlike(_LIMITED_PRECISION_NUMBER) & (F.rint(value) == value) & ~underflows
    )
    return F.when(text.rlike(_SHORT_INTEGER) | is_integer, value.try_cast("int"))


def is_unfit_for_int(text: Column) -> Column:
    """Return true if a number is fractional or overflows 32 bits, and null for null input."""
    return text.rlike(_NUMBER) & parse_int(text).isNull()


def is_beyond_int(text: Column) -> Column:
    """Return true if a number is outside the 32-bit range by any amount; null if non-numeric."""
    value = parse_double(text)
    # Compare digit strings when the value rounds to a bound at double precision.
    bound = F.when(value == INT_MAX, str(INT_MAX)).when(value == INT_MIN, str(-INT_MIN))
    digits = F.btrim(F.regexp_replace(text, _NUMBER, "$1$2"), F.lit("0"))
    return ~value.between(INT_MIN, INT_MAX) | (bound.isNotNull() & (digits > bound))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits as ``timestamp_ntz``."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_month_first_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date, with or without leading zeros."""
    iso = F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    return F.when(text.rlike(_MONTH_FIRST_DATE), iso.try_cast("date"))


def parse_bool(text: Column, otherwise: bool | None = True) -> Column:
    """Parse a boolean, ignoring case. Missing or unrecognized values default to ``otherwise``."""
    return (
        F.when(text.rlike(_FALSE), False)
        .when(text.rlike(_TRUE), True)
        .otherwise(otherwise)
    )


PARSERS = {
    "int": parse_int,
    "double": parse_double,
    "boolean": parse_bool,
    "timestamp_ntz": parse_timestamp,
}
