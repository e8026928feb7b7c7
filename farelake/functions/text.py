"""String helpers for cleaning keys and normalizing bus body numbers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_key(key: Column) -> Column:
    """Cast a dimension key to a trimmed string, or null if empty. Leading zeros are preserved."""
    return empty_to_null(strip_white_space(key.cast("string")))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def letter_prefix(text: Column) -> Column:
    """Extract the first three ASCII letters found anywhere in the string, in uppercase."""
    return ascii_upper(F.regexp_replace(text, "[^A-Za-z]+", "").substr(1, 3))


def digit_block(text: Column) -> Column:
    """Extract the first three ASCII digits found anywhere in the string, left-padded with zeros."""
    return F.lpad(F.regexp_replace(text, "[^0-9]+", ""), 3, "0")


def normalize_body_number(body: Column) -> Column:
    """Normalize a bus body number: ``qx 7_c`` becomes ``QXC-007`` and null becomes ``-``."""
    return F.coalesce(
        F.concat(letter_prefix(body), F.lit("-"), digit_block(body)), F.lit("-")
    )
