"""Typed reading of text fields from listing files.

Listing files arrive with every field as text.  These expressions turn the
text into numbers without ever raising, so that one bad value never fails a
load under ANSI mode: anything that is not a plain number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or scientific notation: optional sign, digits with an
# optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An integer or a decimal to be truncated: optional sign, digits, optional
# point and digits, with at least one digit overall.
INTEGER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


# White space removed around numbers: blank, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_space(c: Column) -> Column:
    """Remove white space (blank, tab, line breaks, form feed) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def decimal_text_to_double(c: Column) -> Column:
    """Read trimmed decimal or scientific text as a double, else null.

    Empty text, ``n/a``, comma decimals, ``NaN`` and ``Infinity`` all give
    null.  No range check is made.
    """
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def integer_text_to_int(c: Column) -> Column:
    """Read trimmed integer text as an INT, truncating any fraction toward zero.

    ``'85.9'`` gives 85, ``'-0.5'`` gives 0, ``'5.'`` gives 5 and ``'+5'``
    gives 5.  Currency signs, thousands separators, exponents, ``NaN`` and
    values outside the 32-bit range give null.
    """
    t = strip_space(c)
    # Sign and whole digits; the fraction, if any, is dropped (truncation).
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    value = F.when(whole.rlike("[0-9]"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(t.rlike(INTEGER_TEXT) & value.between(INT_MIN, INT_MAX), value.cast("int"))


def content_hash(columns: list[str]) -> Column:
    """A 64-bit hash of the columns' texts that tells null from empty text."""
    return F.xxhash64(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in columns])
