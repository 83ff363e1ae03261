"""Category lists of businesses.

A business names its categories in one text field, tokens joined by the two
characters ``", "``.  Splitting is exact: no trimming and no case change, so
``'Pubs'`` and ``' Pubs'`` are different tokens and a repeated token stays
repeated.  A null list has no tokens; an empty list has one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def split_categories(c: Column) -> Column:
    """Array of tokens; null input gives an empty array."""
    # split() takes a regular expression; the separator has no metacharacters.
    return F.coalesce(F.split(c, SEPARATOR, -1), F.array().cast("array<string>"))
