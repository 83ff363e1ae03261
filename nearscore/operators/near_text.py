"""Texts that are a few edits apart, without comparing all pairs.

A text cut into three pieces keeps at least one of them whole through two edits, shifted by
two characters at most.  So the pieces of one side are joined with the stretches of the other where
they could lie, whatever the length of the texts, and only pairs that share a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _piece(length: Column, k: Column) -> tuple[Column, Column]:
    """Where piece ``k`` of a text of some length begins (from 0), and how long it is."""
    long = [F.floor((length + n) / (EDITS + 1)) for n in range(EDITS + 1)]
    before = F.when(k == 0, F.lit(0)).when(k == 1, long[0]).otherwise(long[0] + long[1])
    return before.cast("int"), F.floor((length + k) / (EDITS + 1)).cast("int")


def near_texts(left: DataFrame, right: DataFrame, left_text: str, right_text: str) -> DataFrame:
    """Each pair of distinct ``left_text`` and ``right_text`` at most two edits apart, with their ``edits``.

    An edit inserts, deletes or replaces one character.  Null texts match nothing.
    """
    numbers = lambda low, high: F.explode(F.array(*map(F.lit, range(low, high))))
    size = F.col("_size")
    whole = left.select(left_text).distinct().select(left_text, F.length(left_text).alias("_size"), numbers(0, EDITS + 1).alias("_k"))
    start, length = _piece(size, F.col("_k"))
    pieces = whole.select(left_text, "_size", "_k", F.substring(left_text, start + 1, length).alias("_piece"))
    own = F.length(right_text)
    probe = right.select(right_text).distinct().select(right_text, numbers(-EDITS, EDITS + 1).alias("_longer"))
    probe = probe.select(right_text, (own + F.col("_longer")).alias("_size"), numbers(0, EDITS + 1).alias("_k")).where("_size >= 0")
    probe = probe.select("*", numbers(-EDITS, EDITS + 1).alias("_shift"))
    start, length = _piece(size, F.col("_k"))
    start = start + F.col("_shift")
    probe = probe.where((start >= 0) & (start + length <= own)).select(
        right_text, "_size", "_k", F.substring(right_text, start + 1, length).alias("_piece")
    )
    pairs = pieces.join(probe.distinct(), ["_size", "_k", "_piece"]).select(left_text, right_text).distinct()
    return pairs.withColumn("edits", F.levenshtein(left_text, right_text)).where(F.col("edits") <= EDITS)
