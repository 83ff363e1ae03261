"""Per-key reductions that stay map-side combinable.

Both operators are hash aggregates: each task first reduces its own rows, so
a key repeated millions of times (a hot listing, a line delivered many
times) crosses the shuffle once per task, not once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows that are copies of each other under ``keys``.

    For inputs where rows equal in ``keys`` are identical copies, any row is
    the row.  Without ``columns`` every column is kept exactly as stored.
    With ``columns``, only ``keys + columns`` are kept and copies collapse
    as whole projected rows: a plain hash aggregate (no sort), whose
    grouping treats NaN as equal to NaN and -0.0 as 0.0; use it where the
    values feed computations rather than outputs.
    """
    if columns is None:
        return df.dropDuplicates(list(keys))
    return df.select(*keys, *[c for c in columns if c not in keys]).distinct()


def newest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` tuple for every key.

    This is an upsert that does not depend on arrival order: merging batches
    in any order, or all at once, gives the same rows.  Ties on the whole
    ``order_by`` tuple must be copies.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.struct(*order_by))
    return df.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*")
