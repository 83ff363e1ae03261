"""Business ratings: half-star buckets and the weights a score adds up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score weight of each half-star bucket (twice the rating, truncated):
# 5 stars -> 1000, 4.5 -> 100, 4 -> 10, 3.5 -> 1; every other bucket is 0.
BUCKET_WEIGHTS = {10: 1000, 9: 100, 8: 10, 7: 1}

# Only businesses rated strictly above this take part in a score.
MIN_STARS = 3.0


def rating_bucket(stars: Column) -> Column:
    """Twice the rating truncated toward zero; null for null or NaN."""
    doubled = stars * 2
    return F.when(stars.isNotNull() & ~F.isnan(stars), doubled.try_cast("int"))


def bucket_weight(bucket: Column, weights: dict[int, int] | None = None) -> Column:
    """Weight of a bucket; 0 for unknown and null buckets."""
    weights = BUCKET_WEIGHTS if weights is None else weights
    expr = None
    for b, w in sorted(weights.items(), reverse=True):
        expr = (F.when(bucket == b, F.lit(w)) if expr is None else expr.when(bucket == b, F.lit(w)))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def above_min_stars(stars: Column, min_stars: float = MIN_STARS) -> Column:
    """True when the rating is a number above the threshold (NaN is not)."""
    return (stars > F.lit(min_stars)) & ~F.isnan(stars)
