"""Properties of the score table that hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from nearscore import jobs
from nearscore.plans import scoring
from nearscore.sources import inputs


def _inputs(spark, d):
    return jobs._current(spark, d), jobs._businesses(spark, d), inputs.search_scope(spark, d)


def test_one_row_per_listing_and_offered_category(spark, odd_dir):
    current, businesses, scope = _inputs(spark, odd_dir)
    scores = scoring.score_listings(current, businesses, scope)
    offered = scope.distinct().groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    expected = current.join(offered, "city").agg(F.sum("n")).first()[0]
    assert scores.count() == expected
    assert scores.select("listing_id", "category").distinct().count() == expected
    assert scores.where(F.col("score") < 0).count() == 0


def test_larger_radius_never_lowers_a_score(spark, odd_dir):
    current, businesses, scope = _inputs(spark, odd_dir)
    small = scoring.score_listings(current, businesses, scope, radius_m=300.0)
    large = scoring.score_listings(current, businesses, scope, radius_m=800.0)
    joined = small.alias("s").join(large.alias("l"), ["listing_id", "category"])
    assert joined.count() == small.count()
    assert joined.where(F.col("l.score") < F.col("s.score")).count() == 0
    assert joined.where(F.col("l.score") > F.col("s.score")).count() > 0


def test_partitioning_and_probe_side_change_nothing(spark, odd_dir):
    current, businesses, scope = _inputs(spark, odd_dir)
    base = sorted(map(tuple, scoring.score_listings(current, businesses, scope).collect()))
    shuffled = scoring.score_listings(
        current.repartition(7, "listing_id"), businesses.repartition(3), scope, probe="listings"
    )
    assert sorted(map(tuple, shuffled.collect())) == base


def test_sparse_scores_agree_with_scope_scores(spark, odd_dir):
    current, businesses, scope = _inputs(spark, odd_dir)
    dense = scoring.score_listings(current, businesses, scope).where(F.col("score") > 0)
    sparse = scoring.sparse_scores(current, businesses).join(
        scope.distinct(), ["city", "category"], "left_semi"
    )
    assert sorted(map(tuple, dense.select("listing_id", "city", "category", "score").collect())) == sorted(
        map(tuple, sparse.select("listing_id", "city", "category", "score").collect())
    )


def test_splitting_hot_cells_changes_no_score(spark, odd_dir):
    current, businesses, scope = _inputs(spark, odd_dir)
    base = sorted(map(tuple, scoring.score_listings(current, businesses, scope, max_pairs_per_task=None).collect()))
    split = scoring.score_listings(current, businesses, scope, max_pairs_per_task=3)
    assert sorted(map(tuple, split.collect())) == base
