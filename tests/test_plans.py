"""Physical plan checks: the heavy jobs stay on the JVM, join on keys, and
take top-k per group before the shuffle."""

from __future__ import annotations

from nearscore import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_or_nested_loops(spark, small_dir):
    current = jobs._current(spark, small_dir)
    from nearscore.plans import scoring
    from nearscore.sources import inputs

    scores = scoring.score_listings(current, jobs._businesses(spark, small_dir), inputs.search_scope(spark, small_dir))
    plan = scores._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "HashJoin" in plan


def test_scan_prunes_columns(spark, small_dir):
    from nearscore.plans.listings import current_listings
    from nearscore.sources import inputs

    plan = current_listings(inputs.listing_rows(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "host_id" not in plan and "room_type" not in plan


def test_scoring_scan_reads_only_the_fields_it_needs(spark, small_dir):
    from nearscore.plans import scoring

    plan = _plan(scoring.pair_within_radius(jobs._current(spark, small_dir), jobs._scoring_businesses(spark, small_dir)))
    listing_scan = [line for line in plan.splitlines() if "FileScan" in line and "src_city" in line][0]
    for unused in ("name", "price", "number_of_reviews", "host_id"):
        assert unused + "#" not in listing_scan
