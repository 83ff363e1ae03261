"""Every job that SQL can describe returns exactly the rows of its DuckDB
reference query, on the small tables and on the tables with odd rows (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from nearscore import jobs
from nearscore.reference_sql import reference_sql
from tests.compare import assert_same_rows

# Jobs whose reference is checked elsewhere: the stream and restart jobs
# need arranged runs, which tests/test_incremental.py sets up itself.
ARRANGED = {"listing_stream_merge", "listing_ingest_resume", "listing_scores_resume", "search_request_stream"}
NAMES = sorted(n for n in reference_sql() if n not in ARRANGED)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_on_small_tables(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), small_dir, reference_sql()[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, reference_sql()[name])


def test_rerun_replaces_tables(spark, small_dir):
    first = sorted(map(tuple, jobs.business_normalisation(spark, small_dir).collect()))
    again = sorted(map(tuple, jobs.business_normalisation(spark, small_dir).collect()))
    assert first == again
    bridge_1 = jobs.category_bridge(spark, small_dir).count()
    assert jobs.category_bridge(spark, small_dir).count() == bridge_1


def test_category_count_estimate_is_close(spark, odd_dir):
    exact = jobs.category_count(spark, odd_dir).first()[0]
    estimate = jobs.category_count_approx(spark, odd_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_dictionary_ids_are_dense(spark, odd_dir):
    ids = sorted(r[0] for r in jobs.category_dictionary(spark, odd_dir).collect())
    assert ids == list(range(len(ids)))


def test_scores_from_normalised_tables_equal_scores_from_raw_rows(spark, odd_dir):
    from nearscore import schemas
    from nearscore.plans import businesses as biz
    from nearscore.plans import scoring
    from nearscore.sources import inputs
    from nearscore.sources.store import TableStore

    store = TableStore.for_inputs(spark, odd_dir, "normalised-scores")
    biz.normalise_businesses(store, inputs.business_rows(spark, odd_dir))
    tokens = scoring.rated_tokens_from_tables(
        store.read(biz.BUSINESSES_TABLE, schemas.BUSINESSES),
        store.read(biz.BRIDGE_TABLE, schemas.CATEGORY_BRIDGE),
        store.read(biz.POINTS_TABLE, schemas.BUSINESS_POINTS),
    )
    current = jobs._current(spark, odd_dir)
    scope = inputs.search_scope(spark, odd_dir)
    from_tables = scoring.score_listings_from_tokens(current, tokens, scope)
    assert_same_rows(from_tables, odd_dir, reference_sql()["listing_scores"])


def test_offered_scope_and_discovery_in_one_call(spark, odd_dir):
    from nearscore.plans import discovery, scoring
    from nearscore.sources import inputs

    scope = scoring.offered_scope(spark, ["A", "B"], ["Pubs", "Shopping", "Italian"])
    assert scope.count() == 6
    one_call = discovery.discover_shared_cities(inputs.catalog_pages(spark, odd_dir), inputs.business_rows(spark, odd_dir))
    assert sorted(one_call.collect()) == sorted(jobs.shared_cities(spark, odd_dir).collect())


def test_partition_replace_rewrites_only_its_partition(spark, small_dir):
    import os

    from nearscore.plans import scoring
    from nearscore.sources.store import TableStore

    jobs.score_partition_replace(spark, small_dir)
    table = TableStore.for_inputs(spark, small_dir, "score_partition_replace").path(scoring.SCORES_TABLE)

    def files():
        out = {}
        for category in os.listdir(table):
            if category.startswith("p_category="):
                for city in os.listdir(os.path.join(table, category)):
                    out[(category, city)] = sorted(os.listdir(os.path.join(table, category, city)))
        return out

    before = files()
    jobs.score_partition_replace(spark, small_dir)
    after = files()
    target = ("p_category=Restaurants", "p_city=Port Alder")
    assert after.keys() == before.keys() and target in after
    assert after[target] != before[target]
    assert all(after[k] == v for k, v in before.items() if k != target)


def test_pair_budget_setting_changes_no_result(spark, small_dir):
    before = sorted(map(tuple, jobs.city_score_summary(spark, small_dir).collect()))
    spark.conf.set(jobs.PAIR_BUDGET_SETTING, "2")
    try:
        split = sorted(map(tuple, jobs.city_score_summary(spark, small_dir).collect()))
        spark.conf.set(jobs.PAIR_BUDGET_SETTING, "0")
        whole = sorted(map(tuple, jobs.city_score_summary(spark, small_dir).collect()))
    finally:
        spark.conf.unset(jobs.PAIR_BUDGET_SETTING)
    assert split == before and whole == before
