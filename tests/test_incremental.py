"""Restartable loads and scoring runs, and the two streams, each stopped part
way and run again, end with the same tables as one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from nearscore import jobs
from nearscore.plans import listings as listing_plans
from nearscore.plans import resumable, scoring
from nearscore.plans.businesses import distinct_businesses
from nearscore.reference_sql import reference_sql
from nearscore.sources import inputs
from nearscore.sources.store import TableStore
from nearscore.streaming.listings import run_listing_stream
from nearscore.streaming.requests import run_request_stream
from tests.compare import assert_same_rows


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="nearscore-run-"))


def test_listing_load_resumes_after_stop_and_partial_write(spark, odd_dir):
    store = _store(spark)
    rows = inputs.listing_rows(spark, odd_dir)
    resumable.load_listings_resumable(store, rows, cities_per_batch=3, max_batches=2)
    # A run that wrote a city but stopped before recording it.
    city = rows.select("src_city").distinct().orderBy(F.col("src_city").desc()).first()[0]
    listing_plans.write_listings(store, listing_plans.city_listings(rows, city))
    table = resumable.load_listings_resumable(store, rows, cities_per_batch=4)
    assert_same_rows(table, odd_dir, reference_sql()["listing_ingest"])
    # Nothing left to do: running again changes nothing.
    again = resumable.load_listings_resumable(store, rows)
    assert again.count() == rows.count()


def test_scoring_resumes_after_stop_and_partial_write(spark, odd_dir):
    store = _store(spark)
    current = listing_plans.current_listings(inputs.listing_rows(spark, odd_dir))
    businesses = distinct_businesses(inputs.business_rows(spark, odd_dir))
    scope = inputs.search_scope(spark, odd_dir)
    resumable.score_resumable(store, current, businesses, scope, pairs_per_batch=7, max_batches=1)
    pair = scope.orderBy(F.col("city").desc(), F.col("category").desc()).limit(1)
    scoring.write_scores(store, scoring.score_listings(current, businesses, pair))
    table = resumable.score_resumable(store, current, businesses, scope, pairs_per_batch=10)
    assert_same_rows(table, odd_dir, reference_sql()["listing_scores"])


def test_snapshot_merge_in_any_order(spark, odd_dir):
    store = _store(spark)
    rows = inputs.listing_rows(spark, odd_dir)
    newest_first = rows.where(F.col("src_date") >= F.lit("2026-01-01"))
    rest = rows.where(F.col("src_date") < F.lit("2026-01-01"))
    listing_plans.merge_current_listings(store, newest_first)
    merged = listing_plans.merge_current_listings(store, rows)
    expected = reference_sql()["listing_snapshot_merge"]
    assert_same_rows(merged.drop("loaded_at"), odd_dir, expected)
    assert rest.count() > 0


def test_listing_stream_with_restart(spark, odd_dir):
    store = _store(spark)
    rows = inputs.listing_rows(spark, odd_dir)
    landing = os.path.join(store.root, "landing")
    checkpoint = os.path.join(store.root, "checkpoint")
    # Files landing in two waves, the newer snapshots first.
    rows.where(F.col("src_date") >= F.lit("2025-10-01")).repartition(2).write.parquet(landing, mode="append")
    run_listing_stream(spark, landing, store, checkpoint)
    rows.where(F.col("src_date") < F.lit("2025-10-01")).repartition(2).write.parquet(landing, mode="append")
    current = run_listing_stream(spark, landing, store, checkpoint)
    assert_same_rows(current.drop("loaded_at"), odd_dir, reference_sql()["listing_snapshot_merge"])
    # A restart with nothing new leaves the table as it is.
    assert run_listing_stream(spark, landing, store, checkpoint).count() == current.count()


def test_request_stream_answers_each_request_once(spark, odd_dir):
    store = _store(spark)
    ranked = jobs.top_listings_all(spark, odd_dir)
    rows = inputs.search_requests(spark, odd_dir)
    landing = os.path.join(store.root, "landing")
    checkpoint = os.path.join(store.root, "checkpoint")
    # The log lands in two overlapping waves: some requests are logged again.
    rows.where(F.col("requested_at") < F.lit("2026-04-01")).repartition(2).write.parquet(landing, mode="append")
    run_request_stream(spark, landing, ranked, store, checkpoint)
    rows.where(F.col("requested_at") >= F.lit("2026-03-25")).repartition(3).write.parquet(landing, mode="append")
    answers = run_request_stream(spark, landing, ranked, store, checkpoint)
    assert_same_rows(answers, odd_dir, reference_sql()["search_request_answers"])


def test_stopped_merge_is_finished_by_the_next(spark, odd_dir, monkeypatch):
    store = _store(spark)
    rows = inputs.listing_rows(spark, odd_dir)
    early = rows.where(F.col("src_date") < F.lit("2025-09-01"))
    listing_plans.merge_current_listings(store, early.where(F.col("src_city") != F.lit("Vellmont")))
    before = listing_plans.read_current(store).count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            listing_plans.merge_current_listings(store, early.where(F.col("src_city") == F.lit("Vellmont")))
    # The next caller passes only new files; nothing stored before, or prepared, is lost.
    listing_plans.merge_current_listings(store, rows.where(F.col("src_date") >= F.lit("2025-09-01")))
    merged = listing_plans.read_current(store)
    assert merged.count() > before
    assert_same_rows(merged.drop("loaded_at"), odd_dir, reference_sql()["listing_snapshot_merge"])
    # The stopped merge is closed: nothing is published again.
    with monkeypatch.context() as patched:
        patched.setattr(store, "replace_partitions", stop)
        listing_plans._finish_stopped_merges(store)


def test_emptied_partitions_return_nothing(spark):
    store = _store(spark)
    rows = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "city string, n int")
    store.replace_partitions(rows, "t", ["city"])
    store.replace_partitions(rows.where("city = 'B'"), "t", ["city"], emptied=rows.where("city is not null"))
    assert sorted(r["n"] for r in store.read("t", rows.schema, ["city"]).collect()) == [2, 3]
    assert store.read("t", rows.schema, ["city"], {"city": "A"}).count() == 0


def test_newer_inputs_are_scored_again(spark, odd_dir):
    store = _store(spark)
    scope = inputs.search_scope(spark, odd_dir)
    businesses = distinct_businesses(inputs.business_rows(spark, odd_dir))
    current = listing_plans.current_listings(inputs.listing_rows(spark, odd_dir))
    resumable.score_resumable(store, current.where("listing_id % 2 = 0"), businesses, scope)
    table = resumable.score_resumable(store, current, businesses, scope)
    assert_same_rows(table, odd_dir, reference_sql()["listing_scores"])


def test_snapshot_merge_rewrites_only_touched_cities(spark, odd_dir):
    store = _store(spark)
    rows = inputs.listing_rows(spark, odd_dir)
    listing_plans.merge_current_listings(store, rows.where(F.col("src_city") != F.lit("Vellmont")))
    table_dir = store.path(listing_plans.CURRENT_TABLE)
    before = {f: os.listdir(os.path.join(table_dir, f)) for f in os.listdir(table_dir) if f.startswith("p_city=")}
    merged = listing_plans.merge_current_listings(store, rows)
    after = {f: os.listdir(os.path.join(table_dir, f)) for f in os.listdir(table_dir) if f.startswith("p_city=")}
    assert "p_city=Vellmont" in after and "p_city=Vellmont" not in before
    assert all(after[f] == files for f, files in before.items())
    assert_same_rows(merged.drop("loaded_at"), odd_dir, reference_sql()["listing_snapshot_merge"])


def test_merge_handles_a_listing_that_changes_city(spark):
    from nearscore import schemas

    store = _store(spark)
    cols = schemas.CURRENT_LISTINGS.fieldNames()

    def rows(data):
        return spark.createDataFrame(data, schemas.CURRENT_LISTINGS).select(*cols)

    # Listings made up for the test: listing 2 is the only one in city B and
    # moves to city C in a later snapshot; listing 1 stays in A.
    first = rows([
        (1, "A", "one", 1.0, 1.0, 10, 1, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)),
        (2, "B", "two", 2.0, 2.0, 20, 2, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)),
    ])
    listing_plans.upsert_current(store, first)
    later = rows([(2, "C", "two moved", 3.0, 3.0, 30, 3, dt.date(2025, 2, 1), dt.datetime(2025, 2, 2))])
    listing_plans.upsert_current(store, later)
    stale = rows([(2, "B", "two old", 2.0, 2.0, 20, 2, dt.date(2024, 12, 1), dt.datetime(2025, 3, 1))])
    listing_plans.upsert_current(store, stale)
    got = sorted((r.listing_id, r.city, r.name) for r in listing_plans.read_current(store).collect())
    assert got == [(1, "A", "one"), (2, "C", "two moved")]


def test_replayed_request_batch_adds_nothing(spark, odd_dir):
    from nearscore.streaming.requests import append_answers, read_answers

    store = _store(spark)
    ranked = jobs.top_listings_all(spark, odd_dir)
    batch = inputs.search_requests(spark, odd_dir).where(F.col("requested_at") < F.lit("2026-02-01"))
    append_answers(store, batch, ranked)
    first = sorted(map(tuple, read_answers(store).collect()), key=str)
    # The same micro-batch again, as after a restart that lost its commit.
    append_answers(store, batch, ranked)
    assert sorted(map(tuple, read_answers(store).collect()), key=str) == first
    assert len(first) > 0


def test_merge_result_does_not_depend_on_file_order(spark, small_dir):
    rows = inputs.listing_rows(spark, small_dir)
    expected = sorted(map(tuple, listing_plans.current_listings(rows).collect()), key=str)
    for seed in (1, 2):
        store = _store(spark)
        # Files go into three deliveries in an order set by the seed.
        group = F.pmod(F.xxhash64(F.lit(seed), "src_city", "src_date", "loaded_at"), F.lit(3))
        for g in (2, 0, 1):
            listing_plans.merge_current_listings(store, rows.where(group == g))
        got = sorted(map(tuple, listing_plans.read_current(store).collect()), key=str)
        assert got == expected
