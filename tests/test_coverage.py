"""Price summaries, coverage, and searches over stored tables, against rows worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from nearscore import jobs, schemas
from nearscore.plans import listings


def test_stored_search_equals_the_rankings_and_reads_one_part(spark, small_dir):
    jobs.listing_scores(spark, small_dir)
    jobs.listing_snapshot_merge(spark, small_dir)
    found = jobs.stored_score_search(spark, small_dir)
    plan = found._jdf.queryExecution().toString()
    assert "(p_category" in plan.split("PartitionFilters")[1] and "listing_rows" not in plan
    ranked = jobs.top_listings_all(spark, small_dir).where("city = 'Vellmont' and category = 'Shopping'")
    expected = sorted((r["rank"], r["listing_id"], r["score"]) for r in ranked.collect())
    assert expected and sorted((r["rank"], r["listing_id"], r["score"]) for r in found.collect()) == expected


def test_chosen_cities_score_as_offered_ones(spark, odd_dir):
    offered = jobs.listing_scores(spark, odd_dir)
    cities = tuple(r[0] for r in offered.select("city").distinct().collect())
    chosen = jobs.chosen_city_scores(spark, odd_dir, cities=cities).select(*offered.columns)
    assert offered.subtract(chosen).count() == 0 and offered.count() > 0


def test_spelling_gaps_of_the_input_tables(spark, odd_dir):
    assert jobs.city_spelling_gaps(spark, odd_dir).count() > 0


def test_rankings_of_discovered_cities(spark, small_dir):
    found = jobs.discovered_city_rankings(spark, small_dir)
    shared = {r[0] for r in jobs.shared_cities(spark, small_dir).collect()}
    cities = {r[0] for r in found.select("city").distinct().collect()}
    assert cities and {c.lower() for c in cities} <= shared
    names = ["city", "category", "rank", "listing_id", "score"]
    offered = jobs.top_listings_all(spark, small_dir).where(F.col("city").isin(*cities)).select(*names)
    assert offered.count() == offered.intersect(found.select(*names)).count()


def test_listing_history(spark):
    def line(listing, day, price, loaded=1, city="A"):
        fields = {"id": listing, "name": "n", "price": price, "src_city": city, "src_date": date(2026, day, 1), "loaded_at": datetime(2026, day, loaded)}
        return tuple(fields.get(c) for c in schemas.LISTING_ROWS.fieldNames())

    # Listing 1 changes its price in month 3 and is missing in month 4; listing 2 is gone after month 1.
    rows = [line("1", m, p) for m, p in ((1, "5"), (2, "5"), (3, "6"), (5, "6"))] + [line("2", 1, None), line("3", 4, "1"), line("3", 4, "2", 9), line("3", 4, "1")]
    found = listings.listing_history(spark.createDataFrame(rows, schemas.LISTING_ROWS).repartition(3))
    found = sorted((r["listing_id"], r["price"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month) for r in found.collect())
    assert found == [(1, 5, 1, 3), (1, 6, 3, 4), (1, 6, 5, None), (2, None, 1, 2), (3, 2, 4, 5)]
