"""A hand-checkable scoring case.

Listing 1 stands in Toronto at (43.65, -79.38); listing 2 has no latitude.
The businesses below sit at known distances from listing 1, including two
near the 500 m boundary where a spherical (haversine) distance would give
the wrong answer: 499.8 m on the ellipsoid (haversine 500.2 m, kept here)
and 500.5 m (haversine 499.2 m, left out here).  Rows made up for the test.
"""

from __future__ import annotations

from nearscore.plans import scoring

LISTINGS = [(1, "Toronto", 43.65, -79.38), (2, "Toronto", None, -79.38)]

BUSINESSES = [
    # id, city, latitude, longitude, stars, categories
    ("b1", "Toronto", 43.6509, -79.38, 5.0, "Restaurants, Italian"),  # 100 m
    ("b2", "Toronto", 43.65, -79.377521, 4.5, "Restaurants"),  # 200 m
    ("b3", "Toronto", 43.6473, -79.38, 4.0, "Restaurants, Restaurants"),  # 300 m, token twice
    ("b4", "Toronto", 43.65, -79.384958, 3.8, "Restaurants"),  # 400 m, 7.6 truncates to 7
    ("b5", "Toronto", 43.65, -79.38, 3.0, "Restaurants"),  # not above 3
    ("b6", "Toronto", 43.6554, -79.38, 5.0, "Restaurants"),  # 600 m
    ("b7", "TORONTO", 43.65, -79.38, 5.0, "Restaurants"),  # other city text
    ("b8", "Toronto", None, -79.38, 5.0, "Restaurants"),  # no point
    ("b9", "Toronto", 43.65, -79.38, 5.0, None),  # no categories
    ("b10", "Toronto", 43.654498, -79.38, 4.5, "Pubs"),  # 499.8 m
    ("b11", "Toronto", 43.65, -79.373796, 5.0, "Pubs"),  # 500.5 m
]

CATEGORIES = ["Restaurants", "Shopping", "Pubs", "Chinese", "Italian"]


def test_golden_scores(spark):
    listings = spark.createDataFrame(LISTINGS, "listing_id long, city string, latitude double, longitude double")
    businesses = spark.createDataFrame(
        BUSINESSES,
        "business_id string, city string, latitude double, longitude double, stars double, categories string",
    )
    scope = scoring.offered_scope(spark, ["Toronto"], CATEGORIES)
    got = {(r.listing_id, r.category): r.score for r in scoring.score_listings(listings, businesses, scope).collect()}
    assert got == {
        (1, "Restaurants"): 1121,
        (1, "Italian"): 1000,
        (1, "Pubs"): 100,
        (1, "Shopping"): 0,
        (1, "Chinese"): 0,
        **{(2, c): 0 for c in CATEGORIES},
    }


def test_golden_distances(spark):
    listings = spark.createDataFrame(LISTINGS[:1], "listing_id long, city string, latitude double, longitude double")
    businesses = spark.createDataFrame(
        BUSINESSES,
        "business_id string, city string, latitude double, longitude double, stars double, categories string",
    )
    got = {r.business_id: r.distance_m for r in scoring.pair_within_radius(listings, businesses, 1000.0).collect()}
    for business, metres in (("b1", 100), ("b2", 200), ("b3", 300), ("b4", 400), ("b6", 600)):
        assert abs(got[business] - metres) < 1.0
    assert 499.7 < got["b10"] < 500.0
    assert 500.0 < got["b11"] < 500.6
    assert "b7" not in got and "b8" not in got
