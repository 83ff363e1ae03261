"""The nearest join equals brute force by an independent distance, near and on the far side of the Earth."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nearscore import jobs
from nearscore.functions import geo
from nearscore.operators.nearest_join import nearest_join
from tests.geodesic import vincenty_m

PLACES = [(0.0, 179.999), (89.998, 10.0), (-89.999, 0.0), (43.65, -79.38), (78.2, 15.6)]


def points(rng, n, spread):
    made = []
    for k in range(n):
        lat, lon = rng.choice(PLACES)
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, spread)))
        made.append((k, rng.choice("ab"), lat, (lon + rng.gauss(0, spread) * 3 + 540) % 360 - 180))
    return made


@pytest.mark.parametrize("spread, split", [(0.01, None), (0.2, 20), (20.0, 50_000_000)])
def test_nearest_equals_brute_force(spark, spread, split):
    rng = random.Random(3)
    near = points(rng, 120, spread) + [(1000, "a", None, 1.0), (1001, "a", 95.0, 0.0), (1002, "no such city", 1.0, 1.0)]
    others = [(str(k), city, lat, lon, rng.choice("xyz")) for k, city, lat, lon in points(rng, 200, spread)]
    others += [("nowhere", "a", float("nan"), 0.0, "x"), others[0]]
    found = nearest_join(
        spark.createDataFrame(near, "listing_id long, city string, latitude double, longitude double"),
        spark.createDataFrame(others, "business_id string, city string, latitude double, longitude double, category string"),
        "city", ["category"], "listing_id", "business_id", split,
    )
    rows = {(r["listing_id"], r["category"]): r for r in found.collect()}
    assert len(rows) == found.count() == 360
    place = {b: (lat, lon) for b, _, lat, lon, _ in others}
    for k, city, lat, lon in near[:120]:
        for kind in "xyz":
            best = min(vincenty_m(lat, lon, b[2], b[3]) for b in others if b[1] == city and b[4] == kind and b[2] == b[2])
            row = rows[k, kind]
            assert abs(row["distance_m"] - best) <= max(0.001 * best, 0.001)
            assert vincenty_m(lat, lon, *place[row["business_id"]]) <= best * 1.001 + 0.001


def test_long_distances(spark):
    rng = random.Random(5)
    pairs = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(2000)]
    frame = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    chord = geo.squared_chord(*geo.ecef(F.col("a"), F.col("b")), *geo.ecef(F.col("c"), F.col("d")))
    for r in frame.select("*", geo.long_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), chord).alias("m")).collect():
        if r["m"] < 19_800_000:  # the independent formula fails for points opposite each other
            assert abs(r["m"] / vincenty_m(*r[:4]) - 1) < 1e-4
    poles = frame.limit(1).select(geo.long_distance(F.lit(90.0), F.lit(0.0), F.lit(-90.0), F.lit(0.0), F.lit(1.6e14)))
    assert poles.first()[0] == pytest.approx(20003931.46, rel=1e-4)


def test_listings_that_score_are_near_a_business(spark, small_dir):
    nearest = jobs.nearest_rated_business(spark, small_dir)
    scores = jobs.listing_scores(spark, small_dir)
    both = nearest.join(scores, ["listing_id", "category"]).select("distance_m", "score").collect()
    assert len(both) == scores.count() == nearest.count()
    assert all((r["distance_m"] is not None and r["distance_m"] <= 500.001) == (r["score"] > 0) for r in both)
