"""The grid radius join equals brute force, including at the poles and across
the antimeridian, and returns each pair once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nearscore.operators.radius_join import CELL, split_hot_cells, radius_join
from tests.geodesic import vincenty_m


def _points(rng, n, centres, spread_deg):
    rows = []
    for i in range(n):
        lat0, lon0 = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-spread_deg, spread_deg)))
        lon = (lon0 + rng.uniform(-spread_deg, spread_deg) * 3 + 540) % 360 - 180
        rows.append((i, "c" + str(centres.index((lat0, lon0)) % 2), lat, lon))
    return rows


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(11)
    centres = [(0.0, 179.999), (89.998, 10.0), (-89.999, 0.0), (43.65, -79.38), (0.0, 0.0)]
    left = _points(rng, 300, centres, 0.01)
    right = _points(rng, 400, centres, 0.01)
    # Odd rows: missing and out-of-range points never pair.
    left += [(1000, "c0", None, 1.0), (1001, "c0", float("nan"), 0.0), (1002, "c0", 95.0, 0.0)]
    right += [(2000, "c0", 0.0, None), (2001, "c1", 0.0, 200.0)]
    ldf = spark.createDataFrame(left, "lid long, city string, latitude double, longitude double")
    rdf = spark.createDataFrame(right, "rid long, city string, rlat double, rlon double")
    for radius, split in ((50.0, None), (500.0, 50_000_000), (500.0, 20), (2000.0, 7)):
        got = radius_join(
            ldf, rdf, radius, on=["city"], indexed_point=("rlat", "rlon"), max_pairs_per_task=split
        ).select("lid", "rid", "distance_m").collect()
        pairs = [(r[0], r[1]) for r in got]
        assert len(pairs) == len(set(pairs))
        want = set()
        for lid, lc, la, lo in left[:300]:
            for rid, rc, ra, ro in right[:400]:
                if lc == rc:
                    d = vincenty_m(la, lo, ra, ro)
                    if d <= radius - 1e-3:
                        want.add((lid, rid))
                    elif d <= radius + 1e-3:
                        pairs = [p for p in pairs if p != (lid, rid)]
        assert want <= set(pairs)
        assert set(pairs) - want == set()
        for r in got:
            assert r[2] <= radius + 1e-3


def test_larger_radius_never_loses_pairs(spark):
    rng = random.Random(3)
    left = _points(rng, 100, [(10.0, 10.0)], 0.02)
    right = _points(rng, 100, [(10.0, 10.0)], 0.02)
    ldf = spark.createDataFrame(left, "lid long, city string, latitude double, longitude double")
    rdf = spark.createDataFrame(right, "rid long, city string, rlat double, rlon double")
    counts = [
        radius_join(ldf, rdf, r, on=["city"], indexed_point=("rlat", "rlon")).count()
        for r in (100.0, 300.0, 900.0)
    ]
    assert counts == sorted(counts) and counts[0] > 0


def test_hot_cells_are_split_on_both_sides(spark):
    # All rows in one cell: many against many, and many against a single one.
    budget = 10_000
    for n_left, n_right in ((2000, 2000), (50_000, 1)):
        ldf = spark.range(n_left).selectExpr("id AS lid", "'c' AS city", "10.0D AS latitude", "10.0D + id * 1e-9D AS longitude")
        rdf = spark.range(n_right).selectExpr("id AS rid", "'c' AS city", "10.0D AS rlat", "10.0D + id * 1e-9D AS rlon")
        cells = [F.lit(0).alias(c) for c in CELL]
        left, right = split_hot_cells(ldf.select("*", *cells), rdf.select("*", *cells), ["city"], budget)
        assert left.count() + right.count() <= 3 * n_left * n_right / budget**0.5 + n_left + n_right
        pairs = left.join(right, ["city", *CELL, "_sp", "_si"]).groupBy("_sp", "_si").count().agg(F.sum("count"), F.max("count")).first()
        assert pairs[0] == n_left * n_right and pairs[1] <= 3 * budget
