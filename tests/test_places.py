"""Searches around a point read few of the stored files and find every listing near enough."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nearscore import schemas
from nearscore.functions import geo
from nearscore.plans import places
from nearscore.sources.store import TableStore
from tests.geodesic import vincenty_m

PLACES = [("line", 0.0, 180.0), ("pole", 90.0, 0.0), ("town", 47.0, 8.0), ("sea", -40.0, -30.0)]


def test_search_equals_brute_force_and_skips_files(spark, tmp_path):
    rng = random.Random(4)
    rows = [(k, "c", f"n{k}", lat, lon) for k, (lat, lon) in enumerate(
        (max(-90.0, min(90.0, lat + rng.gauss(0, 0.01))), (lon + rng.gauss(0, 0.01) + 540) % 360 - 180)
        for _, lat, lon in rng.choices([*PLACES[:3], ("far", 10.0, 20.0), ("near the town", 47.2, 8.0)], k=3000)
    )]
    rows += [(9000, "c", "nowhere", None, 1.0), (9001, "c", "", 47.0, 8.0)]
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CURRENT_LISTINGS.fields[5:]]
    listings = spark.createDataFrame(rows, "listing_id long, city string, name string, latitude double, longitude double").select("*", *blank)
    store = TableStore(spark, str(tmp_path))
    places.write_by_place(store, listings)
    found = {(r["place"], r["listing_id"]): r["distance_m"] for r in places.search_places(store, PLACES).collect()}
    expected = {(p, k): d for p, lat, lon in PLACES for k, _, _, a, b in rows if a is not None and (d := vincenty_m(lat, lon, a, b)) <= 500}
    assert found.keys() == expected.keys() and all(abs(found[k] - d) < 0.001 for k, d in expected.items())

    # One place: only folders around it are listed, and statistics rule out files within them.
    town = spark.range(1).select(*geo.ecef(F.lit(47.0), F.lit(8.0))).first()
    near = places.listings_around(store, [tuple(town)], 500.0)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "p_area" in plan.split("PartitionFilters")[1] and "IsNotNull(x)" in plan.split("PushedFilters")[1]
    names = lambda df: {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert len(names(near)) < len(names(spark.read.parquet(store.path(places.PLACED_TABLE)))) / 3
