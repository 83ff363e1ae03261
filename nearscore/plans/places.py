"""Listings stored by where they are, for searches around a point anywhere.

Tables partitioned by city serve searches that name a city.  A search around a point may touch several cities
or none, so here the folders are areas of 64 km, and within an area neighbours share files: rows
follow a space-filling curve.  A search names the few areas it touches, and within them the statistics
of each file tell whether it can hold a listing near enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from nearscore import schemas
from nearscore.functions import geo
from nearscore.operators.radius_join import radius_join, with_cartesian
from nearscore.plans.scoring import RADIUS_M
from nearscore.sources.store import TableStore

PLACED_TABLE = "listings_by_place"
AREA_M = 65_536
# The curve runs through cells of 512 m.
_CELLS = 128
_AXES = ("x", "y", "z")
PLACED = StructType([*schemas.CURRENT_LISTINGS.fields, StructField("area", StringType()), *(StructField(a, DoubleType()) for a in _AXES)])


def _curve() -> Column:
    """The place of a listing's cell on a curve that takes one bit of each axis in turn."""
    cells = [F.floor(F.pmod(F.col(a), F.lit(float(AREA_M))) / (AREA_M / _CELLS)).cast("int") for a in _AXES]
    bits = range(_CELLS.bit_length() - 1)
    return sum((F.shiftleft(F.shiftright(c, b).bitwiseAND(F.lit(1)), 3 * b + k) for b in bits for k, c in enumerate(cells)), F.lit(0))


def write_by_place(store: TableStore, listings: DataFrame) -> None:
    """Store all located listings by area and, within it, along the curve."""
    placed = with_cartesian(listings, "latitude", "longitude", "")
    placed = placed.withColumn("area", F.concat_ws("_", *[F.floor(F.col(a) / AREA_M).cast("string") for a in _AXES]))
    ordered = placed.withColumn("_curve", _curve()).repartitionByRange("area", "_curve").sortWithinPartitions("area", "_curve")
    store.replace_all_partitions(ordered.select(*PLACED.fieldNames()), PLACED_TABLE, ["area"])


def listings_around(store: TableStore, points: Sequence[tuple[float, float, float]], radius_m: float) -> DataFrame:
    """The stored listings in boxes around some points (Earth-centred, metres): all that are near, and few others."""
    areas, boxes = set(), []
    for point in points:
        spans = [(c - radius_m, c + radius_m) for c in point]
        corners = [{int(end // AREA_M) for end in span} for span in spans]
        areas |= {f"{x}_{y}_{z}" for x in corners[0] for y in corners[1] for z in corners[2]}
        boxes.append(reduce(lambda a, b: a & b, [F.col(a).between(*span) for a, span in zip(_AXES, spans)]))
    return store.read(PLACED_TABLE, PLACED, ["area"], {"area": sorted(areas)}).where(reduce(or_, boxes, F.lit(False)))


def search_places(store: TableStore, places: Sequence[tuple[str, float, float]], radius_m: float = RADIUS_M) -> DataFrame:
    """The listings at most ``radius_m`` from each place (name, latitude, longitude), whatever their city."""
    given = store.spark.createDataFrame(list(places), "place string, p_lat double, p_lon double")
    points = given.select(*geo.ecef(F.col("p_lat"), F.col("p_lon"))).collect()  # as many as the search names
    near = listings_around(store, [tuple(p) for p in points], radius_m).select("listing_id", "name", "city", "latitude", "longitude")
    found = radius_join(given, near, radius_m, probe_point=("p_lat", "p_lon"))
    return found.select("place", "listing_id", "name", "city", "distance_m")
