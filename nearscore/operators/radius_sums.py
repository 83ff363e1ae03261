"""Radius sums: for each point, the sums of values within a distance, by kind.

A radius join followed by an aggregate would add up every pair, and in a city that doubles
on both sides the pairs grow fourfold.  Here points that lie close together are handled as one:

* both sides are grouped into small blocks, and blocks into tiles, each with the box that holds its points;
* tiles are joined on a grid as in the radius join.  If two boxes are so near that all their points are
  within the radius, the totals of the one count for the other as a whole; if they are too far
  apart, nothing is left to do;
* only where the edge of the circle runs between two tiles are their blocks compared, and only where it
  runs between two blocks are their points compared one by one.

The result is exact: the bounds of a box hold for the rounded distances of its points too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearscore.functions import geo
from nearscore.operators.radius_join import CELL, MAX_PAIRS_PER_TASK, in_every_cell, split_hot_cells, with_cartesian
from nearscore.sources.store import ensure_checkpoint_dir

# Blocks per radius along each axis.
BLOCKS = 16
# Blocks per tile along each axis.
_PER_TILE = 4
# Tiles per edge of a grid cell: a tile and the radius on both sides of it touch two cells at most.
_PER_CELL = 2 * BLOCKS // _PER_TILE + 1
# About one in so many pairs of points costs as much as a distance test, so that a task can stand for more of them.
_COMPARED = 2

_BLOCK = ("_bx", "_by", "_bz")
_TILE = ("_tx", "_ty", "_tz")
# What a sum belongs to: a single point, a block or a tile.
_POINT_LEVEL, _BLOCK_LEVEL, _TILE_LEVEL = range(3)


def _block(prefix: str, radius_m: float) -> list[Column]:
    return [F.floor(F.col(prefix + a) / (radius_m / BLOCKS)).alias(b) for a, b in zip("xyz", _BLOCK)]


def _tile() -> list[Column]:
    return [F.floor(F.col(b) / _PER_TILE).alias(t) for b, t in zip(_BLOCK, _TILE)]


def _bounds(prefix: str) -> list[str]:
    return [f"{prefix}{a}_{end}" for a in "xyz" for end in ("low", "high")]


def _box(prefix: str, boxes: bool = False) -> list[Column]:
    """The bounds of points, or of smaller boxes."""
    ends = ((F.min, "_low"), (F.max, "_high"))
    return [f(prefix + a + (end if boxes else "")).alias(prefix + a + end) for a in "xyz" for f, end in ends]


def _number(columns: Sequence[str]) -> list[Column]:
    """The number of a block or tile, in the columns that hold the coordinates of a single point."""
    return [F.col(c).cast("double").alias("_p" + a) for a, c in zip("xyz", columns)]


def _squares(distance) -> Column:
    x, y, z = (distance(a) for a in "xyz")
    return x * x + y * y + z * z


def _apart(p: str, v: str) -> Column:
    """The square of the distance that the points of two boxes have at least."""
    c = F.col
    return _squares(lambda a: F.greatest(c(f"{p}{a}_low") - c(f"{v}{a}_high"), c(f"{v}{a}_low") - c(f"{p}{a}_high"), F.lit(0.0)))


def _across(p: str, v: str) -> Column:
    """The square of the distance that the points of two boxes have at most."""
    c = F.col
    return _squares(lambda a: F.greatest(c(f"{p}{a}_high") - c(f"{v}{a}_low"), c(f"{v}{a}_high") - c(f"{p}{a}_low")))


def radius_sums(
    points: DataFrame,
    valued: DataFrame,
    radius_m: float,
    on: Sequence[str],
    by: str,
    value: str,
    point: tuple[str, str] = ("latitude", "longitude"),
    valued_point: tuple[str, str] = ("latitude", "longitude"),
    repeated: str = "valued",
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """The columns of ``points``, ``by`` and ``value``: what is equal on ``on`` and at most ``radius_m`` away.

    The values of a point and kind come in three rows at most, which the caller adds up.  Points with nothing
    near have no row, as have those without a usable point.

    ``repeated`` names the side that is listed under every grid cell it reaches; pick the smaller one.
    ``max_pairs_per_task`` is that of the radius join.
    """
    keys = list(on)
    reach = geo.chord_for_distance(radius_m)
    located = with_cartesian(points, *point, prefix="_p").select("*", *_block("_p", radius_m))
    near = located.groupBy(*keys, *_BLOCK).agg(*_box("_p"), F.collect_set(F.struct("_px", "_py", "_pz")).alias("_points"))
    blocks = F.collect_list(F.struct(*_number(_BLOCK), *_bounds("_p"), "_points")).alias("_blocks")
    near = near.groupBy(*keys, *_tile()).agg(*_box("_p", boxes=True), F.sum(F.size("_points")).alias("_n"), blocks)

    # Values at one point count as one.
    far = with_cartesian(valued, *valued_point, prefix="_v").select("*", *_block("_v", radius_m))
    far = far.groupBy(*keys, *_BLOCK, by, "_vx", "_vy", "_vz").agg(F.sum(value).cast("bigint").alias("_value"))
    far = far.groupBy(*keys, *_BLOCK, by).agg(
        *_box("_v"), F.sum("_value").alias("_total"), F.collect_list(F.struct("_vx", "_vy", "_vz", "_value")).alias("_values")
    )
    kinds = F.collect_list(F.struct(by, "_total", "_values")).alias("_kinds")
    far = far.groupBy(*keys, *_BLOCK).agg(*_box("_v", boxes=True), F.sum(F.size("_values")).alias("_n"), kinds)
    blocks = F.collect_list(F.struct(*_bounds("_v"), "_kinds")).alias("_valued")
    far = far.groupBy(*keys, *_tile()).agg(*_box("_v", boxes=True), F.sum("_n").alias("_n"), blocks)

    def on_grid(side: DataFrame, prefix: str, every: bool) -> DataFrame:
        if not every:
            return side.select("*", *[F.floor(F.col(b) / _PER_CELL).alias(c) for b, c in zip(_TILE, CELL)])
        cell = lambda end: F.floor(F.floor(F.floor(end / (radius_m / BLOCKS)) / _PER_TILE) / _PER_CELL)
        low = {a: cell(F.col(f"{prefix}{a}_low") - reach) for a in "xyz"}
        return in_every_cell(side, low, {a: cell(F.col(f"{prefix}{a}_high") + reach) for a in "xyz"})

    # Counting the points of each cell and joining them both read these.
    ensure_checkpoint_dir(points.sparkSession)
    near, far = near.checkpoint(), far.checkpoint()
    near, far = on_grid(near, "_p", repeated != "valued"), on_grid(far, "_v", repeated == "valued").drop(*_TILE)
    salt: list[str] = []
    if max_pairs_per_task:
        near, far = split_hot_cells(near, far, keys, max_pairs_per_task * _COMPARED, size="_n")
        salt = ["_sp", "_si"]
    # The work of a task is more than its bytes say, so that Spark must not merge small partitions.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell = [*keys, *CELL, *salt]
    near, far = (side.drop("_n").repartition(parts, *cell) for side in (near, far))

    c, limit2 = F.col, F.lit(reach**2)
    pairs = near.join(far, cell).where(_apart("_p", "_v") <= limit2)
    # Each block of values meets the tile as a whole if it can, and otherwise the blocks of the tile.
    pairs = pairs.select(*keys, *_TILE, *_bounds("_p"), "_blocks", F.explode("_valued").alias("_f")).where(_apart("_p", "_f._v") <= limit2)
    tile = F.struct(*_number(_TILE), *_bounds("_p"), F.array().cast(near.schema["_blocks"].dataType.elementType["_points"].dataType).alias("_points"))
    pairs = pairs.select(*keys, "_blocks", "_f", tile.alias("_tile"), (_across("_p", "_f._v") <= limit2).alias("_all"))
    pairs = pairs.select(*keys, "_f", "_all", F.explode(F.when(c("_all"), F.array("_tile")).otherwise(c("_blocks"))).alias("_b"))
    pairs = pairs.where(_apart("_b._p", "_f._v") <= limit2)
    level = F.when(c("_all"), _TILE_LEVEL).when(_across("_b._p", "_f._v") <= limit2, _BLOCK_LEVEL).otherwise(_POINT_LEVEL)
    pairs = pairs.select(*keys, level.alias("_level"), "_b", c("_f._kinds").alias("_kinds"))

    # A whole block or tile is named by its number, a single point by its coordinates.
    whole = c("_level") != _POINT_LEVEL
    block = F.struct(*[c("_b._p" + a).alias("_p" + a) for a in "xyz"])
    total = F.struct(*[F.lit(0.0).alias("_v" + a) for a in "xyz"], c("_kind._total").alias("_value"))
    pairs = pairs.select(*keys, "_level", F.when(whole, F.array(block)).otherwise(c("_b._points")).alias("_points"), F.explode("_kinds").alias("_kind"))
    pairs = pairs.select(
        *keys, "_level", "_points", c("_kind")[by].alias(by), F.explode(F.when(whole, F.array(total)).otherwise(c("_kind._values"))).alias("_v")
    )
    pairs = pairs.select(*keys, "_level", by, "_v", F.explode("_points").alias("_p"))
    chord2 = geo.squared_chord(*[c(f"_p._p{a}") for a in "xyz"], *[c(f"_v._v{a}") for a in "xyz"])
    sums = pairs.where(whole | (chord2 <= limit2)).select(*keys, "_level", "_p.*", by, c("_v._value").alias(value))
    sums = sums.groupBy(*keys, "_level", "_px", "_py", "_pz", by).agg(F.sum(value).alias(value))

    located = located.select("*", *_tile())
    levels = ((_POINT_LEVEL, ["_px", "_py", "_pz"]), (_BLOCK_LEVEL, _BLOCK), (_TILE_LEVEL, _TILE))
    asked = F.explode(F.array(*[F.struct(F.lit(k).alias("_level"), *_number(names)) for k, names in levels])).alias("_asked")
    asked = located.select(*points.columns, asked).select(*points.columns, "_asked.*")
    return asked.join(sums, [*keys, "_level", "_px", "_py", "_pz"]).select(*[asked[x] for x in points.columns], by, value)
