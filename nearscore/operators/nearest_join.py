"""Nearest join: for each point the nearest of many others, however far away it is.

A radius join needs a radius, and no single one suits both a city centre and a point with
mistyped coordinates on another continent.  So both sides are laid on cubic grids of ten sizes,
each four times as coarse as the one before; the coarsest cell holds the whole Earth.

1. A point looks into its own cell of every grid.  Any candidate there is a bound: the nearest one is
   not farther away.  Cells hold one candidate each here, so this step adds no pairs.
2. The ball of that radius touches at most eight cells of the grid that fits it.  The point meets
   the candidates in them, and the nearest is kept by an aggregate.

Both steps are equi-joins.  Cells with too many pairs for one task are split as in the radius join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearscore.functions import geo
from nearscore.operators.radius_join import CELL, MAX_PAIRS_PER_TASK, split_hot_cells, with_cartesian
from nearscore.sources.store import ensure_checkpoint_dir

# Edges in metres of the grids' cells.  The last holds the Earth, whose centre lies in the middle of it.
EDGES = tuple(float(64 * 4**k) for k in range(10))
_HALF = EDGES[-1] / 2
# Along the surface, two candidates may be in another order than through the Earth; no chord is off by more.
_SLACK = 1.007


def _cells(x: Column, y: Column, z: Column, edge: Column) -> list[Column]:
    return [F.floor((c + _HALF) / edge).alias(name) for c, name in zip((x, y, z), CELL)]


def _edge(level: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, EDGES)), level + 1)


def _chord(bound: str = "_bound") -> Column:
    return F.sqrt(geo.squared_chord(*(F.col(c) for c in ("_px", "_py", "_pz", "_ix", "_iy", "_iz")))).alias(bound)


def nearest_join(
    probe: DataFrame,
    candidates: DataFrame,
    on: str,
    each: Sequence[str],
    key: str,
    value: str,
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """``key, *each, value, distance_m``: for each probe row the nearest candidate of every kind.

    Candidates match on the column ``on``; their columns ``each`` say of what kind they are, ``value``
    which one they are.  Both sides have ``latitude`` and ``longitude``; rows without a usable point never match.
    ``key`` must be unique among the probe rows.  Of candidates equally near, any one is returned.
    """
    kinds, own = [on, *each], [key, on]
    points = with_cartesian(probe.select(*own, "latitude", "longitude"), "latitude", "longitude", "_p").withColumnRenamed("latitude", "_lat")
    points = points.withColumnRenamed("longitude", "_lon")
    # Candidates at one point are equally near: one stands for all.
    others = candidates.groupBy(*kinds, "latitude", "longitude").agg(F.min(value).alias(value))
    others = with_cartesian(others, "latitude", "longitude", "_i")

    levels = F.explode(F.array(*map(F.lit, range(len(EDGES))))).alias("_level")
    filled = others.select("*", levels).select(*kinds, "_level", "_ix", "_iy", "_iz", *_cells(*(F.col("_i" + a) for a in "xyz"), _edge(F.col("_level"))))
    filled = filled.groupBy(*kinds, "_level", *CELL).agg(F.min(F.struct("_ix", "_iy", "_iz")).alias("_one"))
    inside = points.select("*", levels).select("*", *_cells(*(F.col("_p" + a) for a in "xyz"), _edge(F.col("_level"))))
    bounds = inside.join(filled.select("*", "_one.*").drop("_one"), [on, "_level", *CELL])
    bounds = bounds.select(*own, *each, _chord()).groupBy(*own, *each).agg((F.min("_bound") * _SLACK + 1e-3).alias("_bound"))

    # The finest grid in which the ball touches two cells at most along each axis.
    level = F.coalesce(*[F.when(2 * F.col("_bound") <= edge, F.lit(k)) for k, edge in enumerate(EDGES)], F.lit(len(EDGES) - 1))
    ensure_checkpoint_dir(probe.sparkSession)  # three branches below read this
    balls = bounds.join(points, own).withColumn("_level", level).checkpoint()
    edge = _edge(F.col("_level"))
    balls = balls.select("*", F.explode(F.array(*map(F.lit, range(8)))).alias("_corner"))
    low, high = ({a: F.floor((F.col("_p" + a) + sign * F.col("_bound") + _HALF) / edge) for a in "xyz"} for sign in (-1, 1))
    corner = [(low[a] + F.shiftright("_corner", k).bitwiseAND(F.lit(1))).alias(c) for k, (a, c) in enumerate(zip("xyz", CELL))]
    within = " and ".join(f"{c} <= _high_{c}" for c in CELL)
    balls = balls.select("*", *corner, *[high[a].alias(f"_high_{c}") for a, c in zip("xyz", CELL)]).where(within)
    balls = balls.drop("_corner", *[f"_high_{c}" for c in CELL])

    used = balls.select(*kinds, "_level").distinct()
    others = others.join(used, kinds).select("*", *_cells(*(F.col("_i" + a) for a in "xyz"), _edge(F.col("_level"))))
    cell, salt = [*kinds, "_level"], []
    if max_pairs_per_task:
        balls, others = split_hot_cells(balls, others, cell, max_pairs_per_task)
        salt = ["_sp", "_si"]
    pairs = balls.join(others, [*cell, *CELL, *salt]).where(_chord() <= F.col("_bound"))
    distance = geo.long_distance(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"), _chord() ** 2)
    nearest = pairs.select(key, *each, value, distance.alias("distance_m")).groupBy(key, *each)
    return nearest.agg(F.min(F.struct("distance_m", value)).alias("_best")).select(key, *each, f"_best.{value}", "_best.distance_m")
