"""Radius join: pairs of points on the WGS84 ellipsoid within a distance.

Spark has no spatial join, and a theta join on distance would compare every
pair of a city.  Instead both sides get Earth-centred Cartesian coordinates
and a cubic grid key of edge ``2r``:

* each point of the *indexed* side lies in exactly one cell;
* each point of the *probe* side is listed under every cell that its ball of
  radius ``r`` touches (two per axis at most, so up to eight);
* an equi-join on the extra keys plus the cell replaces the theta join, and
  the exact chord test removes the few candidates that are too far.

A chord is never longer than the geodesic, so the cell ranges built from
``r`` never miss a match; the indexed side has a single cell, so no pair can
appear twice.  Cartesian cells need no special case at the poles or across
the antimeridian.  The join is an ordinary shuffle join on
``keys + cell``.  Dense city centres make some cells hot, and their work
grows with the square of their rows; such cells are cut into blocks over several
tasks (see :func:`split_hot_cells`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearscore.functions import geo

CELL = ("_cx", "_cy", "_cz")

# Distance tests one task may run for a single cell before the cell is split
# across tasks (a few seconds of work per task).
MAX_PAIRS_PER_TASK = 50_000_000


def with_cartesian(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    """Keep located rows and add their Cartesian coordinates."""
    x, y, z = geo.ecef(F.col(lat), F.col(lon))
    return df.where(geo.is_located(F.col(lat), F.col(lon))).select(
        "*", x.alias(prefix + "x"), y.alias(prefix + "y"), z.alias(prefix + "z")
    )


def in_every_cell(df: DataFrame, low: dict[str, Column], high: dict[str, Column]) -> DataFrame:
    """Each row once for every cell from ``low`` to ``high``, which differ by one at most on each axis.

    Lists the eight corner combinations (bit 0: x, bit 1: y, bit 2: z) and keeps those that stay
    inside the span; plain arithmetic keeps this step in generated code.
    """
    df = df.select("*", F.explode(F.array(*[F.lit(k) for k in range(8)])).alias("_corner"))
    step = {a: F.shiftright(F.col("_corner"), bit).bitwiseAND(F.lit(1)) for bit, a in enumerate("xyz")}
    return df.select("*", *[(low[a] + step[a]).alias(c) for a, c in zip("xyz", CELL)]).where(
        (F.col("_cx") <= high["x"]) & (F.col("_cy") <= high["y"]) & (F.col("_cz") <= high["z"])
    ).drop("_corner")


def radius_join(
    probe: DataFrame,
    indexed: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    probe_point: tuple[str, str] = ("latitude", "longitude"),
    indexed_point: tuple[str, str] = ("latitude", "longitude"),
    distance_col: str | None = "distance_m",
    max_pairs_per_task: int | None = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Every (probe, indexed) pair equal on ``on`` and at most ``radius_m`` apart.

    Rows without a usable point (null, NaN or out of range) never pair.  The
    result has all columns of both sides (the ``on`` columns once) and, if
    ``distance_col`` is given, the geodesic distance in metres.  Column names
    other than ``on`` must not clash between the sides.

    Put the smaller side on the probe side: it is the one repeated per cell.

    ``max_pairs_per_task`` bounds the distance tests of one cell in one task
    (see :func:`split_hot_cells`); ``None`` leaves hot cells whole.
    """
    if radius_m <= 0:
        raise ValueError("radius_m must be positive")
    keys = list(on)
    edge = 2.0 * radius_m
    # Cell ranges use the chord bound, which is slightly shorter than r.
    reach = geo.chord_for_distance(radius_m)

    p = with_cartesian(probe, *probe_point, prefix="_p")
    i = with_cartesian(indexed, *indexed_point, prefix="_i")

    # The ball around a probe point spans one or two cells per axis.
    p = in_every_cell(
        p,
        {x: F.floor((F.col("_p" + x) - reach) / edge) for x in "xyz"},
        {x: F.floor((F.col("_p" + x) + reach) / edge) for x in "xyz"},
    )
    i = i.select(
        "*",
        F.floor(F.col("_ix") / edge).alias("_cx"),
        F.floor(F.col("_iy") / edge).alias("_cy"),
        F.floor(F.col("_iz") / edge).alias("_cz"),
    )

    salt: list[str] = []
    if max_pairs_per_task:
        p, i = split_hot_cells(p, i, keys, max_pairs_per_task)
        salt = ["_sp", "_si"]

    chord2 = geo.squared_chord(
        F.col("_px"), F.col("_py"), F.col("_pz"), F.col("_ix"), F.col("_iy"), F.col("_iz")
    )
    limit2 = geo.chord_for_distance(radius_m) ** 2
    joined = p.join(i, on=keys + list(CELL) + salt, how="inner").where(chord2 <= F.lit(limit2))
    if distance_col:
        joined = joined.withColumn(distance_col, geo.surface_distance(chord2))
    return joined.drop(*CELL, *salt, "_px", "_py", "_pz", "_ix", "_iy", "_iz")


def split_hot_cells(
    p: DataFrame, i: DataFrame, keys: list[str], max_pairs_per_task: int, size: str = "1"
) -> tuple[DataFrame, DataFrame]:
    """Split the cells whose pair work would overload one task.

    The work of a cell is (probe rows) x (indexed rows): quadratic, so a
    dense centre holding a few per cent of the rows can hold most of the
    distance tests, although its input is too small for adaptive execution
    to call it skewed.  Both sides of a cell whose work exceeds
    ``max_pairs_per_task`` are cut into blocks, at most that much work for any two of
    them, and every block of one side meets every block of the other in a task
    of its own.  A row is copied once per block of the other side, so the copies are about
    (probe rows) x (indexed rows) / sqrt(``max_pairs_per_task``) instead of the product.

    Counting rows per cell is a map-side combined aggregate.  The hot cells are
    left to Spark's size checks: a few are broadcast, many are joined.  Where a row stands for
    several points, the expression ``size`` says for how many.
    """
    cell_keys = keys + list(CELL)
    # One aggregate counts both sides: probe rows in _np, indexed rows in _ni.
    sides = p.select(*cell_keys, F.expr(size).alias("_p1"), F.lit(0).alias("_i1")).unionByName(
        i.select(*cell_keys, F.lit(0).alias("_p1"), F.expr(size).alias("_i1"))
    )
    counts = sides.groupBy(*cell_keys).agg(F.sum("_p1").alias("_np"), F.sum("_i1").alias("_ni"))
    n_p, n_i, budget = F.col("_np").cast("double"), F.col("_ni").cast("double"), float(max_pairs_per_task)
    # Near-square blocks copy least; a side shorter than a block stays whole.
    rows_i = F.least(n_i, F.greatest(F.lit(budget**0.5), budget / n_p))
    hot = counts.where(n_p * n_i > budget).select(
        *cell_keys,
        F.ceil(n_i / rows_i).alias("_bi"),
        F.ceil(n_p * rows_i / budget).alias("_bp"),
    )

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        one = F.lit(1).cast("bigint")
        # By content, so that a task that runs again deals the same; equal rows share a block.
        place = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, one))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, one) - 1))
        return side.join(hot, cell_keys, "left").select("*", place.alias("_s" + own[2]), every.alias("_s" + other[2])).drop("_bi", "_bp")

    return blocks(p, "_bp", "_bi"), blocks(i, "_bi", "_bp")
