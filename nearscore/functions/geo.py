"""Geodesy on the WGS84 ellipsoid with plain column arithmetic.

Points are turned once into Earth-centred Cartesian coordinates (metres).
The straight-line (chord) distance between two such points is exact, and for
the short distances that scoring uses it differs from the ellipsoidal
geodesic by well under a micrometre once it is bent onto a sphere of the
Earth's mean radius: ``distance = 2 R asin(chord / 2R)``.  A chord is never
longer than the geodesic, so a chord bound never loses a match.

The poles and the antimeridian need no special case: Cartesian coordinates
are continuous across both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m), flattening, first eccentricity squared.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# IUGG mean Earth radius (m), used to bend a chord onto the surface.
MEAN_RADIUS = 6371008.8


def is_located(lat: Column, lon: Column) -> Column:
    """Both coordinates present, not NaN, and within [-90, 90] x [-180, 180].

    ``(0, 0)`` counts as located: zero is a value, not a missing one.
    """
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed x, y, z in metres for geodetic degrees."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1.0 - WGS84_E2) * sin_phi
    return x, y, z


def chord_for_distance(distance_m: float) -> float:
    """The chord length that corresponds to a surface distance."""
    return 2 * MEAN_RADIUS * math.sin(distance_m / (2 * MEAN_RADIUS))


def squared_chord(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    dx, dy, dz = x1 - x2, y1 - y2, z1 - z2
    return dx * dx + dy * dy + dz * dz


def surface_distance(squared_chord_m2: Column) -> Column:
    """Geodesic metres for a squared chord (accurate to micrometres below 10 km)."""
    half = F.sqrt(squared_chord_m2) / F.lit(2 * MEAN_RADIUS)
    return F.lit(2 * MEAN_RADIUS) * F.asin(F.when(half > 1.0, F.lit(1.0)).otherwise(half))


# Half the length of a meridian (m): no two points are farther apart.
HALF_MERIDIAN = 20003931.4586
# Up to this chord (m) a bent chord is precise.
_SHORT_CHORD = 50_000.0


def long_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column, squared_chord_m2: Column) -> Column:
    """Geodesic metres between any two points, to one in 10,000 (and as :func:`surface_distance` up to 50 km).

    Lambert's formula: the angle between the points on a sphere of reduced latitudes, corrected for
    the flattening.
    """
    b1, b2 = (F.atan((1 - WGS84_F) * F.tan(F.radians(lat))) for lat in (lat1, lat2))
    middle, half = (b1 + b2) / 2, (b2 - b1) / 2
    h = F.sin(half) ** 2 + F.cos(b1) * F.cos(b2) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    h = F.greatest(F.least(h, F.lit(1 - 1e-9)), F.lit(1e-12))
    angle = 2 * F.asin(F.sqrt(h))
    x = (angle - F.sin(angle)) * (F.sin(middle) * F.cos(half)) ** 2 / (1 - h)
    y = (angle + F.sin(angle)) * (F.cos(middle) * F.sin(half)) ** 2 / h
    far = F.least(WGS84_A * (angle - WGS84_F / 2 * (x + y)), F.lit(HALF_MERIDIAN))
    return F.when(squared_chord_m2 <= _SHORT_CHORD**2, surface_distance(squared_chord_m2)).otherwise(far)


def plain_decimal(c: Column) -> Column:
    """Decimal text of a double that reads back as the same double.

    Spark prints very small and very large doubles in scientific notation
    (``1.0E-5``); this rewrites such text to plain digits (``0.00001``).
    """
    s = c.cast("string")
    pattern = r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3))
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, F.rpad(digits, exp + 1, F.lit("0")), F.lit(".0"))
    mixed = F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, F.lit(400)))
    return (
        F.when(~s.contains("E"), s)
        .when(exp < 0, small)
        .when(n <= exp + 1, whole)
        .otherwise(mixed)
    )


def wkt_point(lon: Column, lat: Column) -> Column:
    """Well-known text ``POINT(lon lat)``, longitude first."""
    return F.concat(F.lit("POINT("), plain_decimal(lon), F.lit(" "), plain_decimal(lat), F.lit(")"))
