"""Radius join: all pairs of points within a great-circle distance.

A cross join with a distance filter compares every pair.  Here each point is
placed on a sphere of the Earth's radius and its x, y and z coordinates
are bucketed into cubes whose edge is the search radius.  Two points within
arc distance ``r`` are within chord distance ``r``, so their cubes differ by at
most one step on each axis: one side is copied to its neighbouring cubes,
joined on the cube key, and the exact distance is applied to the candidates.
No pair is missed anywhere on the sphere, poles and date line included.

The most crowded cubes, such as city centres, are cut into 64 parts, and a point
meets only the parts within its reach.  That spreads a centre over many tasks and
saves about a third of its comparisons.

The number of pairs grows with the square of a city's density.  Jobs that only add up what lies around each
point use :func:`nearby` and group its rows at once: these sums form where the pairs do, and no pair is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.geo import EARTH_RADIUS_KM, km_between, point_angles

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
_AXES = ("x", "y", "z")
_CUBE = [f"_c{a}" for a in _AXES]
#: A crowded cube has more points than this; each of its edges is cut in ``CUTS``.
CROWDED = 64
CUTS = 4
#: Only so many cubes are cut, the fullest ones, so that every task can hold the list.  All others are joined whole.
MOST_CUT = 4096
WHOLE = -1


def _placed(df: DataFrame, lat: str, lon: str, edge_km: float) -> DataFrame:
    """Rows with coordinates, their position in cube edges, and their cube."""
    p, l = F.radians(F.col(lat)), F.radians(F.col(lon))
    position = {"x": F.cos(p) * F.cos(l), "y": F.cos(p) * F.sin(l), "z": F.sin(p)}
    placed = df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        "*", *[(v * F.lit(EARTH_RADIUS_KM) / F.lit(edge_km)).alias(f"_p{a}") for a, v in position.items()])
    return placed.select("*", *[F.floor(f"_p{a}").alias(f"_c{a}") for a in _AXES])


def _within_reach(slack: float) -> Column:
    """Whether a part of a cube comes as near to a point as one edge."""
    total = F.lit(0.0)
    for n, a in enumerate(_AXES):
        low = F.col(f"_c{a}") + F.floor(F.col("_part") / CUTS ** n) % CUTS / F.lit(float(CUTS))
        gap = F.greatest(low - F.col(f"_p{a}"), F.col(f"_p{a}") - low - F.lit(1.0 / CUTS), F.lit(0.0))
        total = total + gap * gap
    return total <= F.lit((1.0 + slack) ** 2)


def squared_chord(km: float) -> float:
    """Square of the straight line between two points ``km`` apart on the sphere."""
    return (2 * EARTH_RADIUS_KM * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))) ** 2


def _candidates(left: DataFrame, right: DataFrame, left_lat: str, left_lon: str, right_lat: str,
                right_lon: str, max_km: float) -> DataFrame:
    """All pairs within ``max_km`` and some further apart, with ``_squared_chord`` in square kilometres."""
    edge = float(max_km)
    own_part = reduce(lambda a, b: a + b, [(F.floor(F.col(f"_p{a}") * CUTS) - F.col(f"_c{a}") * CUTS) * CUTS ** n for n, a in enumerate(_AXES)])
    lhs = _placed(left, left_lat, left_lon, edge).withColumn("_part", own_part)
    crowded = lhs.groupBy(*_CUBE).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > CROWDED).orderBy(F.desc("_n"), *_CUBE).limit(MOST_CUT)
    parts = F.broadcast(crowded.select(*_CUBE, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CUTS ** 3 - 1).cast("long"))).alias("_part"),
                                       F.lit(True).alias("_cut")))
    lhs = lhs.join(parts, [*_CUBE, "_part"], "left").withColumn("_part", F.when(F.col("_cut"), F.col("_part")).otherwise(WHOLE)).drop("_cut")
    lhs = lhs.withColumnsRenamed({f"_p{a}": f"_l{a}" for a in _AXES})

    shifts = F.array(*[F.array(*map(F.lit, offset)) for offset in _OFFSETS])
    copies = _placed(right, right_lat, right_lon, edge).select("*", F.explode(shifts).alias("_d")).select(
        *right.columns, *[f"_p{a}" for a in _AXES], *[(F.col(f"_c{a}") + F.col("_d")[n]).alias(f"_c{a}") for n, a in enumerate(_AXES)])
    # Rounding moves a distance by far less than ten centimetres.
    copies = copies.join(parts.drop("_cut"), _CUBE, "left").filter(F.col("_part").isNull() | _within_reach(1e-4 / edge))
    copies = copies.withColumn("_part", F.coalesce("_part", F.lit(WHOLE)))
    squares = [(F.col(f"_l{a}") - F.col(f"_p{a}")) * (F.col(f"_l{a}") - F.col(f"_p{a}")) for a in _AXES]
    return lhs.join(copies, [*_CUBE, "_part"], "inner").select(
        *left.columns, *right.columns, (reduce(lambda a, b: a + b, squares) * F.lit(edge * edge)).alias("_squared_chord"))


def candidate_pairs(left: DataFrame, right: DataFrame, left_lat: str, left_lon: str, right_lat: str,
                    right_lon: str, max_km: float) -> DataFrame:
    """All pairs within ``max_km``, and some that are up to a few times further apart."""
    return _candidates(left, right, left_lat, left_lon, right_lat, right_lon, max_km).drop("_squared_chord")


def nearby(left: DataFrame, right: DataFrame, left_lat: str, left_lon: str, right_lat: str, right_lon: str, max_km: float) -> DataFrame:
    """Pairs within ``max_km`` with ``_squared_chord``, to compare with :func:`squared_chord`; no angle is computed for a pair."""
    pairs = _candidates(left, right, left_lat, left_lon, right_lat, right_lon, max_km)
    return pairs.filter(F.col("_squared_chord") <= F.lit(squared_chord(max_km)))


def radius_join(left: DataFrame, right: DataFrame, left_lat: str, left_lon: str, right_lat: str,
                right_lon: str, max_km: float, distance_col: str = "distance_km") -> DataFrame:
    """Pairs (left row, right row) whose great-circle distance is at most ``max_km``.

    Rows with a NULL coordinate have no pairs.  Column names of the two sides
    must not clash; the result holds both sides' columns and ``distance_col``.
    """
    angles = [[f"_{side}{n}" for n in ("sin", "cos", "lon")] for side in "ab"]
    left, right = [
        side.select("*", *[angle.alias(name) for angle, name in zip(point_angles(F.col(lat), F.col(lon)), names)])
        for side, lat, lon, names in ((left, left_lat, left_lon, angles[0]), (right, right_lat, right_lon, angles[1]))]
    dist = km_between(*[tuple(map(F.col, names)) for names in angles])
    # The chord decides; only pairs within ten centimetres of the limit need their distance for that.
    chord = F.col("_squared_chord")
    surely = chord <= F.lit(squared_chord(max_km - 1e-4) if max_km > 1e-3 else -1.0)
    pairs = _candidates(left, right, left_lat, left_lon, right_lat, right_lon, max_km).filter(
        surely | ((chord <= F.lit(squared_chord(max_km + 1e-4))) & (dist <= F.lit(max_km))))
    return pairs.withColumn(distance_col, dist).drop("_squared_chord", *angles[0], *angles[1])
