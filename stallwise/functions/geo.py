"""Great-circle distance on a sphere of the Earth's mean radius."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.60934


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines, with the cosine clamped to [-1, 1].

    Rounding can push the cosine of coincident points just past 1, where
    ``acos`` is undefined; clamping gives them distance 0.  NULL coordinates
    give NULL (``greatest``/``least`` would otherwise skip the NULL).
    """
    x = _cosine(point_angles(lat1, lon1), point_angles(lat2, lon2))
    return F.when(x.isNotNull(), _arc_km(x))


def point_angles(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """What a distance needs of one point: sine and cosine of its latitude, and its longitude in radians."""
    return F.sin(F.radians(lat)), F.cos(F.radians(lat)), F.radians(lon)


def km_between(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> Column:
    """:func:`great_circle_km` of two points whose :func:`point_angles` are at hand and not NULL.

    Jobs over many pairs compute these once a point instead of once a pair.
    """
    return _arc_km(_cosine(a, b))


def _cosine(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> Column:
    return a[0] * b[0] + a[1] * b[1] * F.cos(b[2] - a[2])


def _arc_km(cosine: Column) -> Column:
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def km_to_miles(km: Column) -> Column:
    return km / F.lit(KM_PER_MILE)
