"""Great-circle distance between event positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)``,
    ``d = R · 2 · atan2(√a, √(1 − a))``.
    """
    p1, p2 = F.radians(_as_col(lat1)), F.radians(_as_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_as_col(lng2)) - F.radians(_as_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(EARTH_RADIUS_M) * 2 * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
