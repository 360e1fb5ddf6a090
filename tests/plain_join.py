"""The traffic-weather pairing stated plainly: every pair of one key is compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_m
from roadlens.operators.pairs import DEFAULT_RADIUS_M, either_contains, within_radius


def plain_join(
    traffic: DataFrame,
    weather: DataFrame,
    keys: tuple[str, ...] | list[str] = ("city",),
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """The same pairs from a key-only equi-join with the full residual condition.

    Quadratic within a key, so for small inputs only.
    """
    t = traffic.select(*[F.col(c).alias(f"t_{c}") for c in traffic.columns])
    w = weather.select(*[F.col(c).alias(f"w_{c}") for c in weather.columns])
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"w_{k}")
        cond = c if cond is None else cond & c
    cond = cond & either_contains(F.col("t_start_time"), F.col("t_end_time"),
                                  F.col("w_start_time"), F.col("w_end_time"))
    cond = cond & within_radius(F.col("t_lat"), F.col("t_lng"), F.col("w_lat"), F.col("w_lng"), radius_m)
    dist = haversine_m(F.col("t_lat"), F.col("t_lng"), F.col("w_lat"), F.col("w_lng")).alias("distance_m")
    return t.join(w, cond, "inner").select("*", dist)
