"""The daily congestion forecast per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.ml.forecast import daily_forecast
from roadlens.plans.common import events


def daily_congestion_forecast(spark: SparkSession, base: str, first_day: str = "2019-04-01", last_day: str = "2019-06-30") -> DataFrame:
    """Tomorrow's congestion events per city, for each day of a period, beside the plain four-week average."""
    return daily_forecast(events(spark, base), first_day, last_day)


# The counted days and their four-week average; the forecast itself has no SQL.
DAILY_CONGESTION_BASELINE_SQL = """
WITH e AS (SELECT DISTINCT city, event_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day FROM road_events
           WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL),
g AS (SELECT c.city, CAST(d.day AS DATE) AS day FROM (SELECT DISTINCT city FROM e WHERE day < DATE '2019-04-01') c
      CROSS JOIN generate_series(DATE '2019-04-01', DATE '2019-06-30', INTERVAL 1 DAY) AS d(day))
SELECT g.city, g.day, count(*) FILTER (WHERE e.day = g.day) AS n_actual, count(*) FILTER (WHERE e.day < g.day) / 28 AS baseline
FROM g LEFT JOIN e ON e.city = g.city AND e.day BETWEEN g.day - 28 AND g.day GROUP BY ALL
"""
