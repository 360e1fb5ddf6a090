"""Congestion events merged into jams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import jams
from roadlens.plans.common import SQL_DELAY, events


def congestion_jams(spark: SparkSession, base: str) -> DataFrame:
    """Which congestion events are one and the same jam, with the extent and duration of each."""
    return jams.congestion_jams(events(spark, base))


# Every pair of events of a city, and everything reachable from each event. Only fit for test tables.
CONGESTION_JAMS_SQL = f"""
WITH RECURSIVE c AS (SELECT *, {SQL_DELAY} AS delay FROM road_events WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL
           AND lat IS NOT NULL AND lng IS NOT NULL AND end_time >= start_time),
p AS (SELECT t.city, t.event_id AS x, w.event_id AS y,
             pow(sin((radians(w.lat) - radians(t.lat)) / 2), 2)
               + cos(radians(t.lat)) * cos(radians(w.lat)) * pow(sin((radians(w.lng) - radians(t.lng)) / 2), 2) AS a
      FROM c t JOIN c w ON t.city = w.city AND t.start_time <= w.end_time AND w.start_time <= t.end_time),
l AS (SELECT DISTINCT city, x, y FROM p WHERE 6371000 * 2 * atan2(sqrt(a), sqrt(1 - a)) <= 5000),
r AS (SELECT DISTINCT city, event_id AS x, event_id AS y FROM c
      UNION SELECT r.city, r.x, l.y FROM r JOIN l ON l.city = r.city AND l.x = r.y),
j AS (SELECT city, x AS event_id, min(y) AS jam_id FROM r GROUP BY city, x)
SELECT city, jam_id, min(start_time) AT TIME ZONE 'UTC' AS jam_start, max(end_time) AT TIME ZONE 'UTC' AS jam_end,
       count(DISTINCT event_id) AS n_events, count(DISTINCT street) AS n_streets, max(delay) AS max_delay_min
FROM c JOIN j USING (city, event_id) GROUP BY city, jam_id HAVING count(DISTINCT event_id) > 1
"""
