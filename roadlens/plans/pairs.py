"""Jobs built on the space-time pairing of traffic with weather.

The pairs are computed once per job by ``roadlens.operators.pairs``; see
there for how the join is kept linear in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import pair_reports as PR
from roadlens.operators import pairs as P
from roadlens.operators import aftermath
from roadlens.operators.episodes import weather_episodes as episodes
from roadlens.plans.common import SQL_DELAY, events, sql_severity_code, sql_traffic_label, sql_weather_code


def weather_traffic_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every traffic row with every weather row of its city within 5 km whose interval contains it or lies in it."""
    return P.weather_traffic_pairs(events(spark, base))


def weather_traffic_pairs_city_state(spark: SparkSession, base: str) -> DataFrame:
    """The same pairing keyed on city and state."""
    return P.weather_traffic_pairs_city_state(events(spark, base))


def pair_counts_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Pairs and distinct traffic and weather events taking part, per city."""
    return PR.pair_counts(P.event_pairs(events(spark, base)))


def weather_exposure_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Share of traffic rows of each type that have a paired weather event."""
    ev = events(spark, base)
    return PR.exposure_by_type(ev, P.event_pairs(ev))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """One coded model row per pair with a known traffic type."""
    return PR.training_rows(P.event_pairs(events(spark, base)))


def traffic_mix_by_weather(spark: SparkSession, base: str) -> DataFrame:
    """Traffic label distribution within each weather code of the pairs."""
    return PR.mix_by_weather(training_rows(spark, base))


def traffic_label_majority_share(spark: SparkSession, base: str) -> DataFrame:
    """Label counts and shares of the training rows, with the majority label marked."""
    return PR.label_shares(training_rows(spark, base))


def delay_under_weather(spark: SparkSession, base: str) -> DataFrame:
    """Mean stated congestion delay per paired weather code, and without weather (-1)."""
    ev = PR.with_traffic_delay(events(spark, base))
    cols = ("event_id", "type", "severity", "city", "state", "delay_min")
    return PR.delay_under_weather(ev, P.event_pairs(ev, columns=cols))


def weather_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping or touching weather events of one type and city merged into episodes."""
    return episodes(events(spark, base))


# Brute-force statement of the pairing in DuckDB: the key-only join with the
# full condition. Quadratic per city; fine for test tables.
_PAIRS = """
WITH c AS (
  SELECT t.event_id AS traffic_id, w.event_id AS weather_id, t.city, t.state AS t_state, w.state AS w_state,
         t.type AS traffic_type, w.type AS weather_type, w.severity AS weather_severity,
         w.lat AS weather_lat, w.lng AS weather_lng,
         t.event_id AS k_id, t.type AS k_type, t.city AS k_city, t.start_time AS k_start, t.end_time AS k_end,
         t.lat AS k_lat, t.lng AS k_lng, t.description AS k_desc,
         pow(sin((radians(w.lat) - radians(t.lat)) / 2), 2)
           + cos(radians(t.lat)) * cos(radians(w.lat)) * pow(sin((radians(w.lng) - radians(t.lng)) / 2), 2) AS a
  FROM road_events t JOIN road_events w ON t.city = w.city
  WHERE t.source = 'T' AND w.source = 'W'
    AND t.lat IS NOT NULL AND t.lng IS NOT NULL AND w.lat IS NOT NULL AND w.lng IS NOT NULL
    AND ((t.start_time <= w.start_time AND t.end_time >= w.end_time)
         OR (w.start_time <= t.start_time AND w.end_time >= t.end_time))),
pairs AS (SELECT *, 6371000 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_m FROM c
          WHERE 6371000 * 2 * atan2(sqrt(a), sqrt(1 - a)) <= 5000)
"""

WEATHER_TRAFFIC_PAIRS_SQL = _PAIRS + """
SELECT traffic_id, weather_id, city, traffic_type, weather_type, weather_severity, weather_lat, weather_lng,
       distance_m FROM pairs
"""

WEATHER_TRAFFIC_PAIRS_CITY_STATE_SQL = _PAIRS + """
SELECT traffic_id, weather_id, city, t_state AS state, distance_m FROM pairs WHERE t_state = w_state
"""

PAIR_COUNTS_BY_CITY_SQL = _PAIRS + """
SELECT city, count(*) AS n_pairs, count(DISTINCT traffic_id) AS n_traffic, count(DISTINCT weather_id) AS n_weather
FROM pairs GROUP BY city
"""

TRAINING_ROWS_SQL = _PAIRS + f"""
SELECT traffic_id, weather_id, {sql_traffic_label('traffic_type')} AS label,
       {sql_weather_code('weather_type')} AS weather_type, {sql_severity_code('weather_severity')} AS weather_severity,
       weather_lat AS lat, weather_lng AS lng
FROM pairs WHERE {sql_traffic_label('traffic_type')} <> -1
"""

TRAFFIC_MIX_BY_WEATHER_SQL = f"""
WITH r AS ({TRAINING_ROWS_SQL})
SELECT weather_type, label, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_type) AS share
FROM r GROUP BY weather_type, label
"""

TRAFFIC_LABEL_MAJORITY_SHARE_SQL = f"""
WITH r AS ({TRAINING_ROWS_SQL}),
c AS (SELECT label, count(*) AS n_pairs FROM r GROUP BY label)
SELECT label, n_pairs, n_pairs / sum(n_pairs) OVER () AS share,
       label = (SELECT label FROM c ORDER BY n_pairs DESC, label LIMIT 1) AS is_majority
FROM c
"""

WEATHER_EXPOSURE_BY_TYPE_SQL = _PAIRS + """,
t AS (SELECT * FROM road_events WHERE source = 'T'),
k AS (SELECT DISTINCT k_id, k_type, k_city, k_start, k_end, k_lat, k_lng, k_desc FROM pairs)
SELECT t.type, count(*) AS n_events, count(k.k_id) AS n_exposed, count(k.k_id) / count(*) AS share
FROM t LEFT JOIN k ON t.event_id IS NOT DISTINCT FROM k.k_id AND t.type IS NOT DISTINCT FROM k.k_type
  AND t.city IS NOT DISTINCT FROM k.k_city AND t.start_time IS NOT DISTINCT FROM k.k_start
  AND t.end_time IS NOT DISTINCT FROM k.k_end AND t.lat IS NOT DISTINCT FROM k.k_lat
  AND t.lng IS NOT DISTINCT FROM k.k_lng AND t.description IS NOT DISTINCT FROM k.k_desc
GROUP BY t.type
"""

DELAY_UNDER_WEATHER_SQL = _PAIRS + f""",
t AS (SELECT * FROM road_events WHERE source = 'T' AND type = 'Congestion'),
k AS (SELECT DISTINCT k_id, k_type, k_city, k_start, k_end, k_lat, k_lng, k_desc,
             {sql_weather_code('weather_type')} AS code FROM pairs WHERE traffic_type = 'Congestion')
SELECT COALESCE(k.code, -1) AS weather_type, count(*) AS n_events, avg({SQL_DELAY.replace('description', 't.description')}) AS avg_delay_min
FROM t LEFT JOIN k ON t.event_id IS NOT DISTINCT FROM k.k_id AND t.type IS NOT DISTINCT FROM k.k_type
  AND t.city IS NOT DISTINCT FROM k.k_city AND t.start_time IS NOT DISTINCT FROM k.k_start
  AND t.end_time IS NOT DISTINCT FROM k.k_end AND t.lat IS NOT DISTINCT FROM k.k_lat
  AND t.lng IS NOT DISTINCT FROM k.k_lng AND t.description IS NOT DISTINCT FROM k.k_desc
GROUP BY 1
"""

WEATHER_EPISODES_SQL = """
WITH r AS (SELECT city, type, event_id, start_time, end_time FROM road_events
           WHERE source = 'W' AND city IS NOT NULL AND end_time >= start_time),
p AS (SELECT *, max(end_time) OVER (PARTITION BY city, type ORDER BY start_time, end_time, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
n AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY city, type ORDER BY start_time, end_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM p)
SELECT city, type, min(start_time) AT TIME ZONE 'UTC' AS episode_start,
       max(end_time) AT TIME ZONE 'UTC' AS episode_end, count(*) AS n_events,
       count(DISTINCT event_id) AS n_ids
FROM n GROUP BY city, type, ep
"""


SWEEP_RADII_M = (1000.0, 2000.0, 5000.0, 10000.0)


def weather_pair_radius_sweep(spark: SparkSession, base: str, radii_m: tuple[float, ...] = SWEEP_RADII_M) -> DataFrame:
    """Pairs per city within each of several radii: how sensitive the pairing is to the 5 km choice."""
    return PR.radius_sweep(P.event_pairs(events(spark, base), radius_m=max(radii_m)), radii_m)


WEATHER_PAIR_RADIUS_SWEEP_SQL = _PAIRS.replace("<= 5000)", "<= 10000)") + """
SELECT city, count(*) FILTER (WHERE distance_m <= 1000) AS n_within_1000m,
       count(*) FILTER (WHERE distance_m <= 2000) AS n_within_2000m,
       count(*) FILTER (WHERE distance_m <= 5000) AS n_within_5000m,
       count(*) FILTER (WHERE distance_m <= 10000) AS n_within_10000m
FROM pairs GROUP BY city
"""


def incident_congestion_aftermath(spark: SparkSession, base: str) -> DataFrame:
    """Which incidents bring congestion: how often it starts nearby during them and just before."""
    return aftermath.incident_aftermath(events(spark, base))


INCIDENT_CONGESTION_AFTERMATH_SQL = f"""
WITH i AS (SELECT row_number() OVER () AS i_id, type, city, lat, lng, start_time AS s, end_time AS e,
                  start_time - (end_time - start_time) AS b FROM road_events
           WHERE source = 'T' AND type IN ('Accident', 'Broken-Vehicle', 'Construction', 'Event', 'Lane-Blocked', 'Flow-Incident')
             AND end_time >= start_time AND city IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL),
c AS (SELECT row_number() OVER () AS c_id, city, lat, lng, start_time AS began, {SQL_DELAY} AS delay
      FROM road_events WHERE source = 'T' AND type = 'Congestion'),
n AS (SELECT i_id, i.type, c_id, delay, began >= s AS follows,
             pow(sin((radians(i.lat) - radians(c.lat)) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(i.lat)) * pow(sin((radians(i.lng) - radians(c.lng)) / 2), 2) AS a
      FROM i JOIN c ON i.city = c.city AND began >= b AND began < e),
m AS (SELECT * FROM n WHERE 6371000 * 2 * atan2(sqrt(a), sqrt(1 - a)) <= 5000),
f AS (SELECT DISTINCT type, c_id, delay FROM m WHERE follows)
SELECT type, count(*) AS n_incidents,
       (SELECT count(DISTINCT i_id) FROM m WHERE m.type = i.type AND follows) AS n_followed,
       (SELECT count(DISTINCT i_id) FROM m WHERE m.type = i.type AND NOT follows) AS n_preceded,
       (SELECT count(*) FROM f WHERE f.type = i.type) AS n_congestion,
       (SELECT avg(delay) FROM f WHERE f.type = i.type) AS avg_delay_min
FROM i GROUP BY type
"""


def weather_lag_response(spark: SparkSession, base: str) -> DataFrame:
    """Does traffic trouble follow the weather: congestion after an episode begins, against before."""
    return aftermath.weather_lag_response(events(spark, base))


WEATHER_LAG_RESPONSE_SQL = f"""
WITH e AS ({WEATHER_EPISODES_SQL}),
c AS (SELECT row_number() OVER () AS id, city, start_time AT TIME ZONE 'UTC' AS began
      FROM road_events WHERE source = 'T' AND type = 'Congestion'),
g AS (SELECT e.type, id, lag_hours, bool_or(began >= episode_start) AS is_after, bool_or(began < episode_start) AS is_before
      FROM e JOIN c ON e.city = c.city CROSS JOIN (VALUES (1), (3), (6)) AS l(lag_hours)
      WHERE began >= episode_start - to_hours(lag_hours) AND began < episode_start + to_hours(lag_hours)
      GROUP BY ALL)
SELECT t.type, t.lag_hours, n_episodes, count(id) FILTER (WHERE is_after) AS n_after,
       count(id) FILTER (WHERE is_before) AS n_before
FROM (SELECT type, count(*) AS n_episodes, unnest([1, 3, 6]) AS lag_hours FROM e GROUP BY type) t
LEFT JOIN g ON g.type = t.type AND g.lag_hours = t.lag_hours GROUP BY t.type, t.lag_hours, n_episodes
"""
