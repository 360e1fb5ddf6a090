"""Jobs over the recorded topic feed, the stored congestion documents and saved delay state.

Batch jobs read ``feed_messages`` as a table; the stream jobs in
``roadlens.plans.streams`` read the same table as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import documents as D
from roadlens.operators import feed as FD
from roadlens.operators import running
from roadlens.plans.common import SQL_DELAY, sql_field, sql_severity_code, sql_split, sql_weather_code, table
from roadlens.session import run_folder
from roadlens.sources.sinks import write_table


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "feed_messages")


def feed_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and redeliveries."""
    return FD.offset_gaps(_feed(spark, base))


FEED_OFFSET_GAPS_SQL = """
SELECT topic, partition_id, min(offset_id) AS min_offset, max(offset_id) AS max_offset, count(*) AS n_rows,
       count(DISTINCT offset_id) AS n_distinct,
       max(offset_id) - min(offset_id) + 1 - count(DISTINCT offset_id) AS n_missing,
       count(*) - count(DISTINCT offset_id) AS n_redelivered
FROM feed_messages GROUP BY topic, partition_id
"""


def misrouted_messages(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: undecodable, misrouted and other-source messages."""
    return FD.misrouted(_feed(spark, base))


def feed_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Lag between event start and message arrival, per topic."""
    return FD.arrival_lag(_feed(spark, base))


def congestion_document_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stored documents merged with the feed's newest documents, one per event.

    The merged collection is written to ``out`` (default: a fresh folder);
    rerunning with the same inputs writes the same collection.
    """
    out = out or f"{run_folder(spark, 'documents')}/merged"
    merged = D.merge_documents(table(spark, base, "congestion_docs"), D.feed_documents(_feed(spark, base)))
    write_table(merged, out)
    return spark.read.parquet(out)


def document_duration_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Events whose stored delay differs from the delay read again from the feed."""
    return D.reconcile_durations(table(spark, base, "congestion_docs"), D.feed_documents(_feed(spark, base)))


def running_delay_state_resume(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Saved per-city delay state advanced by the congestion messages of the feed.

    The saved state is the starting state; the updated state is written to
    ``out`` (default: a fresh folder, never over the input) and returned.
    """
    out = out or f"{run_folder(spark, 'delay_state')}/state"
    rows = FD.congestion_feed(_feed(spark, base))
    write_table(running.resume_state(table(spark, base, "delay_state"), rows), out)
    return spark.read.parquet(out)


def per_event_delay_trace_batch(spark: SparkSession, base: str) -> DataFrame:
    """Running per-city delay statistics after each congestion message, for a whole feed at once."""
    return running.delay_trace(FD.congestion_feed_rows(_feed(spark, base)))


# The congestion feed in DuckDB: traffic-topic messages split by the same CSV
# grammar (regular expressions over the message text), kept when they have 20
# fields, Type exactly Congestion and a City.
CONGESTION_FEED_SQL = f"""
SELECT fld[17] AS city, fld[1] AS event_id, {SQL_DELAY.replace('description', 'fld[6]')} AS delay_min,
       partition_id, offset_id, arrival_time
FROM ({sql_split("feed_messages", "value", ["topic", "partition_id", "offset_id", "arrival_time"],
                 "topic = 'traffic-data'")})
WHERE n_fields = 20 AND fld[3] = 'Congestion' AND fld[17] IS NOT NULL
"""

RUNNING_DELAY_STATE_RESUME_SQL = f"""
WITH n AS (SELECT city, min(delay_min) AS lo, max(delay_min) AS hi, sum(delay_min) AS s, count(*) AS c
           FROM ({CONGESTION_FEED_SQL}) GROUP BY city)
SELECT COALESCE(n.city, d.city) AS city,
       CAST(least(COALESCE(d.min_delay, n.lo), COALESCE(n.lo, d.min_delay)) AS INTEGER) AS min_delay,
       CAST(greatest(COALESCE(d.max_delay, n.hi), COALESCE(n.hi, d.max_delay)) AS INTEGER) AS max_delay,
       (COALESCE(d.avg_delay * d.n_events, 0) + COALESCE(n.s, 0)) / (COALESCE(d.n_events, 0) + COALESCE(n.c, 0)) AS avg_delay,
       COALESCE(d.n_events, 0) + COALESCE(n.c, 0) AS n_events
FROM n FULL OUTER JOIN delay_state d ON n.city = d.city
"""

PER_EVENT_DELAY_TRACE_SQL = f"""
SELECT city, row_number() OVER w AS seq, event_id, delay_min,
       min(delay_min) OVER w AS min_delay, max(delay_min) OVER w AS max_delay, avg(delay_min) OVER w AS avg_delay
FROM ({CONGESTION_FEED_SQL})
WINDOW w AS (PARTITION BY city ORDER BY arrival_time, partition_id, offset_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_DELAY_STATS_FEED_SQL = f"""
SELECT city, min(delay_min) AS min_delay, max(delay_min) AS max_delay, avg(delay_min) AS avg_delay,
       count(*) AS n_events
FROM ({CONGESTION_FEED_SQL}) GROUP BY city
"""

CONGESTION_FEED_STREAM_SQL = f"""
SELECT city, event_id, delay_min, partition_id, offset_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time
FROM ({CONGESTION_FEED_SQL})
"""

_FEED = sql_split("feed_messages", "value", ["topic", "partition_id", "offset_id", "arrival_time"])

MISROUTED_MESSAGES_SQL = f"""
SELECT topic, partition_id, count(*) AS n_messages, count(*) FILTER (WHERE n_fields <> 20) AS n_undecodable,
       count(*) FILTER (WHERE n_fields = 20 AND ((fld[2] = 'T' AND topic = 'weather-data')
                                               OR (fld[2] = 'W' AND topic = 'traffic-data'))) AS n_misrouted,
       count(*) FILTER (WHERE n_fields = 20 AND (fld[2] IS NULL OR fld[2] NOT IN ('T', 'W'))) AS n_other_source
FROM ({_FEED}) GROUP BY topic, partition_id
"""

FEED_ARRIVAL_LAG_SQL = f"""
WITH l AS (SELECT topic, (epoch_us(arrival_time) - epoch_us(CAST(try_strptime(fld[7], '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ))) / 1000000.0 AS lag_s
           FROM ({_FEED}) WHERE n_fields = 20)
SELECT topic, count(*) AS n_messages, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s, avg(lag_s) AS avg_lag_s,
       count(*) FILTER (WHERE lag_s > 3600) AS n_late
FROM l WHERE lag_s IS NOT NULL GROUP BY topic
"""

_DOC_FIELDS = [("event_id", 0), ("start_time", 6), ("end_time", 7), ("time_zone", 8), ("lat", 9), ("lng", 10),
               ("street", 14), ("city", 16), ("county", 17), ("state", 18), ("zip_code", 19)]

FEED_DOCUMENTS_SQL = f"""
SELECT {", ".join(sql_field(i, n) for n, i in _DOC_FIELDS)}, {SQL_DELAY.replace('description', 'fld[6]')} AS duration
FROM ({_FEED}) WHERE topic = 'traffic-data' AND n_fields = 20 AND fld[3] = 'Congestion' AND fld[17] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fld[1] ORDER BY arrival_time DESC, partition_id DESC, offset_id DESC) = 1
"""

CONGESTION_DOCUMENT_STREAM_SQL = FEED_DOCUMENTS_SQL

_STANDING_SQL = """
SELECT * REPLACE (start_time AT TIME ZONE 'UTC' AS start_time, end_time AT TIME ZONE 'UTC' AS end_time)
FROM congestion_docs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_id DESC) = 1
"""

CONGESTION_DOCUMENT_UPSERT_SQL = f"""
WITH n AS ({FEED_DOCUMENTS_SQL}), s AS ({_STANDING_SQL})
SELECT COALESCE(n.event_id, s.event_id) AS event_id, s.doc_id,
       CASE WHEN n.event_id IS NOT NULL THEN 'feed' ELSE 'stored' END AS origin,
       {", ".join(f"CASE WHEN n.event_id IS NOT NULL THEN n.{c} ELSE s.{c} END AS {c}"
                  for c, _ in _DOC_FIELDS[1:] + [("duration", 0)])}
FROM n FULL OUTER JOIN s ON n.event_id = s.event_id
"""

DOCUMENT_DURATION_RECONCILE_SQL = f"""
WITH n AS ({FEED_DOCUMENTS_SQL}), s AS ({_STANDING_SQL})
SELECT s.event_id, s.duration AS stored_duration, n.duration AS feed_duration,
       CAST(n.duration - s.duration AS INTEGER) AS diff
FROM s JOIN n ON s.event_id = n.event_id WHERE s.duration <> n.duration
"""

ACCIDENT_COUNTS_FEED_SQL = f"""
SELECT fld[17] AS city, count(*) AS n_events, max(arrival_time) AT TIME ZONE 'UTC' AS last_arrival
FROM ({_FEED}) WHERE topic = 'traffic-data' AND n_fields = 20 AND fld[2] = 'T' AND fld[3] = 'Accident'
GROUP BY 1
"""

WEATHER_FEATURES_FEED_SQL = f"""
SELECT event_id, {sql_weather_code('type')} AS weather_type, {sql_severity_code('severity')} AS weather_severity, lat, lng
FROM (SELECT {sql_field(0, 'event_id')}, fld[3] AS type, fld[4] AS severity, {sql_field(9, 'lat')}, {sql_field(10, 'lng')}
      FROM ({_FEED}) WHERE topic = 'weather-data' AND n_fields = 20)
WHERE lat IS NOT NULL AND lng IS NOT NULL
"""

FEED_STREAM_DECODE_SQL = f"""
SELECT topic, partition_id, offset_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time,
       {", ".join(sql_field(i, n) for n, i in [("event_id", 0), ("source", 1), ("type", 2), ("severity", 3),
                                               ("description", 5), ("start_time", 6), ("end_time", 7), ("lat", 9),
                                               ("lng", 10), ("distance_mi", 11), ("city", 16), ("state", 18)])}
FROM ({_FEED}) WHERE n_fields = 20
"""
