"""Ingest and replay jobs over the raw event file and the event table.

``event_lines`` holds the raw CSV file as ``(line_no, line)``; a text file can
be read into the same shape with ``roadlens.sources.tables.read_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import lines as L
from roadlens.operators import quality as Q
from roadlens.plans.common import events, sql_field, sql_split, table
from roadlens.schema import EVENT_COLUMNS, TOPIC_TRAFFIC, TOPIC_WEATHER
from roadlens.sources.sinks import write_split, write_table, write_topics
from roadlens.session import run_folder
from roadlens.sources.tables import read_lines


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "event_lines")


def event_line_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every line that splits into exactly 20 CSV fields, typed by position."""
    return L.decode_lines(_lines(spark, base), keep=["line_no"])


def event_file_ingest(spark: SparkSession, base: str, out: str | None = None,
                      quarantine: str | None = None, lines_path: str | None = None) -> DataFrame:
    """Typed events of the raw file, written partitioned by source; other lines quarantined.

    The events go to ``out`` and the rejected lines, with their reason, to
    ``quarantine`` (both default to a fresh folder under the checkpoint
    root). ``lines_path`` reads a raw text file instead of the
    ``event_lines`` table. Each line is read and split once. Returns the
    written events.
    """
    folder = run_folder(spark, "ingest")
    out = out or f"{folder}/events"
    quarantine = quarantine or f"{folder}/quarantine"
    lines = read_lines(spark, lines_path) if lines_path else _lines(spark, base)
    found = L.sorted_lines(lines, keep=["line_no"])
    write_split(found, "outcome", {"event": out, "rejected": quarantine}, partition_by=["source"])
    return spark.read.schema(found.schema).parquet(out).select("line_no", *EVENT_COLUMNS)


def malformed_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be events, with the reason (blank, short, long, source)."""
    _, bad = L.split_lines(_lines(spark, base), keep=["line_no"])
    return bad


def event_line_encode(spark: SparkSession, base: str) -> DataFrame:
    """Every event row as a 20-field CSV line."""
    return L.encode_events(events(spark, base), keep=["event_id"])


def traffic_topic_replay(spark: SparkSession, base: str, mode: str = "A", lines_path: str | None = None,
                         out: str | None = None, fmt: str = "parquet", options: dict | None = None,
                         topics: dict | None = None) -> DataFrame:
    """Replay the raw event file into the traffic and weather topics.

    ``mode`` ``T``, ``W`` or ``A`` (both); other values mean ``T``. Lines are
    published unchanged and without key, in line order within a topic.
    ``topics`` renames the two topics (``{"T": ..., "W": ...}``). Messages go
    to Kafka with ``fmt="kafka"``, else to one folder per topic under
    ``out`` (default: a fresh folder under the checkpoint root).
    """
    lines = read_lines(spark, lines_path) if lines_path else _lines(spark, base)
    routed = L.route_lines(lines, mode, keep=["line_no"])
    out = out or (None if fmt == "kafka" else f"{run_folder(spark, 'replay')}/topics")
    if topics:
        names = {TOPIC_TRAFFIC: topics.get("T", TOPIC_TRAFFIC), TOPIC_WEATHER: topics.get("W", TOPIC_WEATHER)}
        routed = routed.withColumn(
            "topic", F.when(F.col("topic") == TOPIC_TRAFFIC, F.lit(names[TOPIC_TRAFFIC]))
            .otherwise(F.lit(names[TOPIC_WEATHER]))
        )
    # Range partitions keep each task's share of a topic contiguous and in line order.
    ordered = routed.repartitionByRange("topic", "line_no").sortWithinPartitions("topic", "line_no")
    write_topics(ordered, fmt=fmt, path=out, options=options)
    if fmt == "kafka":
        return routed
    return spark.read.schema(routed.schema).parquet(out).select("line_no", "topic", "value")


def event_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each data quality rule of the event table."""
    return Q.validation_report(events(spark, base))


def duplicate_event_ids(spark: SparkSession, base: str) -> DataFrame:
    """Event ids on several rows: exact repeats versus re-issued versions."""
    return Q.duplicate_ids(events(spark, base))


def event_deduplicate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per event id, the latest version, written to ``out`` (default: a fresh folder)."""
    out = out or f"{run_folder(spark, 'deduplicated')}/events"
    write_table(Q.deduplicate(events(spark, base)), out)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def congestion_doc_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Congestion events stored as more than one document."""
    return Q.document_duplicates(table(spark, base, "congestion_docs"))



DUPLICATE_EVENT_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM road_events GROUP BY ALL)
SELECT event_id, sum(copies) AS n_rows, count(*) AS n_versions FROM v
GROUP BY event_id HAVING sum(copies) >= 2
"""

EVENT_VALIDATION_REPORT_SQL = """
WITH v AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS id_rows FROM road_events),
d AS (SELECT *, count(*) - 1 AS extra FROM road_events GROUP BY ALL)
SELECT 'source_unknown' AS rule, count(*) FILTER (WHERE source IS NULL OR source NOT IN ('T', 'W')) AS n_rows FROM road_events
UNION ALL SELECT 'type_unknown', count(*) FILTER (WHERE type IS NULL OR type NOT IN
  ('Congestion', 'Accident', 'Broken-Vehicle', 'Construction', 'Event', 'Lane-Blocked', 'Flow-Incident',
   'Rain', 'Snow', 'Fog', 'Precipitation', 'Severe-Cold', 'Storm', 'Hail', 'Other')) FROM road_events
UNION ALL SELECT 'coords_missing', count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) FROM road_events
UNION ALL SELECT 'coords_zero', count(*) FILTER (WHERE lat = 0 AND lng = 0) FROM road_events
UNION ALL SELECT 'interval_inverted', count(*) FILTER (WHERE end_time < start_time) FROM road_events
UNION ALL SELECT 'interval_empty', count(*) FILTER (WHERE end_time = start_time) FROM road_events
UNION ALL SELECT 'city_missing', count(*) FILTER (WHERE city IS NULL) FROM road_events
UNION ALL SELECT 'city_untrimmed', count(*) FILTER (WHERE city <> regexp_replace(city, '^\\s+|\\s+$', '', 'g')) FROM road_events
UNION ALL SELECT 'id_repeated', count(*) FILTER (WHERE id_rows > 1) FROM v
UNION ALL SELECT 'row_repeated', COALESCE(sum(extra), 0) FROM d
"""

CONGESTION_DOC_DUPLICATES_SQL = """
WITH v AS (SELECT event_id, count(*) AS docs, min(doc_id) AS f, max(doc_id) AS l
           FROM congestion_docs GROUP BY event_id, start_time, end_time, time_zone, lat, lng, street,
                                         city, county, state, zip_code, duration)
SELECT event_id, sum(docs) AS n_docs, min(f) AS first_doc_id, max(l) AS last_doc_id,
       count(*) = 1 AS same_content
FROM v GROUP BY event_id HAVING sum(docs) >= 2
"""


_TYPED = ", ".join(sql_field(i, c) for i, c in enumerate(EVENT_COLUMNS))
_LINES = sql_split("event_lines", "line", ["line_no"])

EVENT_LINE_DECODE_SQL = f"SELECT line_no, {_TYPED} FROM ({_LINES}) WHERE n_fields = 20"

EVENT_FILE_INGEST_SQL = f"""
SELECT line_no, {_TYPED} FROM ({_LINES}) WHERE n_fields = 20 AND fld[2] IN ('T', 'W')
"""

MALFORMED_LINE_QUARANTINE_SQL = f"""
SELECT line_no, _text AS line,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 20 THEN 'short' WHEN n_fields > 20 THEN 'long'
            ELSE 'source' END AS reason
FROM ({_LINES}) WHERE n_fields <> 20 OR fld[2] IS NULL OR fld[2] NOT IN ('T', 'W')
"""

TRAFFIC_TOPIC_REPLAY_SQL = f"""
SELECT line_no, CASE fld[2] WHEN 'T' THEN 'traffic-data' ELSE 'weather-data' END AS topic, _text AS value
FROM ({_LINES}) WHERE n_fields = 20 AND fld[2] IN ('T', 'W')
"""
