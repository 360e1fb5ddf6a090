"""Stream jobs over a folder of tables, run once over everything available.

Each job reads ``feed_messages`` (or ``road_events``) of ``base`` as a
stream, with its checkpoint and sink in a fresh folder under the session's
checkpoint root, processes all available input and returns the result read
back. ``roadlens.streaming.jobs`` runs the same jobs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.pair_reports import prediction_hits
from roadlens.operators.reports import delay_thresholds
from roadlens.plans.common import SQL_DELAY, events, sql_split
from roadlens.plans.feed import CONGESTION_FEED_SQL
from roadlens.plans.model import train_forest
from roadlens.session import run_folder
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import table_path
from roadlens.streaming import jobs as J


def _feed(base: str) -> str:
    return table_path(base, "feed_messages")


def congestion_feed_stream(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Congestion messages of the traffic topic with their delay."""
    return J.congestion_feed_stream(spark, _feed(base), city)


def congestion_stream_monitor(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """The monitor's final per-city delay statistics (its documents are written alongside)."""
    stats, _documents = J.congestion_monitor(spark, _feed(base), city)
    return stats


def congestion_document_stream(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Congestion documents of the traffic topic, newest delivery per event."""
    return J.document_stream(spark, _feed(base), city).select(
        "event_id", "start_time", "end_time", "time_zone", "lat", "lng", "street", "city", "county",
        "state", "zip_code", "duration",
    )


def running_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Congestion delay statistics per city over the event table read as a stream."""
    return J.event_delay_stream(spark, table_path(base, "road_events"))


def per_event_delay_trace(spark: SparkSession, base: str) -> DataFrame:
    """Running per-city delay statistics after each congestion message (stateful stream)."""
    return J.delay_trace_stream(spark, _feed(base))


def hourly_congestion_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Congestion messages per city and UTC event hour."""
    return J.hourly_congestion_stream(spark, _feed(base))


def running_accident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accident messages per city with the latest arrival."""
    return J.accident_count_stream(spark, _feed(base))


def feed_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The feed with redelivered messages dropped."""
    return J.dedup_stream(spark, _feed(base))


def feed_stream_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed event rows of both topics (undecodable messages are quarantined alongside)."""
    decoded, _quarantined = J.decode_stream(spark, _feed(base))
    return decoded


def weather_stream_features(spark: SparkSession, base: str) -> DataFrame:
    """The four model features of every usable weather message."""
    return J.weather_feature_stream(spark, _feed(base))


def weather_stream_type_scoring(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Predicted traffic type of every usable weather message; trains a model first when none is given."""
    model_path = model_path or train_forest(spark, base).require_model()
    scored, _quarantined = J.scoring_stream(spark, model_path, _feed(base))
    return scored.select("event_id", "weather_type", "weather_severity", "lat", "lng", "prediction",
                         "predicted_type")


def stream_prediction_mix(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Running count of predicted traffic types per city over the weather stream."""
    model_path = model_path or train_forest(spark, base).require_model()
    return J.prediction_mix_stream(spark, model_path, _feed(base))


def congestion_delay_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Congestion messages whose stated delay is far above what their city's event history shows."""
    folder = f"{run_folder(spark, 'delay_thresholds')}/thresholds"
    write_table(delay_thresholds(events(spark, base)), folder)
    return J.delay_alert_stream(spark, spark.read.parquet(folder), _feed(base))


CONGESTION_DELAY_ALERTS_SQL = f"""
WITH h AS (SELECT city, avg(d) + 3 * stddev_samp(d) AS threshold
           FROM (SELECT city, {SQL_DELAY} AS d FROM road_events
                 WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL)
           GROUP BY city HAVING count(*) > 1)
SELECT DISTINCT partition_id, offset_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time, event_id, city, delay_min, threshold
FROM ({CONGESTION_FEED_SQL}) JOIN h USING (city) WHERE delay_min > threshold
"""


def live_prediction_review(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Do predicted traffic types match the traffic that arrives nearby; trains a model first when none is given."""
    model_path = model_path or train_forest(spark, base).require_model()
    return prediction_hits(*J.prediction_review_stream(spark, model_path, _feed(base)))


FEED_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT topic, partition_id, offset_id, arrival_time AT TIME ZONE 'UTC' AS arrival_time, value
FROM feed_messages
"""

HOURLY_CONGESTION_COUNTS_STREAM_SQL = f"""
SELECT fld[17] AS city, date_trunc('hour', try_strptime(fld[7], '%Y-%m-%d %H:%M:%S')) AS hour, count(*) AS n_events
FROM ({sql_split("feed_messages", "value", ["topic"], "topic = 'traffic-data'")})
WHERE n_fields = 20 AND fld[3] = 'Congestion' AND try_strptime(fld[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

RUNNING_DELAY_STATS_SQL = f"""
SELECT city, min(d) AS min_delay, max(d) AS max_delay, avg(d) AS avg_delay, count(*) AS n_events
FROM (SELECT city, {SQL_DELAY} AS d FROM road_events WHERE type = 'Congestion' AND city IS NOT NULL)
GROUP BY city
"""
