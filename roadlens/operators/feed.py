"""Topic feed operators: decoding, validation and the congestion feed.

They work on frames shaped like a topic subscription,
``(topic, partition_id, offset_id, arrival_time, value)``, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.csvline import event_columns, parse_time, unquote
from roadlens.functions.delay import delay_minutes
from roadlens.operators.lines import decodes, with_fields
from roadlens.schema import TOPIC_TRAFFIC, TOPIC_WEATHER

FEED_KEYS = ["topic", "partition_id", "offset_id"]
FEED_COLUMNS = ["topic", "partition_id", "offset_id", "arrival_time"]


def decode_feed(feed: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Typed event columns of every message whose value splits into exactly 20 fields."""
    split = with_fields(feed, "value").filter(decodes())
    return split.select(*FEED_COLUMNS, *event_columns(F.col("_fields"), names))


def undecodable(feed: DataFrame) -> DataFrame:
    """Messages whose value does not decode, with their coordinates in the feed."""
    return with_fields(feed, "value").filter(~decodes()).select(*FEED_COLUMNS, "value")


def sorted_feed(feed: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Decoded and undecodable messages side by side, so that one pass can write both.

    ``outcome`` is ``decoded`` for rows with typed event columns and
    ``undecodable`` for rows with the message's ``value``; the other columns are NULL.
    """
    split = with_fields(feed, "value").withColumn("_ok", F.coalesce(decodes(), F.lit(False)))
    split = split.withColumn("_fields", F.when(F.col("_ok"), F.col("_fields")))
    return split.select(
        *FEED_COLUMNS, *event_columns(F.col("_fields"), names), F.when(~F.col("_ok"), F.col("value")).alias("value"),
        F.when(F.col("_ok"), F.lit("decoded")).otherwise(F.lit("undecodable")).alias("outcome"),
    )


def offset_gaps(feed: DataFrame) -> DataFrame:
    """Per topic partition: offset range, rows, distinct offsets, gaps and redeliveries."""
    per_offset = feed.groupBy(*FEED_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_offset.groupBy("topic", "partition_id")
        .agg(
            F.min("offset_id").alias("min_offset"),
            F.max("offset_id").alias("max_offset"),
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .withColumn("n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct"))
        .withColumn("n_redelivered", F.col("n_rows") - F.col("n_distinct"))
    )


def misrouted(feed: DataFrame) -> DataFrame:
    """Per topic partition: messages, undecodable, misrouted and other-source counts."""
    split = with_fields(feed, "value")
    ok = decodes()
    src = unquote(F.get(F.col("_fields"), 1))
    wrong = ((src == "T") & (F.col("topic") == TOPIC_WEATHER)) | (
        (src == "W") & (F.col("topic") == TOPIC_TRAFFIC)
    )
    return split.groupBy("topic", "partition_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(~ok).alias("n_undecodable"),
        F.count_if(ok & F.coalesce(wrong, F.lit(False))).alias("n_misrouted"),
        F.count_if(ok & ~F.coalesce(src.isin("T", "W"), F.lit(False))).alias("n_other_source"),
    )


def arrival_lag(feed: DataFrame) -> DataFrame:
    """Lag between an event's start and its message's arrival, per topic."""
    split = with_fields(feed, "value").filter(decodes())
    start = parse_time(unquote(F.get(F.col("_fields"), 6)))
    lag = (F.unix_micros(F.col("arrival_time")) - F.unix_micros(start)) / F.lit(1_000_000.0)
    timed = split.select("topic", lag.alias("lag_s")).filter(F.col("lag_s").isNotNull())
    return timed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"),
        F.count_if(F.col("lag_s") > 3600).alias("n_late"),
    )


def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redeliveries are equal rows, any one stands."""
    return feed.dropDuplicates(FEED_KEYS).select(*FEED_COLUMNS, "value")


def congestion_feed(feed: DataFrame, city: str | None = None, topic: str = TOPIC_TRAFFIC,
                    type: str = "Congestion", extra: list[str] | None = None) -> DataFrame:
    """Congestion messages of the traffic topic with their delay, keyed by city.

    Kept: the value decodes, Type is exactly ``type`` and City is non-NULL
    (and equal to ``city`` when given). No source, period or duplicate test;
    every delivery counts.
    """
    names = ["event_id", "type", "description", "city", *(extra or [])]
    events = decode_feed(feed.filter(F.col("topic") == F.lit(topic)), list(dict.fromkeys(names)))
    kept = events.filter((F.col("type") == F.lit(type)) & F.col("city").isNotNull())
    if city is not None:
        kept = kept.filter(F.col("city") == F.lit(city))
    return kept.withColumn("delay_min", delay_minutes("description"))


def congestion_feed_rows(feed: DataFrame, city: str | None = None) -> DataFrame:
    """The published layout of the congestion feed."""
    return congestion_feed(feed, city).select(
        "city", "event_id", "delay_min", "partition_id", "offset_id", "arrival_time"
    )


def accident_messages(feed: DataFrame, topic: str = TOPIC_TRAFFIC) -> DataFrame:
    """Traffic-topic messages that decode with Source ``T`` and Type ``Accident``."""
    events = decode_feed(feed.filter(F.col("topic") == F.lit(topic)), ["source", "type", "city"])
    return events.filter((F.col("source") == "T") & (F.col("type") == "Accident"))


def hourly_congestion(feed: DataFrame, topic: str = TOPIC_TRAFFIC) -> DataFrame:
    """Decoded congestion messages with the UTC hour of their start (NULL starts dropped)."""
    events = decode_feed(feed.filter(F.col("topic") == F.lit(topic)), ["type", "start_time", "city"])
    return events.filter((F.col("type") == "Congestion") & F.col("start_time").isNotNull()).withColumn(
        "hour", F.date_trunc("hour", F.col("start_time"))
    )
