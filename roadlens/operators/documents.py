"""Congestion documents: shaping, newest-version selection, merging and reconciliation.

A document is one congestion event with its delay (``duration``). Versions
of one event are resolved by a keyed aggregation (``max_by``), never by
sorting a whole table, so the work is one shuffle on ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.feed import congestion_feed
from roadlens.operators.quality import latest_documents
from roadlens.schema import TOPIC_TRAFFIC

DOC_FIELDS = [
    "event_id", "start_time", "end_time", "time_zone", "lat", "lng", "street",
    "city", "county", "state", "zip_code", "duration",
]
DELIVERY_ORDER = ["arrival_time", "partition_id", "offset_id"]


def document_rows(feed: DataFrame, city: str | None = None, topic: str = TOPIC_TRAFFIC) -> DataFrame:
    """One document row per counted congestion message (every delivery), with its delivery order."""
    extra = ["start_time", "end_time", "time_zone", "lat", "lng", "street", "county", "state", "zip_code"]
    rows = congestion_feed(feed, city, topic=topic, extra=extra)
    return rows.withColumn("duration", F.col("delay_min")).select(*DOC_FIELDS, *DELIVERY_ORDER)


def newest_documents(rows: DataFrame) -> DataFrame:
    """One document per event: the delivery with the latest (arrival, partition, offset)."""
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    return rows.groupBy("event_id").agg(
        F.max_by(F.struct(*DOC_FIELDS), order).alias("_d")
    ).select("_d.*")


def feed_documents(feed: DataFrame, city: str | None = None) -> DataFrame:
    """Documents of the traffic topic, one per event id, newest delivery winning."""
    return newest_documents(document_rows(feed, city))


def merge_documents(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` documents into ``stored`` ones, one document per event id.

    The stored side is first reduced to each event's document with the
    greatest ``doc_id``. The new document wins where both exist (origin
    ``feed``), otherwise the stored one stands (origin ``stored``). ``doc_id``
    keeps the greatest stored id, NULL for events never stored.
    """
    standing = latest_documents(stored).select(
        "doc_id", *[F.col(c).alias(f"s_{c}") for c in DOC_FIELDS]
    )
    fresh = new.select(F.lit(True).alias("is_new"), *[F.col(c).alias(f"n_{c}") for c in DOC_FIELDS])
    both = standing.join(fresh, F.col("s_event_id") == F.col("n_event_id"), "full_outer")
    from_feed = F.coalesce("is_new", F.lit(False))
    return both.select(
        F.coalesce("n_event_id", "s_event_id").alias("event_id"),
        "doc_id",
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("stored")).alias("origin"),
        *[
            F.when(from_feed, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
            for c in DOC_FIELDS if c != "event_id"
        ],
    )


def reconcile_durations(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Events whose standing stored duration differs from the duration read from the feed."""
    standing = latest_documents(stored).select("event_id", F.col("duration").alias("stored_duration"))
    fresh = new.select("event_id", F.col("duration").alias("feed_duration"))
    return (
        standing.join(fresh, "event_id")
        .filter(F.col("stored_duration") != F.col("feed_duration"))
        .withColumn("diff", (F.col("feed_duration") - F.col("stored_duration")).cast("int"))
    )
