"""Typed schemas shared by the batch and streaming jobs.

The raw event file and the topic messages carry 20 comma-separated fields in a
fixed order. Every job types them once, into the columns below, so batch and
stream code can share expressions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Header names of the 20 CSV fields, in file order.
CSV_HEADER = [
    "EventId", "Source", "Type", "Severity", "TMC", "Description",
    "StartTime(UTC)", "EndTime(UTC)", "TimeZone", "LocationLat", "LocationLng",
    "Distance(mi)", "AirportCode", "Number", "Street", "Side", "City", "County",
    "State", "ZipCode",
]

# Column names of the typed event table, in the same order as CSV_HEADER.
EVENT_COLUMNS = [
    "event_id", "source", "type", "severity", "tmc", "description",
    "start_time", "end_time", "time_zone", "lat", "lng", "distance_mi",
    "airport_code", "street_number", "street", "side", "city", "county",
    "state", "zip_code",
]

TIME_COLUMNS = ("start_time", "end_time")
NUMBER_COLUMNS = ("lat", "lng", "distance_mi")

EVENT_SCHEMA = StructType(
    [
        StructField(
            name,
            TimestampType() if name in TIME_COLUMNS
            else DoubleType() if name in NUMBER_COLUMNS
            else StringType(),
            True,
        )
        for name in EVENT_COLUMNS
    ]
)

# All 20 fields as text: the schema of the raw CSV before typing.

LINE_SCHEMA = StructType(
    [StructField("line_no", LongType(), True), StructField("line", StringType(), True)]
)

# One message of an event topic, as received by a consumer.
FEED_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition_id", IntegerType(), True),
        StructField("offset_id", LongType(), True),
        StructField("arrival_time", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)

# Later event files, one row per delivered line.
UPDATE_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType(), True),
        StructField("batch_no", LongType(), True),
        StructField("sent_time", TimestampType(), True),
        StructField("line", StringType(), True),
    ]
)

# Stored congestion document.
DOCUMENT_SCHEMA = StructType(
    [
        StructField("doc_id", StringType(), True),
        StructField("event_id", StringType(), True),
        StructField("start_time", TimestampType(), True),
        StructField("end_time", TimestampType(), True),
        StructField("time_zone", StringType(), True),
        StructField("lat", DoubleType(), True),
        StructField("lng", DoubleType(), True),
        StructField("street", StringType(), True),
        StructField("city", StringType(), True),
        StructField("county", StringType(), True),
        StructField("state", StringType(), True),
        StructField("zip_code", StringType(), True),
        StructField("duration", IntegerType(), True),
    ]
)

DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields if f.name != "doc_id"]

# Saved running delay statistics, one row per city.
DELAY_STATE_SCHEMA = StructType(
    [
        StructField("city", StringType(), True),
        StructField("min_delay", IntegerType(), True),
        StructField("max_delay", IntegerType(), True),
        StructField("avg_delay", DoubleType(), True),
        StructField("n_events", LongType(), True),
    ]
)

TOPIC_TRAFFIC = "traffic-data"
TOPIC_WEATHER = "weather-data"

# Traffic event types known to the model, and weather types.
TRAFFIC_TYPES = [
    "Accident", "Broken-Vehicle", "Congestion", "Construction", "Event",
    "Lane-Blocked", "Flow-Incident",
]
WEATHER_TYPES = [
    "Rain", "Snow", "Fog", "Precipitation", "Severe-Cold", "Storm", "Hail", "Other",
]

__all__ = [
    "CSV_HEADER", "DELAY_STATE_SCHEMA", "DOCUMENT_COLUMNS",
    "DOCUMENT_SCHEMA", "EVENT_COLUMNS", "EVENT_SCHEMA", "FEED_SCHEMA",
    "LINE_SCHEMA", "NUMBER_COLUMNS", "TIME_COLUMNS",
    "TOPIC_TRAFFIC", "TOPIC_WEATHER", "TRAFFIC_TYPES", "UPDATE_SCHEMA", "WEATHER_TYPES",
]
