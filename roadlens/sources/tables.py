"""Readers for the event tables, raw event files and event topics.

Every reader applies a fixed schema (no inference), so scans prune columns
and push filters into Parquet, and a streaming read of the same table sees
the same columns as a batch read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.operators.lines import split_lines
from roadlens.schema import (
    DELAY_STATE_SCHEMA,
    DOCUMENT_SCHEMA,
    EVENT_SCHEMA,
    FEED_SCHEMA,
    LINE_SCHEMA,
    UPDATE_SCHEMA,
)
from roadlens.session import ensure_utc

# Default cap on messages per micro-batch of a topic subscription.
MAX_OFFSETS_PER_TRIGGER = 10_000_000

TABLE_SCHEMAS = {
    "road_events": EVENT_SCHEMA,
    "event_lines": LINE_SCHEMA,
    "feed_messages": FEED_SCHEMA,
    "congestion_docs": DOCUMENT_SCHEMA,
    "delay_state": DELAY_STATE_SCHEMA,
    "event_updates": UPDATE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one known table from a folder of Parquet tables."""
    ensure_utc(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def _stream_path(path: str) -> str:
    # The file stream source wants a folder or a pattern. A pattern that only
    # matches the path itself serves files and folders on any file system.
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a Parquet table (a file or a folder of files)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(table_path(base, name)))


def read_files_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Streaming read of the Parquet files that arrive in a folder or match a pattern."""
    ensure_utc(spark)
    return spark.readStream.schema(schema).parquet(path)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The typed event table.

    ``fmt="parquet"`` reads a typed table. ``fmt="csv"`` reads the raw event
    file by the grammar of the topic decoders: lines that are no event
    (headers, blank, short and long lines, unknown sources) are left out, and
    fields that do not parse are NULL.
    """
    ensure_utc(spark)
    if fmt == "parquet":
        return spark.read.schema(EVENT_SCHEMA).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unknown event format {fmt!r}")
    found, _ = split_lines(spark.read.text(path), "value")
    return found


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of an event file as ``(line_no, line)``, header included.

    A Parquet table of lines is read as it is; a text file gets its line
    positions from the file order. A missing path is an error.
    """
    ensure_utc(spark)
    if path.endswith(".parquet"):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return number_lines(spark.read.text(path))


def number_lines(text: DataFrame) -> DataFrame:
    """Give each line of a text scan its 0-based position in the file order.

    The monotonically increasing id holds the input partition in its upper
    bits and the row's position inside the partition in the lower 33 bits.
    Line numbers are that position plus the number of lines in all earlier
    partitions; the per-partition counts are one row per input partition, a
    table bounded by the partition count.
    """
    ids = text.select(
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_mid")
    ).select(
        "line",
        F.shiftright("_mid", 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    )
    from pyspark.sql import Window

    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"),
    )
    return ids.join(starts, "_part").select(
        (F.col("_start") + F.col("_pos")).cast("long").alias("line_no"), "line"
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    fmt: str = "kafka",
    options: dict | None = None,
    path: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """Messages of one event topic as ``(topic, partition_id, offset_id, arrival_time, value)``.

    ``fmt="kafka"`` subscribes through Spark's Kafka source (the connector
    must be on the class path); a stream starts from the latest offset and
    a batch read covers the earliest to the latest offset, unless
    ``options`` says otherwise. A stream takes at most
    ``MAX_OFFSETS_PER_TRIGGER`` messages per micro-batch by default, so a
    backlog (also under a run-once trigger) is split into bounded batches. ``fmt="parquet"`` reads a recorded feed table
    at ``path`` holding both topics and keeps ``topic``.
    """
    ensure_utc(spark)
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", topic)
        options.setdefault("startingOffsets", "latest" if stream else "earliest")
        if stream:
            options.setdefault("maxOffsetsPerTrigger", str(MAX_OFFSETS_PER_TRIGGER))
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**options).load()
        return raw.select(
            F.col("topic"),
            F.col("partition").cast("int").alias("partition_id"),
            F.col("offset").cast("long").alias("offset_id"),
            F.col("timestamp").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("a recorded feed needs its path")
    if stream:
        reader = spark.readStream.schema(FEED_SCHEMA).options(**options)
        df = reader.parquet(_stream_path(path))
    else:
        df = spark.read.schema(FEED_SCHEMA).parquet(path)
    return df if topic is None else df.filter(F.col("topic") == F.lit(topic))
