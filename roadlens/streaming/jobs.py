"""Structured Streaming jobs over the event topics and the event table.

Each job reads its input as a stream, keeps its progress (and state) in a
checkpoint folder and writes to a sink folder. With ``available_now=True``
it processes everything available and stops, then returns its result read
back as a batch DataFrame; with ``available_now=False`` it keeps running
with a 30-second micro-batch trigger and returns the running query.

Topic input is either a recorded feed table (``feed_path``, Parquet with
``topic, partition_id, offset_id, arrival_time, value``) or a live Kafka
subscription (``fmt="kafka"`` and ``options``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from roadlens.functions.codes import traffic_label
from roadlens.ml.model import FEATURES, load_model, predict, weather_features
from roadlens.operators import documents as docs_ops
from roadlens.operators import feed as feed_ops
from roadlens.operators import running
from roadlens.operators import updates as update_ops
from roadlens.operators.filters import matching
from roadlens.operators.reports import with_delay
from roadlens.schema import DOCUMENT_SCHEMA, TOPIC_TRAFFIC, TOPIC_WEATHER, UPDATE_SCHEMA
from roadlens.session import run_folder
from roadlens.sources.sinks import write_documents
from roadlens.sources.tables import read_files_stream, read_table_stream, read_topic
from roadlens.streaming import runner


@dataclass
class Folders:
    """Where one run of a stream job keeps its checkpoint and its output."""

    checkpoint: str
    out: str

    @classmethod
    def of(cls, spark: SparkSession, name: str, checkpoint: str | None, out: str | None) -> "Folders":
        base = run_folder(spark, name) if checkpoint is None or out is None else None
        return cls(checkpoint or f"{base}/checkpoint", out or f"{base}/out")


def topic_stream(spark: SparkSession, topic: str | None, feed_path: str | None = None,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Messages of a topic as a stream (``topic=None``: all topics of a recorded feed)."""
    return read_topic(spark, topic, fmt=fmt, options=options, path=feed_path, stream=True)


STATE_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("min_delay", IntegerType()),
    StructField("max_delay", IntegerType()),
    StructField("sum_delay", LongType()),
    StructField("n_events", LongType()),
])


def _finish(state: DataFrame) -> DataFrame:
    return running.finish_state(state)


def congestion_feed_stream(spark: SparkSession, feed_path: str | None = None, city: str | None = None,
                           checkpoint: str | None = None, out: str | None = None,
                           available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """Congestion messages of the traffic topic with their delay, written as they arrive."""
    f = Folders.of(spark, "congestion_feed", checkpoint, out)
    rows = feed_ops.congestion_feed_rows(topic_stream(spark, TOPIC_TRAFFIC, feed_path, fmt, options), city)
    q = runner.start(rows, f.checkpoint, path=f.out, available_now=available_now)
    return runner.read_sink(spark, f.out, rows.schema) if available_now else q


def delay_state_stream(spark: SparkSession, feed_path: str | None = None, city: str | None = None,
                       checkpoint: str | None = None, out: str | None = None,
                       available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                       interval: str = runner.DEPLOYED_TRIGGER, topic: str = TOPIC_TRAFFIC,
                       preview: int | None = None):
    """Running minimum, maximum, mean and count of congestion delay per city, from the traffic topic.

    Runs every ``interval`` (30 s as deployed) unless ``available_now``; with
    ``preview`` each batch's changed cities are printed (first ``preview`` rows).
    """
    f = Folders.of(spark, "delay_state", checkpoint, out)
    rows = feed_ops.congestion_feed(topic_stream(spark, topic, feed_path, fmt, options), city, topic=topic)
    q = runner.start_update_log(running.state_aggregates(rows), f.out, f.checkpoint, keys=["city"],
                                available_now=available_now, interval=interval, preview=preview)
    if not available_now:
        return q
    return _finish(runner.read_update_log(spark, f.out, ["city"], STATE_SCHEMA))


def document_stream(spark: SparkSession, feed_path: str | None = None, city: str | None = None,
                    checkpoint: str | None = None, out: str | None = None,
                    available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                    sink_format: str = "parquet", sink_options: dict | None = None,
                    topic: str = TOPIC_TRAFFIC, interval: str = runner.DEPLOYED_TRIGGER):
    """Congestion documents of the traffic topic, upserted on the event id.

    The stream's state holds each event's newest delivery, so a delivery that
    arrives late never replaces a newer document: the document written for its
    event is the newest one again. Every micro-batch writes the documents of
    the events it touched in bulk, to the log under ``<out>/documents`` and,
    with the format of a document store connector (for example ``"mongodb"``),
    to the store, where they replace the documents of the same events;
    ``sink_options`` adds to the connector's options. Messages that do not
    decode are set aside in ``<out>/quarantine`` by a query of its own.
    Returns the documents (or both running queries).
    """
    f = Folders.of(spark, "congestion_documents", checkpoint, out)
    feed = topic_stream(spark, topic, feed_path, fmt, options)
    newest = docs_ops.newest_documents(docs_ops.document_rows(feed, city, topic=topic))
    store = None
    if sink_format != "parquet":
        store = lambda changed: write_documents(changed, sink_format, options=sink_options)
    q = runner.start_update_log(newest, f"{f.out}/documents", f"{f.checkpoint}/documents", keys=["event_id"],
                                available_now=available_now, interval=interval, also=store)
    bad = runner.start(feed_ops.undecodable(feed), f"{f.checkpoint}/quarantine", path=f"{f.out}/quarantine",
                       available_now=available_now, interval=interval)
    if not available_now:
        return q, bad
    return runner.read_update_log(spark, f"{f.out}/documents", ["event_id"], newest.schema)


VERSIONED_SCHEMA = StructType([
    *[f for f in DOCUMENT_SCHEMA.fields if f.name != "doc_id"],
    StructField("sent_time", TimestampType()), StructField("delivery_id", LongType()),
    StructField("n_received", LongType()), StructField("n_stale", LongType()),
])


def versioned_document_stream(spark: SparkSession, updates_path: str, checkpoint: str | None = None,
                              out: str | None = None, available_now: bool = True):
    """Congestion documents of event files that send an event again whenever it develops.

    Each micro-batch is decoded in one pass, which also sets aside the lines
    that are no event (``outcome`` is ``rejected`` in ``<out>/deliveries``).
    Its congestion documents are merged into those stored by earlier batches:
    a document only gives way to a newer version, whatever file brought it.
    A batch that is run again sees the store as it was before it. Returns the
    documents with the number of deliveries and of those that came too late.
    """
    f = Folders.of(spark, "versioned_documents", checkpoint, out)
    lines = read_files_stream(spark, updates_path, UPDATE_SCHEMA)
    decoded = update_ops.decoded_updates(lines)
    deliveries, store = f"{f.out}/deliveries", f"{f.out}/documents"
    write, keys = runner.batch_writer(deliveries, partition_by="outcome"), ["event_id"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write(batch, batch_id)
        arrived = runner.read_batch(session, deliveries, batch_id, batch.schema)
        stored = runner.read_update_log(session, store, keys, VERSIONED_SCHEMA, before=batch_id)
        merged = update_ops.merge_versions(stored, update_ops.congestion_versions(arrived))
        runner.batch_writer(store)(merged.select(*VERSIONED_SCHEMA.names), batch_id)
        runner.snapshot_if_due(session, store, keys, VERSIONED_SCHEMA, batch_id)

    q = runner.start(decoded, f.checkpoint, foreach_batch=merge, available_now=available_now)
    return runner.read_update_log(spark, store, keys, VERSIONED_SCHEMA) if available_now else q


def congestion_monitor(spark: SparkSession, feed_path: str | None = None, city: str | None = None,
                       checkpoint: str | None = None, out: str | None = None,
                       available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                       topic: str = TOPIC_TRAFFIC, interval: str = runner.DEPLOYED_TRIGGER,
                       preview: int | None = None):
    """The congestion monitor: documents and running delay statistics from the traffic topic.

    Two queries over the same subscription, each with its own checkpoint
    under ``checkpoint``: the document upsert and the per-city state.
    Returns ``(statistics, documents)`` (or the running queries).
    """
    f = Folders.of(spark, "congestion_monitor", checkpoint, out)
    documents = document_stream(spark, feed_path, city, f"{f.checkpoint}/documents", f"{f.out}/documents",
                                available_now, fmt, options, topic=topic, interval=interval)
    stats = delay_state_stream(spark, feed_path, city, f"{f.checkpoint}/state", f"{f.out}/state",
                               available_now, fmt, options, interval=interval, topic=topic, preview=preview)
    return (stats, documents) if available_now else (stats, *documents)


def event_delay_stream(spark: SparkSession, events_path: str, checkpoint: str | None = None,
                       out: str | None = None, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Running congestion delay statistics per city over the event table read as a stream."""
    f = Folders.of(spark, "event_delay_state", checkpoint, out)
    base, name = events_path.rsplit("/", 1)
    events = read_table_stream(spark, base, name.removesuffix(".parquet"), max_files_per_trigger)
    rows = with_delay(matching(events, type="Congestion").filter(F.col("city").isNotNull()))
    q = runner.start_update_log(running.state_aggregates(rows), f.out, f.checkpoint, keys=["city"],
                                available_now=available_now)
    if not available_now:
        return q
    return _finish(runner.read_update_log(spark, f.out, ["city"], STATE_SCHEMA))


def dedup_stream(spark: SparkSession, feed_path: str | None = None, checkpoint: str | None = None,
                 out: str | None = None, available_now: bool = True, fmt: str = "parquet",
                 options: dict | None = None):
    """The feed with redeliveries dropped: one row per (topic, partition, offset).

    The seen keys live in the state store (use the RocksDB provider for
    large feeds); a redelivery arriving in any later batch is still dropped.
    """
    f = Folders.of(spark, "feed_dedup", checkpoint, out)
    feed = topic_stream(spark, None, feed_path, fmt, options)
    unique = feed_ops.dedup_messages(feed)
    q = runner.start(unique, f.checkpoint, path=f.out, available_now=available_now)
    return runner.read_sink(spark, f.out, unique.schema) if available_now else q


def decode_stream(spark: SparkSession, feed_path: str | None = None, checkpoint: str | None = None,
                  out: str | None = None, available_now: bool = True, fmt: str = "parquet",
                  options: dict | None = None):
    """Typed event rows of both topics; undecodable messages are set aside.

    Each message is decoded once: one pass writes both kinds of rows. Returns ``(decoded, quarantined)`` read back, or the running query.
    """
    f = Folders.of(spark, "feed_decode", checkpoint, out)
    feed = topic_stream(spark, None, feed_path, fmt, options)
    names = ["event_id", "source", "type", "severity", "description", "start_time", "end_time",
             "lat", "lng", "distance_mi", "city", "state"]
    q = runner.start(feed_ops.sorted_feed(feed, names), f.checkpoint, available_now=available_now,
                     foreach_batch=runner.batch_writer(f.out, partition_by="outcome"))
    if not available_now:
        return q
    return tuple(
        runner.read_batches(spark, f.out, rows.schema, outcome=outcome).drop(runner.BATCH_COLUMN)
        for outcome, rows in (("decoded", feed_ops.decode_feed(feed, names)), ("undecodable", feed_ops.undecodable(feed)))
    )


HOURLY_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("hour", TimestampType()),
    StructField("n_events", LongType()),
])


def hourly_congestion_stream(spark: SparkSession, feed_path: str | None = None,
                             checkpoint: str | None = None, out: str | None = None,
                             available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """Congestion messages per city and UTC event hour; late messages still count in their hour.

    No watermark: the state keeps every (city, hour) group, so no message is
    ever dropped for arriving late.
    """
    f = Folders.of(spark, "hourly_congestion", checkpoint, out)
    rows = feed_ops.hourly_congestion(topic_stream(spark, TOPIC_TRAFFIC, feed_path, fmt, options))
    agg = rows.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("n_events"))
    q = runner.start_update_log(agg, f.out, f.checkpoint, keys=["city", "hour"], available_now=available_now)
    if not available_now:
        return q
    return runner.read_update_log(spark, f.out, ["city", "hour"], HOURLY_SCHEMA)


ACCIDENT_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("n_events", LongType()),
    StructField("last_arrival", TimestampType()),
])


def accident_count_stream(spark: SparkSession, feed_path: str | None = None,
                          checkpoint: str | None = None, out: str | None = None,
                          available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """Accident messages per city and the latest arrival among them, kept current."""
    f = Folders.of(spark, "accident_counts", checkpoint, out)
    rows = feed_ops.accident_messages(topic_stream(spark, TOPIC_TRAFFIC, feed_path, fmt, options))
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("arrival_time").alias("last_arrival")
    )
    q = runner.start_update_log(agg, f.out, f.checkpoint, keys=["city"], available_now=available_now)
    if not available_now:
        return q
    return runner.read_update_log(spark, f.out, ["city"], ACCIDENT_SCHEMA)


TRACE_ROWS = StructType([
    StructField("city", StringType()),
    StructField("event_id", StringType()),
    StructField("delay_min", IntegerType()),
    StructField("arrival_time", TimestampType()),
    StructField("partition_id", IntegerType()),
    StructField("offset_id", LongType()),
])


SCANNED_ROWS = StructType([
    *TRACE_ROWS.fields, StructField("minute", TimestampType()), StructField("r", IntegerType()),
    StructField("r_sum", LongType()), StructField("r_min", IntegerType()), StructField("r_max", IntegerType()),
])
MINUTE_TOTALS = StructType([
    StructField("city", StringType()), StructField("minute", TimestampType()), StructField("n", LongType()),
    StructField("total", LongType()), StructField("least", IntegerType()), StructField("most", IntegerType()),
    StructField("held", LongType()),
])


def delay_trace_stream(spark: SparkSession, feed_path: str | None = None, city: str | None = None,
                       checkpoint: str | None = None, out: str | None = None,
                       available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                       max_files_per_trigger: int | None = None):
    """Per congestion message, its city's running minimum, maximum and mean delay including it.

    The stream stores every minute of arrivals in a city as it was scanned,
    with its totals. A micro-batch scans the minutes its messages belong to
    again, together with what was stored for them, and leaves all others as
    they are. So a message that arrives late takes its place in the order,
    however the stream was cut into micro-batches or restarted.
    ``read_delay_trace`` adds up the totals and joins them to the stored rows.
    """
    f = Folders.of(spark, "delay_trace", checkpoint, out)
    opts = dict(options or {})
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    rows = feed_ops.congestion_feed_rows(topic_stream(spark, TOPIC_TRAFFIC, feed_path, fmt, opts), city)
    write_rows, write_totals = (runner.batch_writer(f"{f.out}/{name}") for name in ("rows", "totals"))

    def scan(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Messages are read, decoded and written once; the later steps use what was written.
        runner.batch_writer(f"{f.out}/arrived")(batch, batch_id)
        fresh = runner.read_batch(session, f"{f.out}/arrived", batch_id, batch.schema)
        minutes = fresh.select("city", F.date_trunc("minute", "arrival_time").alias("minute")).distinct()
        stored = _trace_totals(session, f.out, before=batch_id).join(minutes, ["city", "minute"], "left_semi")
        # One number for each earlier batch whose minutes changed; only their folders are read.
        held = [r.held for r in stored.select("held").distinct().collect()]
        old = [runner.read_batch(session, f"{f.out}/rows", n, SCANNED_ROWS).join(
            stored.filter(F.col("held") == n), ["city", "minute"], "left_semi") for n in held]
        for part in old:
            fresh = fresh.unionByName(part.select(*TRACE_ROWS.names))
        write_rows(running.scan_minutes(fresh), batch_id)
        scanned = runner.read_batch(session, f"{f.out}/rows", batch_id, SCANNED_ROWS)
        write_totals(running.minute_totals(scanned, F.lit(batch_id).cast("long").alias("held")), batch_id)
        runner.snapshot_if_due(session, f"{f.out}/totals", ["city", "minute"], MINUTE_TOTALS, batch_id)

    q = runner.start(rows.select(*TRACE_ROWS.names), f.checkpoint, foreach_batch=scan, available_now=available_now)
    return read_delay_trace(spark, f.out) if available_now else q


def _trace_totals(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Totals of every city and minute, and the batch that holds its scanned rows."""
    return runner.read_update_log(spark, f"{out}/totals", ["city", "minute"], MINUTE_TOTALS, before)


def read_delay_trace(spark: SparkSession, out: str) -> DataFrame:
    """The per-message trace over everything a ``delay_trace_stream`` has stored in ``out``."""
    scanned = runner.read_batches(spark, f"{out}/rows", SCANNED_ROWS).withColumnRenamed(runner.BATCH_COLUMN, "held")
    return running.join_minutes(scanned, _trace_totals(spark, out), ["city", "minute", "held"])


def weather_feature_stream(spark: SparkSession, feed_path: str | None = None,
                           checkpoint: str | None = None, out: str | None = None,
                           available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """The four model features of every decodable weather message with coordinates."""
    f = Folders.of(spark, "weather_features", checkpoint, out)
    events = feed_ops.decode_feed(topic_stream(spark, TOPIC_WEATHER, feed_path, fmt, options),
                                  ["event_id", "type", "severity", "lat", "lng"])
    features = weather_features(events)
    q = runner.start(features, f.checkpoint, path=f.out, available_now=available_now)
    return runner.read_sink(spark, f.out, features.schema) if available_now else q


def scoring_stream(spark: SparkSession, model_path: str, feed_path: str | None = None,
                   checkpoint: str | None = None, out: str | None = None,
                   available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                   topic: str = TOPIC_WEATHER, preview: int | None = None):
    """Predict a traffic type for every weather message; set aside the ones that cannot be scored.

    The model is loaded once, when the job starts. Messages that do not
    decode or lack coordinates are set aside with their topic coordinates and
    the reason. One pass decodes, scores and writes a batch. With ``preview``
    the first ``preview`` predictions of every batch are printed. Returns
    ``(scored, quarantined)`` or the running query.
    """
    f = Folders.of(spark, "weather_scoring", checkpoint, out)
    model = load_model(model_path)
    feed = topic_stream(spark, topic, feed_path, fmt, options)
    events = feed_ops.sorted_feed(feed, ["event_id", "type", "severity", "lat", "lng", "city"])
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    reason = F.when(F.col("outcome") == "undecodable", F.lit("decode")).when(~located, F.lit("coordinates"))
    events = events.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("scored")).otherwise(F.lit("quarantine")))
    # The model takes no NULLs. Rows that can't be scored get a value that is never read.
    features = weather_features(events.fillna(0.0, ["lat", "lng"]), [*feed_ops.FEED_COLUMNS, "event_id", "city", "reason", "outcome"])
    rows = predict(model, features)
    write = runner.batch_writer(f.out, partition_by="outcome")
    scored_columns = ["event_id", "city", *FEATURES, "prediction", "predicted_type"]

    def score(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if preview:
            written = runner.read_batch(batch.sparkSession, f.out, batch_id, rows.schema)
            written.filter("outcome = 'scored'").select(*scored_columns).show(preview, truncate=False)

    q = runner.start(rows, f.checkpoint, foreach_batch=score, available_now=available_now)
    if not available_now:
        return q
    return tuple(
        runner.read_batches(spark, f.out, rows.select(*columns).schema, outcome=outcome).drop(runner.BATCH_COLUMN)
        for outcome, columns in (("scored", scored_columns), ("quarantine", [*feed_ops.FEED_COLUMNS, "reason"]))
    )


MIX_SCHEMA = StructType([
    StructField("city", StringType()),
    StructField("predicted_type", StringType()),
    StructField("n_events", LongType()),
])


def prediction_mix_stream(spark: SparkSession, model_path: str, feed_path: str | None = None,
                          checkpoint: str | None = None, out: str | None = None,
                          available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """Running count of predicted traffic types per city over the scored weather stream."""
    f = Folders.of(spark, "prediction_mix", checkpoint, out)
    model = load_model(model_path)
    events = feed_ops.decode_feed(topic_stream(spark, TOPIC_WEATHER, feed_path, fmt, options),
                                  ["event_id", "type", "severity", "lat", "lng", "city"])
    scored = predict(model, weather_features(events, ["event_id", "city"]))
    agg = scored.groupBy("city", "predicted_type").agg(F.count(F.lit(1)).alias("n_events"))
    q = runner.start_update_log(agg, f.out, f.checkpoint, keys=["city", "predicted_type"], available_now=available_now)
    if not available_now:
        return q
    return runner.read_update_log(spark, f.out, ["city", "predicted_type"], MIX_SCHEMA)


ALERT_COLUMNS = ["partition_id", "offset_id", "arrival_time", "event_id", "city", "delay_min", "threshold"]


def delay_alert_stream(spark: SparkSession, thresholds: DataFrame, feed_path: str | None = None,
                       checkpoint: str | None = None, out: str | None = None,
                       available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """Congestion messages whose stated delay is above their city's ``threshold``, each written once.

    ``thresholds`` (``city, threshold``) is read again for every micro-batch,
    so it should be a written table. Only alerts are remembered to drop their
    redelivered copies.
    """
    f = Folders.of(spark, "delay_alerts", checkpoint, out)
    rows = feed_ops.congestion_feed_rows(topic_stream(spark, TOPIC_TRAFFIC, feed_path, fmt, options))
    high = rows.join(thresholds, "city").filter(F.col("delay_min") > F.col("threshold"))
    alerts = high.dropDuplicates(["partition_id", "offset_id"]).select(*ALERT_COLUMNS)
    q = runner.start(alerts, f.checkpoint, path=f.out, available_now=available_now)
    return runner.read_sink(spark, f.out, alerts.schema) if available_now else q


WHERE_AND_WHEN = ["city", "start_time", "end_time", "lat", "lng"]


def prediction_review_stream(spark: SparkSession, model_path: str, feed_path: str | None = None,
                             checkpoint: str | None = None, out: str | None = None,
                             available_now: bool = True, fmt: str = "parquet", options: dict | None = None,
                             preview: int | None = 100):
    """Predictions from weather messages beside the traffic messages they can be checked against.

    The model is loaded once, when the job starts. The stream stores both
    kinds of message, redelivered copies dropped; pairing them is left to the
    reader, so it doesn't matter which of two messages came first or how late.
    With ``preview`` the first ``preview`` predictions of every batch are
    printed. Returns ``(scored, traffic)`` or the running query.
    """
    f = Folders.of(spark, "prediction_review", checkpoint, out)
    model = load_model(model_path)
    feed = feed_ops.dedup_messages(topic_stream(spark, None, feed_path, fmt, options))

    def scored_weather(messages: DataFrame) -> DataFrame:
        events = feed_ops.decode_feed(messages.filter(F.col("topic") == TOPIC_WEATHER), ["type", "severity", *WHERE_AND_WHEN])
        return predict(model, weather_features(events, WHERE_AND_WHEN[:3]))

    def labelled_traffic(messages: DataFrame) -> DataFrame:
        events = feed_ops.decode_feed(messages.filter(F.col("topic") == TOPIC_TRAFFIC), ["type", *WHERE_AND_WHEN])
        return events.select(*WHERE_AND_WHEN, traffic_label("type").alias("label")).filter("label <> -1")

    def store(batch: DataFrame, batch_id: int) -> None:
        # The batch comes out of the state that drops copies, so it is kept for both writes.
        batch.persist()
        try:
            runner.batch_writer(f"{f.out}/traffic")(labelled_traffic(batch), batch_id)
            runner.batch_writer(f"{f.out}/scored")(scored_weather(batch), batch_id)
        finally:
            batch.unpersist()
        if preview:
            runner.read_batch(batch.sparkSession, f"{f.out}/scored", batch_id).show(preview, truncate=False)

    q = runner.start(feed, f.checkpoint, foreach_batch=store, available_now=available_now)
    if not available_now:
        return q
    return tuple(
        runner.read_batches(spark, f"{f.out}/{name}", rows.schema).drop(runner.BATCH_COLUMN)
        for name, rows in (("scored", scored_weather(feed)), ("traffic", labelled_traffic(feed)))
    )
