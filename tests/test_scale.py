"""Behaviour of the expensive operators on one hot city with awkward intervals.

The rows are made up for the test: one city holds every event, intervals run
from minutes to decades, some are inverted and some share one start time.
"""

from __future__ import annotations

from plain_join import plain_join
from pyspark.sql import functions as F

from roadlens.operators import pairs as P
from roadlens.operators import running
from roadlens.schema import EVENT_COLUMNS


def _hot_city(spark, n_traffic: int, n_weather: int):
    start = F.timestamp_seconds(F.lit(1_500_000_000) + (F.col("id") * 7919) % (60 * 86400))
    minutes = (
        F.when(F.col("id") % 97 == 0, F.lit(60 * 24 * 365 * 30))      # decades long
        .when(F.col("id") % 13 == 0, F.lit(60 * 24 * 9))              # days long
        .otherwise((F.col("id") * 31) % 240 + 1)
    )
    end = F.timestamp_seconds(F.unix_seconds(start) + minutes * 60)
    inverted = F.col("id") % 89 == 0
    same_start = F.col("id") % 211 == 0

    def side(n, source, prefix, type_):
        df = spark.range(n).select(
            F.concat(F.lit(prefix), F.col("id").cast("string")).alias("event_id"),
            F.lit(source).alias("source"),
            F.lit(type_).alias("type"),
            F.when(same_start, F.timestamp_seconds(F.lit(0))).when(inverted, end).otherwise(start).alias("start_time"),
            F.when(inverted, start).otherwise(end).alias("end_time"),
            (F.lit(40.0) + (F.col("id") % 50) / 1000.0).alias("lat"),
            (F.lit(-105.0) + (F.col("id") % 37) / 1000.0).alias("lng"),
            F.lit("Hot City").alias("city"),
        )
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                           for c in EVENT_COLUMNS])

    events = side(n_traffic, "T", "T-", "Congestion").unionByName(side(n_weather, "W", "W-", "Rain"))
    return events.select(*[F.col(c).cast(t) for c, t in zip(EVENT_COLUMNS, [
        "string", "string", "string", "string", "string", "string", "timestamp", "timestamp", "string",
        "double", "double", "double", "string", "string", "string", "string", "string", "string",
        "string", "string"])])


def _join_keys(events, most):
    """The rows of both sides at every join key, after crowded keys were cut."""
    widths, at = P.level_widths(), ["_k0", "_level", "_bucket", "_role"]
    load = P.measure_load(events, ["city"], F.col("source") == "T", widths, most)
    counts = []
    for source, side, met in (("T", "t_", "_w_levels"), ("W", "w_", "_t_levels")):
        rows = P._prepare(events.filter(F.col("source") == source), side, ["city"], widths).join(load.levels, "_k0", "left")
        keyed = P._emit(rows, side, widths, F.coalesce(met, F.lit(0)), natives_twice=side == "w_")
        # A row has at most two buckets per level, for each role it plays.
        assert keyed.count() <= 2 * len(widths) * rows.count() * (1 + (side == "w_"))
        counts.append(P._deal(keyed, side, load.splits, at).groupBy(*at, "_tp", "_wp").agg(F.count(F.lit(1)).alias(f"n_{side}")))
    return counts[0].join(counts[1], [*at, "_tp", "_wp"])


def _assert_plain_pairs(events):
    bucketed = P.event_pairs(events)
    plain = plain_join(events.filter("source = 'T'"), events.filter("source = 'W'"))
    key = F.pmod(F.xxhash64("t_event_id", "w_event_id"), F.lit(1_000_003))
    a = bucketed.agg(F.count(F.lit(1)), F.sum(key)).first()
    b = plain.agg(F.count(F.lit(1)), F.sum(key)).first()
    assert tuple(a) == tuple(b) and a[0] > 0


def test_hot_city_join_is_exact_and_spread(spark, monkeypatch):
    monkeypatch.setattr(P, "MAX_KEY_ROWS", 250)
    events = _hot_city(spark, 4000, 800).cache()
    _assert_plain_pairs(events)
    # Decades-long weather draws every row into one wide bucket; no part of it holds a tenth of the city.
    assert _join_keys(events, 250).agg(F.max("n_t_")).first()[0] < 4000 / 10


def test_city_crowded_into_two_hours_is_spread(spark, monkeypatch):
    """All events start within two hours, and half of them reach into the next two."""
    monkeypatch.setattr(P, "MAX_KEY_ROWS", 250)
    start = F.timestamp_seconds(F.lit(1_500_004_800) + F.monotonically_increasing_id() % 7000)
    events = _hot_city(spark, 3000, 1500).withColumn("start_time", start)
    events = events.withColumn("end_time", F.timestamp_seconds(F.unix_seconds("start_time") + 60 + F.hash("event_id") % 50)).cache()
    _assert_plain_pairs(events)
    largest = _join_keys(events, 250).agg(F.max("n_t_"), F.max("n_w_")).first()
    assert largest[0] < 3000 / 8 and largest[1] < 1500 / 4


def test_long_intervals_widen_the_search_in_their_city_only(spark):
    hot = _hot_city(spark, 300, 100)
    short = hot.filter(F.expr("abs(unix_seconds(end_time) - unix_seconds(start_time)) < 7200"))
    events = hot.unionByName(short.withColumn("city", F.lit("Calm City")))
    levels = P.measure_load(events, ["city"], F.col("source") == "T", P.level_widths()).levels
    assert [r["_k0"] for r in levels.collect()] == ["Hot City"]


def test_hot_city_trace_matches_single_scan(spark):
    events = _hot_city(spark, 3000, 0)
    rows = events.select(
        "city", "event_id",
        ((F.hash("event_id") % 50) + 50).alias("delay_min"),
        F.col("start_time").alias("arrival_time"),
        F.lit(0).alias("partition_id"),
        F.monotonically_increasing_id().alias("offset_id"),
    ).cache()
    chunked = running.delay_trace(rows)
    from pyspark.sql import Window

    w = Window.partitionBy("city").orderBy(*running.TRACE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    whole = rows.select(
        "city",
        F.row_number().over(Window.partitionBy("city").orderBy(*running.TRACE_ORDER)).cast("long").alias("seq"),
        "event_id",
        F.col("delay_min").cast("int").alias("delay_min"),
        F.min("delay_min").over(w).cast("int").alias("min_delay"),
        F.max("delay_min").over(w).cast("int").alias("max_delay"),
        F.avg("delay_min").over(w).alias("avg_delay"),
    )
    got = sorted((r.seq, r.event_id, r.min_delay, r.max_delay, round(r.avg_delay, 9)) for r in chunked.collect())
    exp = sorted((r.seq, r.event_id, r.min_delay, r.max_delay, round(r.avg_delay, 9)) for r in whole.collect())
    assert got == exp
