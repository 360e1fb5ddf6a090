"""Jams: congestion events of one city that touch in space and time, merged into connected groups.

Comparing all events with each other would be wasted work where traffic is
dense, as most of them belong to one jam anyway. So the search goes from
coarse to fine:

1. Space is cut into cells much smaller than the radius. Events in one cell are
   near each other, so those whose times overlap or touch form a span, found by
   a scan in time order. The spans of a cell never overlap.
2. Spans are paired by their city, time and the position of one of their events.
   Most distances decide at once whether any two events of the spans can, or
   must, be in reach.
3. Only where the distance leaves it open, and the two spans don't already
   belong to one jam, are their single events compared.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_M
from roadlens.operators.components import connected_components
from roadlens.operators.episodes import merge_touching
from roadlens.operators.pairs import DEFAULT_RADIUS_M, overlap, space_time_join
from roadlens.operators.reports import congestion_rows, with_delay
from roadlens.sources.sinks import written

CELLS_PER_RADIUS = 8


def cell(side_m: float) -> Column:
    """The cube of this side that holds a position on the globe; NULL where the position isn't finite."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    at = F.concat_ws(",", *[F.floor(axis * (EARTH_RADIUS_M / side_m)).cast("string") for axis in axes])
    return F.when(~F.isnan(axes[0] + axes[2]), at)


def jam_spans(events: DataFrame, side_m: float) -> tuple[DataFrame, DataFrame]:
    """The rows of ``events`` with the name of their ``span``, and one row per span.

    Spans have a number, ``id``, their rows and extent in time, the position of
    one of their events and whether all of them lie there. Events without a finite
    position only share spans with rows of the same event.
    """
    in_cells = events.withColumn("cell", F.coalesce(cell(side_m), F.concat(F.lit("?"), "event_id")))
    rows = merge_touching(in_cells, ["city", "cell"], chunk="year")
    rows = written(rows.withColumn("span", F.concat_ws(":", "cell", "_episode")).drop("cell", "_episode"), "jam_rows")
    at = F.struct("lat", "lng")
    spans = rows.groupBy("city", "span").agg(
        F.min(at).alias("at"), (F.min(at) == F.max(at)).alias("one_place"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    # The numbers hold as the table is written.
    return rows, written(spans.select(F.monotonically_increasing_id().alias("id"), "*", "at.*").drop("at"), "jam_spans")


def jam_links(rows: DataFrame, spans: DataFrame, radius_m: float, side_m: float) -> DataFrame:
    """Links between the numbers of spans that connect exactly those which belong to one jam."""
    names = spans.select("city", "span", "id")
    # Events with rows in several spans.
    again = written(rows.groupBy("city", "event_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "jam_repeated")
    again = rows.join(again, ["city", "event_id"]).join(names, ["city", "span"]).select("city", "event_id", "id").distinct()
    again = written(again, "jam_moved")
    moved = again.join(again.groupBy("city", "event_id").agg(F.min("id").alias("first")), ["city", "event_id"]).filter("id != first")

    # Two events of a cell are at most this far apart, with room for rounding.
    wide = side_m * sqrt(3) * 1.001
    places = spans.drop("span", "n_rows")
    near = space_time_join(places, places, ["city"], radius_m + 2 * wide, in_time=overlap).filter("t_id < w_id")
    single = F.col("t_one_place") & F.col("w_one_place")
    certain = F.col("distance_m") <= F.when(single, radius_m).otherwise(radius_m - 2 * wide)
    near = written(near.filter(certain | ~single).select(
        F.col("t_id").alias("a"), F.col("w_id").alias("b"), certain.alias("certain")), "jam_spans_near")
    links = written(moved.select("id", "first").union(near.filter("certain").select("a", "b")), "jam_links")

    undecided = near.filter("NOT certain")
    if undecided.isEmpty():
        return links
    groups = connected_components(links)
    for end in ("a", "b"):
        found = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        undecided = undecided.join(found, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    undecided = written(undecided.filter("a_group != b_group").select("a", "b"), "jam_undecided")
    open_ids = undecided.select(F.col("a").alias("id")).union(undecided.select("b")).distinct()
    events = rows.join(written(names.join(open_ids, "id"), "jam_open_spans"), ["city", "span"])
    events = written(events.select("id", "lat", "lng", "start_time", "end_time").distinct(), "jam_open_rows")
    # The events of both spans meet under the name of their pair.
    pair = F.concat_ws("|", "a", "b").alias("pair")
    sides = [undecided.select(F.col(end).alias("id"), pair).join(events, "id") for end in ("a", "b")]
    met = space_time_join(*sides, ["pair"], radius_m, in_time=overlap)
    return groups.toDF("a", "b").union(met.select("t_id", "w_id").distinct())


def congestion_jams(events: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """One row per jam of two or more congestion events.

    Events of one city are linked when they lie at most ``radius_m`` apart and
    their times overlap or touch; rows of one event id are always linked. A jam
    is everything connected through links. Columns: ``city, jam_id`` (the
    smallest event id), ``jam_start, jam_end, n_events, n_streets,
    max_delay_min``. Rows without id, city or position, or that end before they
    start, take no part.
    """
    usable = with_delay(congestion_rows(events)).dropna(subset=["event_id", "city", "lat", "lng"]).filter("end_time >= start_time")
    usable = usable.select("city", "event_id", "lat", "lng", "start_time", "end_time", "street", "delay_min")
    side = radius_m / CELLS_PER_RADIUS
    rows, spans = jam_spans(usable, side)
    groups = connected_components(jam_links(rows, spans, radius_m, side)).toDF("id", "jam")
    # The first span of a jam stands for it and has no row of its own.
    groups = groups.union(groups.select("jam", "jam").distinct())
    # A single row without links is no jam.
    jams = spans.join(groups, "id", "left").filter("jam IS NOT NULL OR n_rows > 1").select("city", "span", F.coalesce("jam", "id").alias("jam"))
    return (
        rows.join(jams, ["city", "span"])
        .groupBy("jam")
        .agg(
            F.min("city").alias("city"), F.min("event_id").alias("jam_id"), F.min("start_time").alias("jam_start"), F.max("end_time").alias("jam_end"),
            F.count_distinct("event_id").alias("n_events"), F.count_distinct("street").alias("n_streets"),
            F.max("delay_min").alias("max_delay_min"),
        )
        .filter("n_events >= 2")
        .drop("jam")
    )
