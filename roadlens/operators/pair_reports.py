"""Reports over the traffic-weather pairs, and the model's training rows.

A traffic row is identified through the pairing by its id, its type and the
columns the pairing reads (city, times, position); two rows equal in those
have exactly the same pairs. Reports that need per-row answers count the
rows per such key and join the keys back null-safely, so repeated rows keep
their own count and re-issued versions of an event stay apart, while the
long description text never travels through the join (the delay report
carries the delay read from it, an integer, instead).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.codes import severity_code, traffic_label, weather_type_code
from roadlens.functions.delay import delay_minutes
from roadlens.operators.filters import by_source, matching
from roadlens.operators.pairs import space_time_join
from roadlens.operators.reports import with_share

ROW_KEY = ["event_id", "type", "city", "start_time", "end_time", "lat", "lng"]
DELAY_KEY = [*ROW_KEY, "delay_min"]


def with_traffic_delay(events: DataFrame) -> DataFrame:
    """The event table with ``delay_min`` read from the text of traffic rows (NULL for weather)."""
    return events.withColumn(
        "delay_min", F.when(F.col("source") == "T", delay_minutes("description"))
    )


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _traffic_keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(*[F.col(f"t_{c}").alias(c) for c in ROW_KEY])


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Per city: pairs, distinct traffic ids and distinct weather ids among them."""
    return pairs.groupBy(F.col("t_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("t_event_id").alias("n_traffic"),
        F.count_distinct("w_event_id").alias("n_weather"),
    )


def exposure_by_type(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Share of traffic rows of each type with at least one paired weather event."""
    traffic = by_source(events, "T").groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    exposed = _traffic_keys(pairs).distinct().withColumn("_exposed", F.lit(1))
    flagged = traffic.join(exposed, _null_safe(traffic, exposed, ROW_KEY), "left").select(
        traffic["type"], "_copies", "_exposed"
    )
    return flagged.groupBy("type").agg(
        F.sum("_copies").alias("n_events"),
        F.coalesce(F.sum(F.when(F.col("_exposed") == 1, F.col("_copies"))), F.lit(0)).alias("n_exposed"),
    ).withColumn("share", F.col("n_exposed") / F.col("n_events"))


def delay_under_weather(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mean stated delay of congestion rows per weather code of their pairs, -1 for unpaired.

    ``events`` and ``pairs`` carry ``delay_min`` (see ``with_traffic_delay``).
    A row with pairs of several weather codes counts once under each code.
    """
    rows = matching(by_source(events, "T"), type="Congestion")
    keyed = rows.groupBy(*DELAY_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    codes = (
        pairs.filter(F.col("t_type") == "Congestion")
        .select(*[F.col(f"t_{c}").alias(c) for c in DELAY_KEY], weather_type_code("w_type").alias("_code"))
        .distinct()
    )
    joined = keyed.join(codes, _null_safe(keyed, codes, DELAY_KEY), "left").select(
        F.coalesce(codes["_code"], F.lit(-1)).alias("weather_type"),
        "_copies",
        keyed["delay_min"].alias("_delay"),
    )
    return joined.groupBy("weather_type").agg(
        F.sum("_copies").alias("n_events"),
        (F.sum(F.col("_copies") * F.col("_delay")) / F.sum("_copies")).alias("avg_delay_min"),
    )


def training_rows(pairs: DataFrame, *extra: Column) -> DataFrame:
    """One coded row per pair whose traffic type is known to the model, with ``extra`` columns of the pairs."""
    return pairs.select(
        F.col("t_event_id").alias("traffic_id"),
        F.col("w_event_id").alias("weather_id"),
        traffic_label("t_type").alias("label"),
        weather_type_code("w_type").alias("weather_type"),
        severity_code("w_severity").alias("weather_severity"),
        F.col("w_lat").alias("lat"),
        F.col("w_lng").alias("lng"),
        *extra,
    ).filter(F.col("label") != -1)


def mix_by_weather(rows: DataFrame) -> DataFrame:
    """Distribution of traffic labels within each weather code."""
    counts = rows.groupBy("weather_type", "label").agg(F.count(F.lit(1)).alias("n_pairs"))
    return with_share(counts, "n_pairs", within=["weather_type"])


def label_shares(rows: DataFrame) -> DataFrame:
    """Label counts and shares; ``is_majority`` marks the largest (ties: smallest label)."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_pairs"))
    everything = Window.partitionBy()
    top = F.min_by(F.col("label"), F.struct(-F.col("n_pairs"), F.col("label"))).over(everything)
    return with_share(counts, "n_pairs").withColumn("is_majority", F.col("label") == top)


def radius_sweep(pairs: DataFrame, radii_m: tuple[float, ...]) -> DataFrame:
    """Per city, the pairs found within each radius (pairs computed once at the largest)."""
    counts = [
        F.count_if(F.col("distance_m") <= F.lit(r)).alias(f"n_within_{int(r)}m") for r in sorted(radii_m)
    ]
    return pairs.groupBy(F.col("t_city").alias("city")).agg(*counts)


def prediction_hits(scored: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per weather code, how often the predicted traffic type is the type of traffic nearby.

    ``scored`` has ``weather_type`` and ``prediction``, ``traffic`` has
    ``label``; both have city, times and position to be paired by. Columns:
    ``weather_type, n_scored, n_pairs, n_hits, hit_rate, majority_share`` (the
    largest share of one label among the pairs).
    """
    hit = F.count_if(F.col("t_label") == F.col("w_prediction"))
    labels = space_time_join(traffic, scored).groupBy(F.col("w_weather_type").alias("weather_type"), "t_label")
    found = labels.agg(F.count(F.lit(1)).alias("n"), hit.alias("hits")).groupBy("weather_type").agg(
        F.sum("n").alias("n_pairs"), F.sum("hits").alias("n_hits"), (F.max("n") / F.sum("n")).alias("majority_share")
    )
    counts = scored.groupBy("weather_type").agg(F.count(F.lit(1)).alias("n_scored"))
    return counts.join(found, "weather_type", "left").select(
        "weather_type", "n_scored",
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        (F.col("n_hits") / F.col("n_pairs")).alias("hit_rate"), "majority_share",
    )
