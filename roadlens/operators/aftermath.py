"""What follows an event, against what came before it: incidents and weather before congestion.

Rows that agree in everything compared are counted first and matched once, so
repeated rows add to the counts but not to the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.codes import TRAFFIC_LABELS
from roadlens.operators.episodes import weather_episodes
from roadlens.operators.filters import by_source
from roadlens.operators.pairs import DEFAULT_RADIUS_M, space_time_join
from roadlens.operators.reports import congestion_rows, with_delay
from roadlens.sources.sinks import written

PLACE = ["city", "lat", "lng"]
LAG_HOURS = (1, 3, 6)


def incident_aftermath(events: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per incident type, how often congestion starts nearby during the incident and in the equal time before.

    Columns: ``type, n_incidents, n_followed, n_preceded, n_congestion,
    avg_delay_min``; the last two describe congestion that follows.
    """
    start, end = F.col("start_time"), F.col("end_time")
    incidents = (
        by_source(events, "T")
        .filter(F.col("type").isin([t for t in TRAFFIC_LABELS if t != "Congestion"]) & (end >= start))
        .dropna(subset=PLACE)
        .groupBy("type", *PLACE, "start_time", "end_time").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    # Congestion is a point in time within the incident or the equal time before it.
    spans = incidents.select(
        "type", *PLACE, "n_rows", start.alias("began"), (start - (end - start)).alias("start_time"), "end_time"
    )
    points = (
        with_delay(congestion_rows(events)).dropna(subset=PLACE)
        .groupBy(*PLACE, "start_time", "delay_min").agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("end_time", start)
    )
    began, at = F.col("w_began"), F.col("t_start_time")
    near = space_time_join(points, spans, radius_m=radius_m).withColumns({
        "follows": (at >= began) & (at < F.col("w_end_time")), "precedes": at < began,
    })
    # Both counts read the matches.
    near = written(near, "incident_congestion")
    incident = ["w_type", "w_city", "w_lat", "w_lng", "w_began", "w_end_time", "w_n_rows"]
    seen = near.groupBy(*incident).agg(F.max("follows").alias("followed"), F.max("precedes").alias("preceded"))
    seen = seen.groupBy(F.col("w_type").alias("type")).agg(
        F.sum(F.when(F.col("followed"), F.col("w_n_rows"))).alias("n_followed"),
        F.sum(F.when(F.col("preceded"), F.col("w_n_rows"))).alias("n_preceded"),
    )
    after = near.filter("follows").select(
        F.col("w_type").alias("type"), "t_city", "t_lat", "t_lng", "t_start_time", "t_delay_min", "t_n_rows"
    ).distinct()
    after = after.groupBy("type").agg(
        F.sum("t_n_rows").alias("n_congestion"),
        (F.sum(F.col("t_delay_min") * F.col("t_n_rows")) / F.sum("t_n_rows")).alias("avg_delay_min"),
    )
    totals = incidents.groupBy("type").agg(F.sum("n_rows").alias("n_incidents"))
    return totals.join(seen, "type", "left").join(after, "type", "left").select(
        "type", "n_incidents",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_followed", "n_preceded", "n_congestion")], "avg_delay_min",
    )


def weather_lag_response(events: DataFrame, lag_hours: tuple[int, ...] = LAG_HOURS) -> DataFrame:
    """Per weather type and lag, congestion that starts within the lag after an episode begins, and before it.

    Columns: ``type, lag_hours, n_episodes, n_after, n_before``. Only the
    nearest episode on either side of a congestion row matters. It lies in the
    row's time bucket or one next to it, as buckets are as wide as the longest lag.
    """
    width = max(lag_hours) * 3600

    def bucket(time: str):
        return F.floor(F.unix_seconds(time) / width)

    episodes = weather_episodes(events).select("city", "type", "episode_start")
    around = F.array(*[bucket("episode_start") + i for i in (-1, 0, 1)])
    rows = (
        congestion_rows(events).groupBy("city", "start_time").agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("bucket", bucket("start_time"))
    )
    gap = F.unix_micros("start_time") - F.unix_micros("episode_start")
    nearest = rows.join(episodes.withColumn("bucket", F.explode(around)), ["city", "bucket"]).groupBy(
        "city", "start_time", "n_rows", "type"
    ).agg(F.min(F.when(gap >= 0, gap)).alias("since"), F.min(F.when(gap < 0, -gap)).alias("until"))

    lags = F.explode(F.array(*map(F.lit, lag_hours))).alias("lag_hours")
    micros = F.col("lag_hours") * F.lit(3_600_000_000)
    counts = nearest.select("*", lags).groupBy("type", "lag_hours").agg(
        F.sum(F.when(F.col("since") < micros, F.col("n_rows"))).alias("n_after"),
        F.sum(F.when(F.col("until") <= micros, F.col("n_rows"))).alias("n_before"),
    )
    totals = episodes.groupBy("type").agg(F.count(F.lit(1)).alias("n_episodes")).select("*", lags)
    return totals.join(counts, ["type", "lag_hours"], "left").select(
        "type", "lag_hours", "n_episodes", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_after", "n_before")]
    )
