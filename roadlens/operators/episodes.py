"""Weather episodes: overlapping or touching weather events of one type in one city, merged.

Merging intervals is a prefix scan over the events ordered by start: a row
opens a new episode when its start lies after the latest end of every row
before it. The scan runs in parallel over daily chunks of the start time:
each chunk is scanned by its own task and the latest end of all earlier
chunks comes from a small table (one row per city, type and day). Episode
numbers are a second prefix scan (a running count of episode openings) done
the same way, and episodes are then plain groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.filters import by_source

KEYS = ["city", "type"]


def merge_touching(rows: DataFrame, keys: list[str], chunk: str = "day") -> DataFrame:
    """Add ``_episode``: rows of one key whose intervals overlap or touch, also through others, share a number.

    ``rows`` have ``event_id, start_time, end_time``; keys and times are never
    NULL and no interval ends before it starts. Each ``chunk`` of time is scanned
    on its own; longer ones suit keys with few rows a day.
    """
    rows = rows.withColumn("_chunk", F.date_trunc(chunk, F.col("start_time")))
    order = [F.col("start_time"), F.col("end_time"), F.col("event_id")]
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)

    # Latest end among all earlier rows: earlier chunks, then earlier rows of the chunk.
    chunk_end = rows.groupBy(*keys, "_chunk").agg(F.max("end_time").alias("_cend"))
    earlier_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prev = chunk_end.select(*keys, "_chunk", F.max("_cend").over(earlier_chunks).alias("_pend"))
    local_prev = F.max("end_time").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    flagged = rows.withColumn("_lend", local_prev).join(chunk_prev, [*keys, "_chunk"])
    prev_end = F.greatest("_pend", "_lend")
    flagged = flagged.withColumn(
        "_open", F.when(prev_end.isNull() | (F.col("start_time") > prev_end), 1).otherwise(0)
    )

    # Episode number: openings before the chunk plus openings up to the row and any equal to it.
    opens = flagged.groupBy(*keys, "_chunk").agg(F.sum("_open").alias("_copen"))
    opens_before = opens.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_copen").over(earlier_chunks), F.lit(0)).alias("_popen"),
    )
    numbered = flagged.withColumn(
        "_lopen", F.sum("_open").over(in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ).join(opens_before, [*keys, "_chunk"])
    return numbered.withColumn("_episode", F.col("_popen") + F.col("_lopen")).drop("_chunk", "_lend", "_pend", "_open", "_lopen", "_popen")


def weather_episodes(events: DataFrame) -> DataFrame:
    """One row per episode: ``city, type, episode_start, episode_end, n_events, n_ids``."""
    rows = (
        by_source(events, "W")
        .filter(F.col("city").isNotNull() & (F.col("end_time") >= F.col("start_time")))
        .select(*KEYS, "event_id", "start_time", "end_time")
    )
    return (
        merge_touching(rows, KEYS).groupBy(*KEYS, "_episode")
        .agg(
            F.min("start_time").alias("episode_start"),
            F.max("end_time").alias("episode_end"),
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("event_id").alias("n_ids"),
        )
        .drop("_episode")
    )
