"""Running delay statistics per city, as state and as a per-event trace.

The state (minimum, maximum, sum and count per city) is associative, so it is
computed with partial aggregation and merged with saved state by a keyed
join. The per-event trace (statistics after each event, in delivery order)
is a prefix scan; it is computed in parallel: rows are cut into chunks
of one minute of arrival time, each chunk is scanned on its own, and the
totals of all earlier chunks - a table of one row per city and minute - are
added afterwards. No city, however busy, is scanned by a single task. A scanned
minute only changes when an event of that minute arrives, so a stream can store
it and scan the changed minutes alone (see ``scan_minutes`` and ``join_minutes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ["city", "min_delay", "max_delay", "avg_delay", "n_events"]
TRACE_ORDER = ["arrival_time", "partition_id", "offset_id"]


def state_aggregates(rows: DataFrame, delay: str = "delay_min") -> DataFrame:
    """``city, min_delay, max_delay, sum_delay, n_events`` of delay rows (batch or stream)."""
    d = F.col(delay)
    return rows.groupBy("city").agg(
        F.min(d).cast("int").alias("min_delay"),
        F.max(d).cast("int").alias("max_delay"),
        F.sum(d).cast("long").alias("sum_delay"),
        F.count(F.lit(1)).alias("n_events"),
    )


def finish_state(agg: DataFrame) -> DataFrame:
    """Published statistics from aggregated state."""
    return agg.select(
        "city", "min_delay", "max_delay",
        (F.col("sum_delay") / F.col("n_events")).alias("avg_delay"),
        "n_events",
    )


def delay_stats(rows: DataFrame, delay: str = "delay_min") -> DataFrame:
    """Minimum, maximum, mean and count of the delay per city."""
    return finish_state(state_aggregates(rows, delay))


def resume_state(saved: DataFrame, rows: DataFrame, delay: str = "delay_min") -> DataFrame:
    """Saved per-city statistics combined with delay rows that arrived since.

    ``n = n_saved + n_new``, ``mean = (mean_saved * n_saved + sum_new) / n``;
    minimum and maximum over both. A city only in the saved state keeps it.
    """
    new = state_aggregates(rows, delay)
    s = saved.select(*[F.col(c).alias(f"s_{c}") for c in STATE_COLUMNS])
    both = s.join(new, F.col("s_city") == F.col("city"), "full_outer")
    n_saved = F.coalesce(F.col("s_n_events"), F.lit(0))
    n_new = F.coalesce(F.col("n_events"), F.lit(0))
    total = n_saved + n_new
    saved_sum = F.coalesce(F.col("s_avg_delay") * F.col("s_n_events"), F.lit(0.0))
    return both.select(
        F.coalesce("city", "s_city").alias("city"),
        F.least("s_min_delay", "min_delay").cast("int").alias("min_delay"),
        F.greatest("s_max_delay", "max_delay").cast("int").alias("max_delay"),
        ((saved_sum + F.coalesce(F.col("sum_delay"), F.lit(0))) / total).alias("avg_delay"),
        total.cast("long").alias("n_events"),
    )


def scan_minutes(rows: DataFrame, order: list[str] | None = None, delay: str = "delay_min",
                 chunk_of: str = "arrival_time") -> DataFrame:
    """Each row with its city's running statistics within its ``minute``: ``r, r_sum, r_min, r_max``."""
    order = list(order or TRACE_ORDER)
    d = F.col(delay)
    chunked = rows.withColumn("minute", F.date_trunc("minute", F.col(chunk_of)))
    minute = Window.partitionBy("city", "minute").orderBy(*order)
    upto = minute.rowsBetween(Window.unboundedPreceding, 0)
    return chunked.select(
        "city", "minute", "event_id", d.cast("int").alias("delay_min"), *[c for c in order if c not in ("city", "event_id")],
        F.row_number().over(minute).alias("r"), F.sum(d).over(upto).alias("r_sum"),
        F.min(d).over(upto).cast("int").alias("r_min"), F.max(d).over(upto).cast("int").alias("r_max"),
    )


def minute_totals(rows: DataFrame, *extra: Column) -> DataFrame:
    """``city, minute, n, total, least, most`` of rows with a ``minute`` and ``delay_min``, and ``extra`` aggregates."""
    d = F.col("delay_min")
    return rows.groupBy("city", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.sum(d).alias("total"), F.min(d).alias("least"), F.max(d).alias("most"), *extra
    )


def join_minutes(scanned: DataFrame, totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The trace from scanned minutes and all minutes' totals, joined on ``keys`` (city and minute)."""
    keys = keys or ["city", "minute"]
    before = Window.partitionBy("city").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("p"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("p_sum"),
        F.min("least").over(before).alias("p_min"), F.max("most").over(before).alias("p_max"),
    )
    seq = F.col("p") + F.col("r")
    return scanned.join(earlier, keys).select(
        "city", seq.cast("long").alias("seq"), "event_id", "delay_min",
        F.least("p_min", "r_min").cast("int").alias("min_delay"), F.greatest("p_max", "r_max").cast("int").alias("max_delay"),
        ((F.col("p_sum") + F.col("r_sum")) / seq).alias("avg_delay"),
    )


def delay_trace(rows: DataFrame, order: list[str] | None = None, delay: str = "delay_min",
                chunk_of: str = "arrival_time") -> DataFrame:
    """Per event, the city's running minimum, maximum and mean delay including it.

    ``rows`` holds ``city, event_id, <delay>`` and the ``order`` columns.
    Output: ``city, seq, event_id, delay_min, min_delay, max_delay, avg_delay``
    with ``seq`` the 1-based position in the city's order.
    """
    chunked = rows.select("city", F.date_trunc("minute", F.col(chunk_of)).alias("minute"), F.col(delay).alias("delay_min"))
    return join_minutes(scan_minutes(rows, order, delay, chunk_of), minute_totals(chunked))
