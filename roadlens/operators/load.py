"""Running sums over long sequences, and how many congestion events a city handles at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.reports import congestion_rows


def with_running_sum(rows: DataFrame, keys: list[str], order: str, chunk: Column, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over a row and all rows before it by ``order``, within ``keys``.

    ``chunk`` cuts the order into stretches. Each is summed on its own, and the
    totals of the earlier ones are added, so no key is scanned by a single
    task. ``keys`` and ``order`` are never NULL, and ``order`` doesn't repeat within a key.
    """
    chunked = rows.withColumn("_chunk", chunk)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = chunked.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_total"))
    carried = totals.select(*keys, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = chunked.withColumn("_inside", F.sum(value).over(inside))
    return summed.join(carried, [*keys, "_chunk"]).withColumn(out, F.col("_inside") + F.col("_carried")).drop("_inside", "_carried", "_chunk")


def open_spans(events: DataFrame) -> DataFrame:
    """``city, event_id, start_time, end_time``: when each congestion event is open, overlapping rows merged."""
    rows = congestion_rows(events).filter("city IS NOT NULL AND end_time > start_time")
    rows = rows.select("city", "event_id", "start_time", "end_time").distinct()
    by_start = Window.partitionBy("city", "event_id").orderBy("start_time", "end_time")
    reached = F.max("end_time").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start_time") > F.col("reached")).cast("int"), F.lit(1))
    spans = rows.withColumn("reached", reached).withColumn("span", F.sum(opens).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("city", "event_id", "span").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")).drop("span")


def load_peaks(events: DataFrame) -> DataFrame:
    """Per city, the greatest number of congestion events open at once, when first and for how long.

    Columns: ``city, peak_events, peak_start, peak_minutes, open_minutes``. An
    event is open from its start up to, but not at, its end.
    """
    ends = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))
    changes = open_spans(events).select("city", F.inline(ends)).groupBy("city", "at").agg(F.sum("change").alias("change"))
    day = F.date_trunc("day", "at")
    steps = with_running_sum(changes, ["city"], "at", day, "change", "n_open").withColumn("day", F.date_trunc("day", "at"))
    # A number holds until the next change, which may come on a later day.
    firsts = steps.groupBy("city", "day").agg(F.min("at").alias("first"))
    later = firsts.select("city", "day", F.lead("first").over(Window.partitionBy("city").orderBy("day")).alias("upcoming"))
    inside = F.lead("at").over(Window.partitionBy("city", "day").orderBy("at"))
    held = steps.withColumn("next", inside).join(later, ["city", "day"]).withColumn("until", F.coalesce("next", "upcoming"))
    minutes = (F.unix_micros("until") - F.unix_micros("at")) / 60e6
    levels = held.filter("n_open > 0").groupBy("city", "n_open").agg(F.min("at").alias("start"), F.sum(minutes).alias("minutes"))
    top = F.max_by(F.struct("start", "minutes"), "n_open").alias("top")
    return levels.groupBy("city").agg(F.max("n_open").alias("peak_events"), top, F.sum("minutes").alias("open_minutes")).select(
        "city", "peak_events", F.col("top.start").alias("peak_start"), F.col("top.minutes").alias("peak_minutes"), "open_minutes"
    )


def value_distance(train: DataFrame, live: DataFrame) -> DataFrame:
    """Per month and feature, the greatest gap between the live and the training values' cumulative shares.

    ``train`` has ``feature, value``, ``live`` also ``month``. Between two live
    values only the training share moves, so the gap is greatest at a live
    value or right before one. Returns ``month, feature, n_train, n_live, distance``.
    """
    chunk = F.floor("value")
    known = train.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    seen = live.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    # The training values up to each live value, in one order of both.
    both = known.select("feature", "value", "n").union(seen.select("feature", "value", F.lit(0).cast("long"))).groupBy("feature", "value").agg(F.sum("n").alias("own"))
    trained = with_running_sum(both, ["feature"], "value", chunk, "own", "upto")
    lived = with_running_sum(seen, ["feature", "month"], "value", chunk, "n", "live_upto")
    sizes = both.groupBy("feature").agg(F.sum("own").alias("n_train"))
    live_sizes = seen.groupBy("feature", "month").agg(F.sum("n").alias("n_live"))
    at = lived.join(trained.select("feature", "value", "own", "upto"), ["feature", "value"]).join(sizes, "feature").join(live_sizes, ["feature", "month"])
    gap = lambda mine, theirs: F.abs(F.try_divide(mine, F.col("n_train")) - theirs / F.col("n_live"))
    here, before = gap(F.col("upto"), F.col("live_upto")), gap(F.col("upto") - F.col("own"), F.col("live_upto") - F.col("n"))
    return at.groupBy("month", "feature", "n_train", "n_live").agg(F.max(F.greatest(here, before)).alias("distance"))
