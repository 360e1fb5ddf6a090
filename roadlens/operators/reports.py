"""Aggregate reports over the typed event table.

Every report is a filter followed by one hash aggregation, so Spark combines
partial aggregates on the map side and shuffles one small row per group and
partition. Text keys are compared exactly (case and spaces distinguish);
repeated rows count each time unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.codes import severity_code, traffic_label, weather_type_code
from roadlens.functions.delay import MARKER, delay_minutes, number_value
from roadlens.operators.filters import by_source, in_period, matching, period_condition

# Default report period, and the calendar year used by the type-frequency report.
REPORT_LO = "2010-01-01 00:00:00"
REPORT_HI = "2020-01-01 00:00:00"
YEAR_LO = "2017-01-01 00:00:00"
YEAR_HI = "2018-01-01 00:00:00"

# Everything up to the last word that introduces a delay.
WORDING_START = r"(?s)^.*(?: of | to |\. )"


def with_delay(events: DataFrame, compound: bool = False, out: str = "delay_min") -> DataFrame:
    """Add the delay in minutes read from ``description``."""
    return events.withColumn(out, delay_minutes("description", compound))


def frequent_types(
    events: DataFrame, city: str, lo=YEAR_LO, hi=YEAR_HI, more_than: int = 500
) -> DataFrame:
    """Traffic types of one city with more than ``more_than`` events in ``[lo, hi)``.

    The period admits ``start_time >= lo`` and ``end_time < hi``.
    """
    rows = in_period(matching(by_source(events, "T"), city=city), lo, hi, "left")
    return (
        rows.groupBy("type")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .filter(F.col("n_events") > F.lit(more_than))
    )


def _distance_aggs(d: Column) -> list[Column]:
    return [
        F.min(d).alias("min_mi"),
        F.max(d).alias("max_mi"),
        F.avg(d).alias("avg_mi"),
        F.stddev_samp(d).alias("stddev_mi"),
    ]


def distance_stats(events: DataFrame, city: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Min, max, mean and sample standard deviation of road length per traffic type."""
    rows = in_period(matching(by_source(events, "T"), city=city), lo, hi, "both")
    return rows.groupBy("type").agg(*_distance_aggs(F.col("distance_mi")))


def city_counts(events: DataFrame, lo=REPORT_LO, hi=REPORT_HI, type: str = "Accident") -> DataFrame:
    """Events of one type per city; the NULL-city group counts 0 (non-NULL cities are counted)."""
    rows = in_period(matching(by_source(events, "T"), type=type), lo, hi, "both")
    return rows.groupBy("city").agg(F.count("city").alias("n_events"))


def city_name_range(counts: DataFrame) -> DataFrame:
    """Alphabetically first and last city of a city count (one row, NULLs when empty)."""
    return counts.agg(F.min("city").alias("first_city"), F.max("city").alias("last_city"))


def extreme_cities(counts: DataFrame) -> DataFrame:
    """City with the most and with the fewest events; ties go to the smallest name."""
    named = counts.filter(F.col("city").isNotNull() & (F.col("n_events") > 0))
    n, c = F.col("n_events"), F.col("city")
    return named.agg(
        F.min_by(c, F.struct(-n, c)).alias("most_city"),
        F.max(n).alias("most_events"),
        F.min_by(c, F.struct(n, c)).alias("fewest_city"),
        F.min(n).alias("fewest_events"),
    )


def average_delay(
    events: DataFrame, lo=REPORT_LO, hi=REPORT_HI, type: str = "Congestion"
) -> DataFrame:
    """Mean delay read from the description per city, NULL city included."""
    rows = in_period(matching(by_source(events, "T"), type=type), lo, hi, "both")
    return rows.groupBy("city").agg(F.avg(delay_minutes("description")).alias("avg_delay_min"))


def report_suite(
    events: DataFrame,
    city_a: str | None = None,
    city_b: str | None = None,
    more_than: int = 500,
    year_lo=YEAR_LO,
    year_hi=YEAR_HI,
    lo=REPORT_LO,
    hi=REPORT_HI,
) -> DataFrame:
    """The four traffic reports from one scan and one aggregation, stacked in long form.

    One ``groupBy(city, type)`` computes every statistic. The reports are read
    off that small aggregate, and so is the busiest city, which stands in for
    a city that is not given. Columns: ``report, city, type, metric, value``.
    """
    city, typ = F.col("city"), F.col("type")
    in_report = period_condition(lo, hi, "both")
    delay = F.when(in_report & (typ == "Congestion"), delay_minutes("description"))
    groups = by_source(events, "T").groupBy("city", "type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(period_condition(year_lo, year_hi, "left")).alias("n_year"),
        F.count_if(in_report).alias("n_report"),
        *_distance_aggs(F.when(in_report, F.col("distance_mi"))),
        F.avg(delay).alias("avg_delay_min"),
    ).withColumn("_in_city", F.sum("n_rows").over(Window.partitionBy("city")))

    # Ranks over all groups: one row per city and type, however many events there are.
    n = F.col("n_report")
    counted = city.isNotNull() & (typ == "Accident") & (n > 0)
    overall = Window.partitionBy()
    ranked = groups.withColumns({
        "_busiest": F.min_by(city, F.when(city.isNotNull(), F.struct(-F.col("_in_city"), city))).over(overall),
        "_most": F.min_by(city, F.when(counted, F.struct(-n, city))).over(overall),
        "_fewest": F.min_by(city, F.when(counted, F.struct(n, city))).over(overall),
    })

    def metric(report: str, when: Column, name: str, value: Column) -> Column:
        return F.when(when, F.struct(
            F.lit(report).alias("report"), F.lit(name).alias("metric"), value.cast("double").alias("value")
        ))

    def is_city(name: str | None) -> Column:
        return city == (F.col("_busiest") if name is None else F.lit(name))

    metrics = F.array(
        metric("frequent_types", is_city(city_a) & (F.col("n_year") > F.lit(more_than)), "n_events", F.col("n_year")),
        *[metric("distance_stats", is_city(city_b) & (n > 0), name, F.col(name))
          for name in ("min_mi", "max_mi", "avg_mi", "stddev_mi")],
        metric("extreme_cities", counted & (city == F.col("_most")), "most_events", n),
        metric("extreme_cities", counted & (city == F.col("_fewest")), "fewest_events", n),
        metric("average_delay", (typ == "Congestion") & (n > 0), "avg_delay_min", F.col("avg_delay_min")),
    )
    return (
        ranked.select("city", "type", F.explode(F.array_compact(metrics)).alias("m"))
        .select("m.report", "city", "type", "m.metric", "m.value")
    )


def busiest_city(events: DataFrame, source: str = "T") -> DataFrame:
    """One-row frame with the city holding the most rows of a source (ties: smallest name)."""
    counts = by_source(events, source).filter(F.col("city").isNotNull()).groupBy("city").count()
    return counts.agg(F.min_by("city", F.struct(-F.col("count"), F.col("city"))).alias("city"))


def with_share(df: DataFrame, count_col: str, out: str = "share", within: list[str] | None = None) -> DataFrame:
    """Add ``count / total`` where the total runs over ``within`` groups (all rows if None).

    Applied to already aggregated, small frames.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))


def type_share(events: DataFrame) -> DataFrame:
    """Share of each traffic type among all traffic rows."""
    counts = by_source(events, "T").groupBy("type").agg(F.count(F.lit(1)).alias("n_events"))
    return with_share(counts, "n_events")


def monthly_type_counts(events: DataFrame) -> DataFrame:
    """Rows per city, UTC calendar month of the start, source and type."""
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    return events.groupBy("city", month, "source", "type").agg(F.count(F.lit(1)).alias("n_events"))


def congestion_rows(events: DataFrame, type: str = "Congestion") -> DataFrame:
    """Traffic rows of one type (congestion by default)."""
    return matching(by_source(events, "T"), type=type)


def top_streets(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` streets with the most congestion rows per city (ties: smaller name first).

    The rank filter lets Spark keep a per-partition top-k before the shuffle
    (window group limit), so even the busiest city sends only ``k`` rows per
    partition to its final ranking.
    """
    rows = congestion_rows(events).filter(F.col("city").isNotNull() & F.col("street").isNotNull())
    counts = rows.groupBy("city", "street").agg(F.count(F.lit(1)).alias("n_events"))
    w = Window.partitionBy("city").orderBy(F.col("n_events").desc(), F.col("street").asc())
    return (
        counts.withColumn("street_rank", F.row_number().over(w))
        .filter(F.col("street_rank") <= k)
        .select("city", F.col("street_rank").cast("int"), "street", "n_events")
    )


US_ZONES = ["US/Pacific", "US/Mountain", "US/Central", "US/Eastern"]


def local_hour_profile(events: DataFrame) -> DataFrame:
    """Congestion rows by local hour of day in each event's own US time zone."""
    rows = congestion_rows(events).filter(F.col("time_zone").isin(US_ZONES))
    local = F.from_utc_timestamp(F.col("start_time"), F.col("time_zone"))
    return rows.groupBy("time_zone", F.hour(local).cast("int").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg(delay_minutes("description")).alias("avg_delay_min"),
    )


def _minutes_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(60_000_000.0)


def interval_duration(events: DataFrame) -> DataFrame:
    """Congestion duration from the interval next to the delay stated in the text, per city."""
    rows = congestion_rows(events).filter(F.col("end_time") >= F.col("start_time"))
    dur = _minutes_between("start_time", "end_time")
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg(dur).alias("avg_duration_min"),
        F.max(dur).alias("max_duration_min"),
        F.avg(delay_minutes("description")).alias("avg_delay_min"),
    )


def delay_text_coverage(events: DataFrame) -> DataFrame:
    """How often congestion descriptions yield a readable delay, per city."""
    rows = congestion_rows(events)
    n = F.count(F.lit(1))
    readable = F.count_if(delay_minutes("description") > 0)
    return rows.groupBy("city").agg(
        n.alias("n_events"),
        F.count_if(F.col("description").isNull()).alias("n_null_text"),
        readable.alias("n_readable"),
        (readable / n).alias("share_readable"),
    )


def severity_profile(events: DataFrame) -> DataFrame:
    """Mean stated delay and road length of congestion rows per severity code."""
    rows = congestion_rows(events)
    return rows.groupBy(severity_code("severity").alias("severity_code")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg(delay_minutes("description")).alias("avg_delay_min"),
        F.avg("distance_mi").alias("avg_distance_mi"),
    )


def airport_weather(events: DataFrame) -> DataFrame:
    """Weather rows and weather hours per airport station and weather type."""
    rows = by_source(events, "W")
    hours = F.when(
        F.col("end_time") >= F.col("start_time"),
        _minutes_between("start_time", "end_time") / 60.0,
    )
    return rows.groupBy("airport_code", "type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.sum(hours), F.lit(0.0)).alias("hours"),
    )


def city_namesakes(events: DataFrame) -> DataFrame:
    """City names found in two or more states (the states are a set, bounded per city)."""
    rows = events.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
    per_city = rows.groupBy("city").agg(
        F.sort_array(F.collect_set("state")).alias("states"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return per_city.filter(F.size("states") >= 2)


def length_by_city_type(events: DataFrame, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Road length statistics for every (city, traffic type)."""
    rows = in_period(by_source(events, "T"), lo, hi, "both")
    return rows.groupBy("city", "type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("distance_mi").alias("n_measured"),
        *_distance_aggs(F.col("distance_mi")),
    )


def city_state_counts(events: DataFrame, lo=REPORT_LO, hi=REPORT_HI, type: str = "Accident") -> DataFrame:
    """Events of one type per (city, state); namesakes in different states stay apart."""
    rows = in_period(matching(by_source(events, "T"), type=type), lo, hi, "both")
    return rows.groupBy("city", "state").agg(F.count(F.lit(1)).alias("n_events"))


def delay_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of congestion delay per city.

    ``percentile_approx`` keeps a bounded quantile sketch per group, merged
    across partitions; rank error is at most ``1/accuracy``.
    """
    rows = congestion_rows(events).filter(F.col("city").isNotNull())
    q = F.percentile_approx(delay_minutes("description"), [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_events"), q.alias("q"))
        .select(
            "city", "n_events",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def distinct_count(
    df: DataFrame, keys: list[str], value: str, out: str, rsd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """Rows and distinct ``value`` count per group: a sketch, exact for small groups.

    Every group gets a HyperLogLog++ estimate with relative standard
    deviation ``rsd``. Groups whose estimate is below twice ``exact_below``
    are recounted exactly with a two-stage distinct aggregation restricted
    to those groups, so small counts are exact and large ones cost only a
    sketch. Output: ``keys, n_rows, <out>``.
    """
    est = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(value, rsd).alias("_est"),
    )
    small = est.filter(F.col("_est") < F.lit(2 * exact_below)).select(*keys)
    exact = (
        df.join(small, keys, "left_semi")
        .filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, keys, "left").select(
        *keys, "n_rows", F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(out)
    )


def distinct_streets(events: DataFrame) -> DataFrame:
    """Rows and distinct streets with traffic events per city, counted exactly.

    Streets repeat so often that counting them before the shuffle leaves few rows.
    """
    rows = by_source(events, "T").filter(F.col("city").isNotNull() & F.col("street").isNotNull())
    streets = rows.groupBy("city", "street").agg(F.count(F.lit(1)).alias("n_rows"))
    return streets.groupBy("city").agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_streets"))


def daily_distinct_events(events: DataFrame) -> DataFrame:
    """Rows and distinct event ids starting on each UTC day, per source."""
    rows = events.filter(F.col("source").isin("T", "W")).withColumn("day", F.to_date("start_time"))
    return distinct_count(rows, ["day", "source"], "event_id", "n_events").select(
        "day", "source", "n_rows", "n_events"
    )


def code_enrichment(events: DataFrame) -> DataFrame:
    """The model's numeric codes for every event row."""
    return events.select(
        "event_id",
        traffic_label("type").alias("label"),
        weather_type_code("type").alias("weather_type"),
        severity_code("severity").alias("weather_severity"),
    )


def delay_extraction(events: DataFrame) -> DataFrame:
    """Delay of every traffic row in the literal and the compound reading."""
    return by_source(events, "T").select(
        "event_id",
        delay_minutes("description").alias("delay_min"),
        delay_minutes("description", compound=True).alias("delay_min_compound"),
    )


def delay_against_interval(events: DataFrame) -> DataFrame:
    """Per city, how the delay stated in the text compares with the interval length.

    Congestion rows with a readable delay (> 0) and ``end_time >= start_time``:
    mean stated delay, mean interval minutes, mean absolute gap and the share
    of rows whose stated delay exceeds the interval.
    """
    rows = congestion_rows(events).filter(F.col("end_time") >= F.col("start_time"))
    d = delay_minutes("description")
    dur = _minutes_between("start_time", "end_time")
    readable = rows.select("city", d.alias("d"), dur.alias("dur")).filter(F.col("d") > 0)
    n = F.count(F.lit(1))
    return readable.groupBy("city").agg(
        n.alias("n_events"),
        F.avg("d").alias("avg_delay_min"),
        F.avg("dur").alias("avg_interval_min"),
        F.avg(F.abs(F.col("d") - F.col("dur"))).alias("avg_abs_gap_min"),
        (F.count_if(F.col("d") > F.col("dur")) / n).alias("share_delay_longer"),
    )


def street_hotspots(events: DataFrame, share: int = 100) -> DataFrame:
    """Per city, the first 1 in ``share`` streets (rounded up) by congestion events per active day.

    An event counts once per street however often it was repeated or
    re-issued, with the largest delay stated for it.
    """
    rows = with_delay(congestion_rows(events).filter("city IS NOT NULL AND street IS NOT NULL"))
    street = ["city", "street"]
    days = rows.select(*street, F.to_date("start_time").alias("day")).distinct()
    days = days.groupBy(*street).agg(F.count(F.lit(1)).alias("active_days"))
    per_event = rows.groupBy(*street, "event_id").agg(F.max("delay_min").alias("delay_min"))
    streets = per_event.groupBy(*street).agg(
        F.count("event_id").alias("n_events"), F.median("delay_min").alias("median_delay_min")
    ).join(days, street).withColumn("events_per_day", F.col("n_events") / F.col("active_days"))
    order = Window.partitionBy("city").orderBy(F.desc("events_per_day"), F.desc("n_events"), "street")
    ranked = streets.withColumns({
        "street_rank": F.row_number().over(order),
        "_streets": F.count(F.lit(1)).over(Window.partitionBy("city")),
    })
    return ranked.filter((F.col("street_rank") - 1) * share < F.col("_streets")).select(
        "city", "street_rank", "street", "n_events", "active_days", "events_per_day", "median_delay_min"
    )


def delay_wordings(events: DataFrame) -> DataFrame:
    """Every wording of a delay, with the value of the whole wording and the value the reports read.

    The wording is what stands between the last ``" of "``, ``" to "`` or
    ``". "`` and the first ``" minute"``.
    """
    told = by_source(events, "T").filter(F.contains("description", F.lit(MARKER)))
    before = F.substring_index("description", MARKER, 1)
    wording = F.ltrim(F.regexp_replace(before, WORDING_START, ""))
    return told.groupBy(wording.alias("wording")).agg(F.count(F.lit(1)).alias("n_events")).select(
        "wording", "n_events", number_value("wording").alias("whole_value"),
        delay_minutes(F.concat("wording", F.lit(MARKER))).alias("report_value"),
    )


def delay_thresholds(events: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Per city, the stated congestion delay above which a message is unusual.

    ``threshold`` is the mean plus ``deviations`` sample standard deviations.
    Cities with fewer than two congestion rows have none.
    """
    rows = with_delay(congestion_rows(events).filter(F.col("city").isNotNull()))
    threshold = F.avg("delay_min") + F.lit(deviations) * F.stddev_samp("delay_min")
    return rows.groupBy("city").agg(threshold.alias("threshold")).filter(F.col("threshold").isNotNull())
