"""Batch report jobs over the event table of a folder of tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding
``road_events.parquet``, plus optional parameters, and returns a lazy
DataFrame. ``*_SQL`` constants state the same result in DuckDB SQL over the
same tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.load import load_peaks
from roadlens.operators import reports as R
from roadlens.operators.filters import in_period
from roadlens.plans.common import (
    SQL_BUSIEST_CITY,
    SQL_DELAY,
    default_city,
    events,
    sql_delay_compound,
    sql_number_word,
    sql_severity_code,
    sql_traffic_label,
    sql_ts,
    sql_weather_code,
)
from roadlens.schema import EVENT_COLUMNS
from roadlens.session import run_folder

LO, HI = R.REPORT_LO, R.REPORT_HI
Y_LO, Y_HI = R.YEAR_LO, R.YEAR_HI
MORE_THAN = 500
_BOTH = f"start_time BETWEEN {sql_ts(LO)} AND {sql_ts(HI)} AND end_time BETWEEN {sql_ts(LO)} AND {sql_ts(HI)}"


def frequent_event_types(spark: SparkSession, base: str, city: str | None = None,
                         lo=Y_LO, hi=Y_HI, more_than: int = MORE_THAN) -> DataFrame:
    """Traffic types of one city (default: the busiest) occurring more than ``more_than`` times."""
    return R.frequent_types(events(spark, base), default_city(spark, base, city), lo, hi, more_than)


FREQUENT_EVENT_TYPES_SQL = f"""
SELECT type, count(*) AS n_events FROM road_events
WHERE source = 'T' AND city = {SQL_BUSIEST_CITY}
  AND start_time >= {sql_ts(Y_LO)} AND end_time < {sql_ts(Y_HI)}
GROUP BY type HAVING count(*) > {MORE_THAN}
"""


def road_length_stats(spark: SparkSession, base: str, city: str | None = None, lo=LO, hi=HI) -> DataFrame:
    """Road length statistics per traffic type in one city (default: the busiest)."""
    return R.distance_stats(events(spark, base), default_city(spark, base, city), lo, hi)


ROAD_LENGTH_STATS_SQL = f"""
SELECT type, min(distance_mi) AS min_mi, max(distance_mi) AS max_mi, avg(distance_mi) AS avg_mi,
       stddev_samp(distance_mi) AS stddev_mi
FROM road_events WHERE source = 'T' AND city = {SQL_BUSIEST_CITY} AND {_BOTH}
GROUP BY type
"""


def accident_counts_by_city(spark: SparkSession, base: str, lo=LO, hi=HI, type: str = "Accident") -> DataFrame:
    """Accidents per city in a period; the NULL-city group counts 0."""
    return R.city_counts(events(spark, base), lo, hi, type)


ACCIDENT_COUNTS_BY_CITY_SQL = f"""
SELECT city, count(city) AS n_events FROM road_events
WHERE source = 'T' AND type = 'Accident' AND {_BOTH} GROUP BY city
"""


def accident_city_name_range(spark: SparkSession, base: str, lo=LO, hi=HI, type: str = "Accident") -> DataFrame:
    """Alphabetically first and last city with accidents in the period."""
    return R.city_name_range(R.city_counts(events(spark, base), lo, hi, type))


ACCIDENT_CITY_NAME_RANGE_SQL = f"""
SELECT min(city) AS first_city, max(city) AS last_city FROM road_events
WHERE source = 'T' AND type = 'Accident' AND {_BOTH}
"""


def accident_extreme_cities(spark: SparkSession, base: str, lo=LO, hi=HI, type: str = "Accident") -> DataFrame:
    """City with the most and the fewest accidents in the period."""
    return R.extreme_cities(R.city_counts(events(spark, base), lo, hi, type))


ACCIDENT_EXTREME_CITIES_SQL = f"""
WITH c AS (SELECT city, count(*) AS n FROM road_events
           WHERE source = 'T' AND type = 'Accident' AND city IS NOT NULL AND {_BOTH} GROUP BY city)
SELECT (SELECT city FROM c ORDER BY n DESC, city LIMIT 1) AS most_city,
       (SELECT max(n) FROM c) AS most_events,
       (SELECT city FROM c ORDER BY n, city LIMIT 1) AS fewest_city,
       (SELECT min(n) FROM c) AS fewest_events
"""


def average_congestion_delay(spark: SparkSession, base: str, lo=LO, hi=HI, type: str = "Congestion") -> DataFrame:
    """Mean congestion delay read from the text, per city."""
    return R.average_delay(events(spark, base), lo, hi, type)


AVERAGE_CONGESTION_DELAY_SQL = f"""
SELECT city, avg({SQL_DELAY}) AS avg_delay_min FROM road_events
WHERE source = 'T' AND type = 'Congestion' AND {_BOTH} GROUP BY city
"""


def traffic_report_suite(spark: SparkSession, base: str, city_a: str | None = None,
                         city_b: str | None = None, more_than: int = MORE_THAN,
                         show: bool = True, year_lo=Y_LO, year_hi=Y_HI, lo=LO, hi=HI) -> DataFrame:
    """The batch reports job: four traffic reports from one scan, in long form.

    ``city_a`` (type frequency, period ``[year_lo, year_hi)``) and ``city_b``
    (road length) default to the busiest city; road length, accidents and
    delay use ``[lo, hi]``. With ``show`` the first 20 rows of each report are
    printed.
    """
    suite = R.report_suite(events(spark, base), city_a, city_b, more_than, year_lo, year_hi, lo, hi)
    return shown(suite) if show else suite


def shown(suite: DataFrame) -> DataFrame:
    """Print the first 20 rows of each report.

    The few rows of the suite are written once, so that the previews and the
    caller don't compute it again.
    """
    path = run_folder(suite.sparkSession, "report-suite")
    suite.write.parquet(path)
    suite = suite.sparkSession.read.schema(suite.schema).parquet(path)
    for report in ("frequent_types", "distance_stats", "extreme_cities", "average_delay"):
        suite.filter(F.col("report") == report).show(20, truncate=False)
    return suite


TRAFFIC_REPORT_SUITE_SQL = f"""
WITH c AS (SELECT city, count(*) AS n FROM road_events
           WHERE source = 'T' AND type = 'Accident' AND city IS NOT NULL AND {_BOTH} GROUP BY city),
ext AS (SELECT (SELECT city FROM c ORDER BY n DESC, city LIMIT 1) AS most_city, (SELECT max(n) FROM c) AS most_n,
               (SELECT city FROM c ORDER BY n, city LIMIT 1) AS fewest_city, (SELECT min(n) FROM c) AS fewest_n),
freq AS ({FREQUENT_EVENT_TYPES_SQL}),
dist AS ({ROAD_LENGTH_STATS_SQL}),
delay AS ({AVERAGE_CONGESTION_DELAY_SQL})
SELECT 'frequent_types' AS report, {SQL_BUSIEST_CITY} AS city, type, 'n_events' AS metric,
       CAST(n_events AS DOUBLE) AS value FROM freq
UNION ALL SELECT 'distance_stats', {SQL_BUSIEST_CITY}, type, 'min_mi', min_mi FROM dist
UNION ALL SELECT 'distance_stats', {SQL_BUSIEST_CITY}, type, 'max_mi', max_mi FROM dist
UNION ALL SELECT 'distance_stats', {SQL_BUSIEST_CITY}, type, 'avg_mi', avg_mi FROM dist
UNION ALL SELECT 'distance_stats', {SQL_BUSIEST_CITY}, type, 'stddev_mi', stddev_mi FROM dist
UNION ALL SELECT 'extreme_cities', most_city, 'Accident', 'most_events', CAST(most_n AS DOUBLE) FROM ext WHERE most_city IS NOT NULL
UNION ALL SELECT 'extreme_cities', fewest_city, 'Accident', 'fewest_events', CAST(fewest_n AS DOUBLE) FROM ext WHERE most_city IS NOT NULL
UNION ALL SELECT 'average_delay', city, 'Congestion', 'avg_delay_min', avg_delay_min FROM delay
"""


def delay_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Delay of every traffic row, literal and compound reading."""
    return R.delay_extraction(events(spark, base))


DELAY_EXTRACTION_SQL = f"""
SELECT event_id, {SQL_DELAY} AS delay_min, {sql_delay_compound()} AS delay_min_compound
FROM road_events WHERE source = 'T'
"""


def events_in_period(spark: SparkSession, base: str, source: str = "T", lo=Y_LO, hi=Y_HI,
                     closed: str = "left") -> DataFrame:
    """Events of one source whose stored interval lies in a period (strict, left-closed or inclusive)."""
    ev = events(spark, base)
    return in_period(ev.filter(F.col("source") == F.lit(source)), lo, hi, closed).select(*EVENT_COLUMNS)


EVENTS_IN_PERIOD_SQL = f"""
SELECT * REPLACE (start_time AT TIME ZONE 'UTC' AS start_time, end_time AT TIME ZONE 'UTC' AS end_time)
FROM road_events
WHERE source = 'T' AND start_time >= {sql_ts(Y_LO)} AND end_time < {sql_ts(Y_HI)}
"""


def road_length_by_city_type(spark: SparkSession, base: str, lo=LO, hi=HI) -> DataFrame:
    """Road length statistics for every city and traffic type."""
    return R.length_by_city_type(events(spark, base), lo, hi)


ROAD_LENGTH_BY_CITY_TYPE_SQL = f"""
SELECT city, type, count(*) AS n_events, count(distance_mi) AS n_measured,
       min(distance_mi) AS min_mi, max(distance_mi) AS max_mi, avg(distance_mi) AS avg_mi,
       stddev_samp(distance_mi) AS stddev_mi
FROM road_events WHERE source = 'T' AND {_BOTH} GROUP BY city, type
"""


def accident_counts_by_city_state(spark: SparkSession, base: str, lo=LO, hi=HI, type: str = "Accident") -> DataFrame:
    """Accidents per (city, state)."""
    return R.city_state_counts(events(spark, base), lo, hi, type)


ACCIDENT_COUNTS_BY_CITY_STATE_SQL = f"""
SELECT city, state, count(*) AS n_events FROM road_events
WHERE source = 'T' AND type = 'Accident' AND {_BOTH} GROUP BY city, state
"""


def traffic_type_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each traffic type among all traffic rows."""
    return R.type_share(events(spark, base))


TRAFFIC_TYPE_SHARE_SQL = """
SELECT type, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share
FROM road_events WHERE source = 'T' GROUP BY type
"""


def monthly_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per city, UTC month, source and type."""
    return R.monthly_type_counts(events(spark, base))


MONTHLY_TYPE_COUNTS_SQL = """
SELECT city, CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS month, source, type,
       count(*) AS n_events
FROM road_events GROUP BY ALL
"""


def top_congested_streets(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` streets with the most congestion rows in each city."""
    return R.top_streets(events(spark, base), k)


TOP_CONGESTED_STREETS_SQL = """
SELECT city, CAST(street_rank AS INTEGER) AS street_rank, street, n_events FROM (
  SELECT city, street, count(*) AS n_events,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, street) AS street_rank
  FROM road_events
  WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL AND street IS NOT NULL
  GROUP BY city, street)
WHERE street_rank <= 5
"""


def local_hour_congestion_profile(spark: SparkSession, base: str) -> DataFrame:
    """Congestion rows per local hour in each event's own time zone."""
    return R.local_hour_profile(events(spark, base))


LOCAL_HOUR_CONGESTION_PROFILE_SQL = f"""
SELECT time_zone, CAST(hour(start_time AT TIME ZONE time_zone) AS INTEGER) AS local_hour,
       count(*) AS n_events, avg({SQL_DELAY}) AS avg_delay_min
FROM road_events
WHERE source = 'T' AND type = 'Congestion'
  AND time_zone IN ('US/Pacific', 'US/Mountain', 'US/Central', 'US/Eastern')
GROUP BY ALL
"""


def congestion_interval_duration(spark: SparkSession, base: str) -> DataFrame:
    """Congestion duration from the interval next to the stated delay, per city."""
    return R.interval_duration(events(spark, base))


CONGESTION_INTERVAL_DURATION_SQL = f"""
SELECT city, count(*) AS n_events,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS avg_duration_min,
       max((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS max_duration_min,
       avg({SQL_DELAY}) AS avg_delay_min
FROM road_events WHERE source = 'T' AND type = 'Congestion' AND end_time >= start_time
GROUP BY city
"""


def delay_text_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How often congestion descriptions yield a readable delay, per city."""
    return R.delay_text_coverage(events(spark, base))


DELAY_TEXT_COVERAGE_SQL = f"""
SELECT city, count(*) AS n_events, count(*) FILTER (WHERE description IS NULL) AS n_null_text,
       count(*) FILTER (WHERE {SQL_DELAY} > 0) AS n_readable,
       count(*) FILTER (WHERE {SQL_DELAY} > 0) / count(*) AS share_readable
FROM road_events WHERE source = 'T' AND type = 'Congestion' GROUP BY city
"""


def severity_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean stated delay and road length of congestion rows per severity code."""
    return R.severity_profile(events(spark, base))


SEVERITY_DELAY_PROFILE_SQL = f"""
SELECT {sql_severity_code()} AS severity_code, count(*) AS n_events,
       avg({SQL_DELAY}) AS avg_delay_min, avg(distance_mi) AS avg_distance_mi
FROM road_events WHERE source = 'T' AND type = 'Congestion' GROUP BY 1
"""


def airport_weather_summary(spark: SparkSession, base: str) -> DataFrame:
    """Weather rows and weather hours per airport station and weather type."""
    return R.airport_weather(events(spark, base))


AIRPORT_WEATHER_SUMMARY_SQL = """
SELECT airport_code, type, count(*) AS n_events,
       COALESCE(sum(CASE WHEN end_time >= start_time
                         THEN (epoch_us(end_time) - epoch_us(start_time)) / 3600000000.0 END), 0.0) AS hours
FROM road_events WHERE source = 'W' GROUP BY airport_code, type
"""


def city_namesakes(spark: SparkSession, base: str) -> DataFrame:
    """City names found in two or more states."""
    return R.city_namesakes(events(spark, base))


CITY_NAMESAKES_SQL = """
SELECT city, list_sort(list(DISTINCT state)) AS states, count(*) AS n_events
FROM road_events WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city HAVING count(DISTINCT state) >= 2
"""


def congestion_delay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of congestion delay per city."""
    return R.delay_percentiles(events(spark, base))


def distinct_streets_approx(spark: SparkSession, base: str) -> DataFrame:
    """Rows and (approximately) distinct streets with traffic events per city."""
    return R.distinct_streets(events(spark, base))


# Exact counts; the job may differ by its stated error bound above 100 streets.
EXACT_DISTINCT_STREETS_SQL = """
SELECT city, count(*) AS n_rows, count(DISTINCT street) AS n_streets
FROM road_events WHERE source = 'T' AND city IS NOT NULL AND street IS NOT NULL GROUP BY city
"""


def daily_distinct_events_approx(spark: SparkSession, base: str) -> DataFrame:
    """Rows and (approximately) distinct events starting on each UTC day, per source."""
    return R.daily_distinct_events(events(spark, base))


# Exact counts; the job may differ by its stated error bound above 100 events.
EXACT_DAILY_DISTINCT_EVENTS_SQL = """
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS n_rows,
       count(DISTINCT event_id) AS n_events
FROM road_events WHERE source IN ('T', 'W') GROUP BY ALL
"""


def event_code_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """The model's numeric codes for every event row."""
    return R.code_enrichment(events(spark, base))


EVENT_CODE_ENRICHMENT_SQL = f"""
SELECT event_id, {sql_traffic_label()} AS label, {sql_weather_code()} AS weather_type,
       {sql_severity_code()} AS weather_severity
FROM road_events
"""


def congestion_delay_vs_interval(spark: SparkSession, base: str) -> DataFrame:
    """Per city, stated congestion delay against the event's interval length."""
    return R.delay_against_interval(events(spark, base))


CONGESTION_DELAY_VS_INTERVAL_SQL = f"""
WITH r AS (SELECT city, {SQL_DELAY} AS d, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS dur
           FROM road_events WHERE source = 'T' AND type = 'Congestion' AND end_time >= start_time)
SELECT city, count(*) AS n_events, avg(d) AS avg_delay_min, avg(dur) AS avg_interval_min,
       avg(abs(d - dur)) AS avg_abs_gap_min, count(*) FILTER (WHERE d > dur) / count(*) AS share_delay_longer
FROM r WHERE d > 0 GROUP BY city
"""


def street_congestion_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """The 1% of each city's streets with the most congestion events per active day."""
    return R.street_hotspots(events(spark, base))


STREET_CONGESTION_HOTSPOTS_SQL = f"""
WITH r AS (SELECT city, street, event_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, {SQL_DELAY} AS delay
           FROM road_events WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL AND street IS NOT NULL),
d AS (SELECT city, street, count(DISTINCT day) AS active_days FROM r GROUP BY city, street),
e AS (SELECT city, street, event_id, max(delay) AS delay FROM r GROUP BY city, street, event_id),
s AS (SELECT city, street, count(event_id) AS n_events, median(delay) AS median_delay_min FROM e GROUP BY city, street),
k AS (SELECT *, n_events / active_days AS events_per_day FROM s JOIN d USING (city, street)),
o AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY events_per_day DESC, n_events DESC, street) AS street_rank,
             count(*) OVER (PARTITION BY city) AS n FROM k)
SELECT city, CAST(street_rank AS INTEGER) AS street_rank, street, n_events, active_days, events_per_day, median_delay_min
FROM o WHERE street_rank <= ceil(n / 100)
"""


def delay_wording_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every wording of a delay, read as a whole and as the reports read it."""
    return R.delay_wordings(events(spark, base))


DELAY_WORDING_AUDIT_SQL = f"""
WITH b AS (SELECT ltrim(regexp_replace(split_part(description, ' minute', 1), '(?s)^.*(?: of | to |\\. )', ''), ' ') AS wording
           FROM road_events WHERE source = 'T' AND contains(description, ' minute')),
w AS (SELECT wording, count(*) AS n_events, wording || ' minute' AS description,
             string_split(replace(wording, '-', ' '), ' ') AS parts FROM b GROUP BY wording)
SELECT wording, n_events,
       CASE WHEN regexp_full_match(wording, '[+-]?[0-9]+') AND TRY_CAST(wording AS INTEGER) IS NOT NULL
              THEN CAST(wording AS INTEGER)
            WHEN len(parts) <= 2 THEN {sql_number_word("parts[1]")} + {sql_number_word("parts[2]")}
            ELSE 0 END AS whole_value,
       {SQL_DELAY} AS report_value
FROM w
"""


def congestion_load_peaks(spark: SparkSession, base: str) -> DataFrame:
    """How many congestion events each city must handle at once, when and for how long."""
    return load_peaks(events(spark, base))


CONGESTION_LOAD_PEAKS_SQL = """
WITH r AS (SELECT DISTINCT city, event_id, start_time AS s, end_time AS e FROM road_events
           WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL AND end_time > start_time),
t AS (SELECT DISTINCT city, s AS ts FROM r UNION SELECT DISTINCT city, e FROM r),
n AS (SELECT city, ts, lead(ts) OVER (PARTITION BY city ORDER BY ts) AS until,
             (SELECT count(DISTINCT event_id) FROM r WHERE r.city = t.city AND s <= ts AND ts < e) AS n FROM t),
p AS (SELECT *, max(n) OVER (PARTITION BY city) AS peak, epoch_us(until) - epoch_us(ts) AS us FROM n)
SELECT city, any_value(peak) AS peak_events, min(ts) FILTER (WHERE n = peak) AT TIME ZONE 'UTC' AS peak_start,
       sum(us) FILTER (WHERE n = peak) / 6e7 AS peak_minutes, sum(us) FILTER (WHERE n > 0) / 6e7 AS open_minutes
FROM p GROUP BY city
"""
