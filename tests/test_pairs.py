"""The bucketed space-time join against the plain join and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from conftest import folder
from plain_join import plain_join
from pyspark.sql import functions as F

from roadlens.operators import pairs as P
from roadlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from roadlens.sources.tables import read_table


def _checksum(df):
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64("t_event_id", "w_event_id"), F.lit(1_000_003))).alias("h"),
    ).first()
    return row["n"], row["h"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "sf0.01"])
def test_bucketed_equals_plain(spark, tables):
    ev = read_table(spark, folder(tables), "road_events")
    bucketed = P.event_pairs(ev)
    plain = plain_join(ev.filter("source = 'T'"), ev.filter("source = 'W'"))
    assert _checksum(bucketed) == _checksum(plain)


def _event(eid, source, city, lat, start, end):
    row = dict.fromkeys(EVENT_COLUMNS)
    row.update(event_id=eid, source=source, type="Congestion" if source == "T" else "Snow",
               city=city, lat=lat, lng=-105.0, start_time=start, end_time=end)
    return tuple(row[c] for c in EVENT_COLUMNS)


def t(h, m=0, day=1):
    return dt.datetime(2017, 3, day, h, m)


# Weather rows against one traffic row (Denver, lat 40.0, 10:00-11:00). Made-up rows.
JOIN_CASES = [
    ("W-inside", "Denver", 40.0, t(10, 15), t(10, 45), 1),
    ("W-around", "Denver", 40.0, t(1), t(23), 1),
    ("W-equal", "Denver", 40.0, t(10), t(11), 1),
    ("W-zero-bound", "Denver", 40.0, t(11), t(11), 1),
    ("W-partial", "Denver", 40.0, t(10, 30), t(11, 30), 0),
    ("W-near", "Denver", 40.0449, t(9), t(12), 1),
    ("W-far", "Denver", 40.045, t(9), t(12), 0),
    ("W-other-city", "Aurora", 40.0, t(9), t(12), 0),
    ("W-no-city", None, 40.0, t(9), t(12), 0),
    ("W-no-lat", "Denver", None, t(9), t(12), 0),
    ("W-inverted", "Denver", 40.0, t(18), t(10, 30), 1),
    ("W-weeks", "Denver", 40.0, dt.datetime(2016, 12, 1), dt.datetime(2018, 2, 1), 1),
    ("W-decades", "Denver", 40.0, dt.datetime(1970, 1, 1), dt.datetime(2032, 1, 1), 1),
    ("W-centuries", "Denver", 40.0, dt.datetime(1900, 1, 1), dt.datetime(9000, 1, 1), 1),
    ("W-far-future", "Denver", 40.0, dt.datetime(8000, 1, 1), dt.datetime(1969, 1, 1), 1),
]


def test_join_edge_cases(spark):
    rows = [_event("T-1", "T", "Denver", 40.0, t(10), t(11))]
    rows += [_event(eid, "W", city, lat, s, e) for eid, city, lat, s, e, _ in JOIN_CASES]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = Counter(r["weather_id"] for r in P.weather_traffic_pairs(ev).collect())
    expected = {eid: n for eid, *_, n in JOIN_CASES if n}
    assert got == expected


def test_repeated_rows_give_repeated_pairs(spark):
    rows = [_event("T-1", "T", "Denver", 40.0, t(10), t(11))] * 2 + [_event("W-1", "W", "Denver", 40.0, t(9), t(12))] * 3
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert P.weather_traffic_pairs(ev).count() == 6


def test_far_future_rows_pair_like_the_plain_join(spark):
    # Made-up garbage times centuries ahead, where microseconds exceed 2**53.
    far = dt.datetime(8999, 6, 1)
    rows = [
        _event("T-far", "T", "Denver", 40.0, far, far + dt.timedelta(hours=1)),
        _event("W-far", "W", "Denver", 40.0, far - dt.timedelta(hours=3), far + dt.timedelta(hours=3)),
        _event("W-near", "W", "Denver", 40.0, far + dt.timedelta(minutes=10), far + dt.timedelta(minutes=20)),
        _event("W-long", "W", "Denver", 40.0, dt.datetime(2000, 1, 1), dt.datetime(9999, 1, 1)),
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    bucketed = sorted(r["weather_id"] for r in P.weather_traffic_pairs(ev).collect())
    plain = sorted(r["w_event_id"] for r in plain_join(ev.filter("source='T'"), ev.filter("source='W'")).collect())
    assert bucketed == plain == ["W-far", "W-long", "W-near"]


def test_long_inverted_traffic_row(spark):
    # An inverted traffic interval spanning years still pairs by the stored times.
    rows = [
        _event("T-inv", "T", "Denver", 40.0, dt.datetime(2030, 1, 1), dt.datetime(1971, 1, 1)),
        _event("W-a", "W", "Denver", 40.0, dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2)),
        _event("W-b", "W", "Denver", 40.0, dt.datetime(2031, 1, 1), dt.datetime(1970, 6, 1)),
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    bucketed = sorted(r["weather_id"] for r in P.weather_traffic_pairs(ev).collect())
    plain = sorted(r["w_event_id"] for r in plain_join(ev.filter("source='T'"), ev.filter("source='W'")).collect())
    assert bucketed == plain == ["W-a", "W-b"]


def test_join_plan_has_no_cartesian_product(spark):
    ev = read_table(spark, folder("sf0.001"), "road_events")
    plan = P.event_pairs(ev)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
