"""Jams equal the connected groups of a plain comparison of all events."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from roadlens.operators import jams
from roadlens.operators.components import connected_components
from roadlens.operators.jams import congestion_jams
from roadlens.plans.jams import CONGESTION_JAMS_SQL
from roadlens.schema import EVENT_COLUMNS, EVENT_SCHEMA


def _events(spark, rows):
    """Made-up congestion rows of (city, event_id, lat, lng, start minute, end minute)."""
    at = lambda minute: dt.datetime(2019, 3, 1) + dt.timedelta(minutes=minute)
    empty = dict.fromkeys(EVENT_COLUMNS)
    full = [tuple((empty | {
        "event_id": e, "source": "T", "type": "Congestion", "city": c, "lat": lat, "lng": lng, "start_time": at(s), "end_time": at(t),
    }).values()) for c, e, lat, lng, s, t in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _found(df):
    return sorted((r.city, r.jam_id, r.n_events, r.jam_start, r.jam_end) for r in df.collect())


def test_dense_and_sparse_traffic_match_a_plain_comparison(spark):
    draw = random.Random(5)
    rows = []
    for i in range(700):
        # Clusters a little more or less than the radius apart, so that single events decide.
        centre = draw.choice([0.0, 0.046, 0.093, 0.3])
        start = draw.randrange(3000)
        rows.append((draw.choice("AB"), f"T-{i % 650}", 40 + centre + draw.gauss(0, 0.002), -105 + draw.gauss(0, 0.003), start, start + draw.randrange(40)))
    rows += rows[:20] + [("A", "T-x", float("nan"), -105.0, 0, 5000), ("A", "T-y", 40.0, -105.0, 9, 5), ("C", "T-z", 40.0, -105.0, 0, 9000)]
    events = _events(spark, rows)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("road_events", events.toArrow())
    want = con.sql(f"SELECT city, jam_id, n_events, jam_start, jam_end FROM ({CONGESTION_JAMS_SQL})").fetchall()
    found = _found(congestion_jams(events))
    assert found == sorted(want) and len(found) > 10


def test_a_jam_may_connect_through_others_and_needs_two_events(spark):
    chain = [("A", f"T-{i}", 40 + 0.04 * i, -105.0, 10 * i, 10 * i + 10) for i in range(9)]
    apart = [("A", "T-far", 42.0, -105.0, 0, 99), ("B", "T-1", 40.0, -105.0, 0, 99), ("B", "T-1", 40.0, -105.0, 200, 300)]
    assert [(c, j, n) for c, j, n, *_ in _found(congestion_jams(_events(spark, chain + apart)))] == [("A", "T-0", 9)]
    assert _found(congestion_jams(_events(spark, []))) == []


def test_events_of_one_place_need_no_links(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(jams, "connected_components", lambda links: searched.append(links.count()) or connected_components(links))
    crowd = [("A", f"T-{i:03d}", 40.0, -105.0, i, i + 5) for i in range(200)]
    assert [(j, n) for _, j, n, *_ in _found(congestion_jams(_events(spark, crowd)))] == [("T-000", 200)]
    assert searched == [0]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
