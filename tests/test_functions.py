"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions import codes, csvline, delay, geo

# Made-up descriptions covering the readable and unreadable delay forms.
DELAY_CASES = [
    ("Delays of 12 minutes", 12, 12),
    ("one minute", 1, 1),
    ("twenty minutes", 20, 20),
    ("twenty-five minutes", 5, 25),
    ("twenty five minutes", 5, 25),
    ("Five minutes", 0, 0),
    ("2.5 minutes", 5, 5),
    ("10-15 minutes", 15, 15),
    ("1 hour 5 minutes", 5, 5),
    ("5-minute wait", 0, 0),
    ("few minutes then 7 minutes", 0, 0),
    ("99999999999 minutes", 0, 0),
    ("1e2 minutes", 0, 0),
    ("Slow traffic", 0, 0),
    ("Delays of 0007 minutes", 7, 7),
    ("Delays of 12 MINUTES", 0, 0),
    ("  Delays of forty minutes", 40, 40),
    ("xtwenty-five minutes", 5, 5),
    ("2147483647 minutes", 2147483647, 2147483647),
    ("2147483648 minutes", 0, 0),
    (None, 0, 0),
]


def test_delay_readings(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DELAY_CASES], "description string")
    got = df.select(
        "description",
        delay.delay_minutes("description").alias("a"),
        delay.delay_minutes("description", compound=True).alias("b"),
    ).collect()
    expected = {d: (a, b) for d, a, b in DELAY_CASES}
    for row in got:
        assert (row["a"], row["b"]) == expected[row["description"]], row["description"]


def test_number_words(spark):
    words = ["forty", "forty-two", "twenty five", "one-two-three", "nineteen", "Twenty", "0", "-7", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["v"] for r in df.select("w", delay.number_value("w").alias("v")).collect()}
    assert got == {
        "forty": 40, "forty-two": 42, "twenty five": 25, "one-two-three": 0, "nineteen": 19, "Twenty": 0, "0": 0, "-7": -7, "": 0,
    }


def test_codes(spark):
    rows = [("Accident", "Light"), ("Flow-Incident", "2"), ("Other", "UNK"), ("Precipitation", None),
            (None, "Severe"), ("congestion", "Long"), ("Severe-Cold", "Heavy")]
    df = spark.createDataFrame(rows, "type string, severity string")
    got = df.select(
        codes.traffic_label("type").alias("l"), codes.weather_type_code("type").alias("w"),
        codes.severity_code("severity").alias("s"),
    ).collect()
    assert [tuple(r) for r in got] == [(0, 6, 1), (6, 6, 0), (-1, 6, 0), (-1, 6, 0), (-1, 6, 4), (-1, 6, 4), (-1, 0, 3)]
    names = spark.createDataFrame([(float(i),) for i in range(-1, 9)], "p double")
    assert [r[0] for r in names.select(codes.label_name("p")).collect()] == [
        "Unknown", "Accident", "Broken-Vehicle", "Congestion", "Construction", "Event",
        "Lane-Blocked", "Flow-Incident", "Unknown", "Unknown",
    ]


def test_haversine_radius_edge(spark):
    df = spark.createDataFrame([(40.0449,), (40.045,), (None,)], "lat double")
    d = df.select(geo.haversine_m(F.lit(40.0), F.lit(-105.0), F.col("lat"), F.lit(-105.0)).alias("d")).collect()
    assert d[0]["d"] == pytest.approx(4992.652, abs=0.01)
    assert d[1]["d"] == pytest.approx(5003.772, abs=0.01)
    assert d[2]["d"] is None


SPLIT_CASES = [
    'a,"b,c",,"d""e"',
    "",
    ",",
    "a,",
    'x,"unclosed,y',
    '"ab"cd,e',
    '"",x',
    ' lead , trail ',
    '"multi\nline",z',
]


def _python_fields(line: str):
    if line == "":
        return []
    return next(csv.reader([line]))


def test_split_matches_python_csv(spark):
    df = spark.createDataFrame([(s,) for s in SPLIT_CASES], "line string")
    fields = F.transform(csvline.split_fields("line"), lambda f: csvline.unquote(f))
    got = df.select("line", fields.alias("f")).collect()
    for row in got:
        expected = [None if x == "" else x for x in _python_fields(row["line"])]
        if row["line"] == "":
            continue
        assert row["f"] == expected, row["line"]


TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30).filter(bool))


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=3, max_size=3))
def test_encode_decode_round_trip(spark, values):
    from roadlens.operators.lines import decode_lines, encode_events
    from roadlens.schema import EVENT_SCHEMA

    row = [None] * 20
    row[0], row[5], row[16] = values
    df = spark.createDataFrame([tuple(row)], EVENT_SCHEMA)
    back = decode_lines(encode_events(df)).collect()
    assert len(back) == 1
    assert (back[0]["event_id"], back[0]["description"], back[0]["city"]) == tuple(values)
