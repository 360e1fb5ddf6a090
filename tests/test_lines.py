"""Raw lines: decoding against Python's csv module, quarantine, round trips and routing."""

from __future__ import annotations

import csv

import duckdb
import pytest
from conftest import folder
from pyspark.sql import functions as F

from roadlens.operators import lines as L
from roadlens.plans import ingest
from roadlens.schema import EVENT_COLUMNS
from roadlens.sources.tables import read_lines, read_table

TEXT_COLUMNS = [c for c in EVENT_COLUMNS if c not in ("start_time", "end_time", "lat", "lng", "distance_mi")]


def _python_decode(path):
    out = {}
    for no, line in duckdb.sql(f"SELECT line_no, line FROM '{path}'").fetchall():
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) == 20:
            out[no] = [None if f == "" else f for f in fields]
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decode_matches_python_csv(spark, tables):
    expected = _python_decode(f"{folder(tables)}/event_lines.parquet")
    got = {r["line_no"]: r for r in ingest.event_line_decode(spark, folder(tables)).collect()}
    assert set(got) == set(expected)
    for no, fields in expected.items():
        for c in TEXT_COLUMNS:
            assert got[no][c] == fields[EVENT_COLUMNS.index(c)], (no, c)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ingest_and_quarantine_partition_the_lines(spark, tables):
    base = folder(tables)
    good = {r["line_no"] for r in ingest.event_file_ingest(spark, base).select("line_no").collect()}
    bad = ingest.malformed_line_quarantine(spark, base).collect()
    bad_nos = {r["line_no"] for r in bad}
    all_nos = {r["line_no"] for r in read_table(spark, base, "event_lines").select("line_no").collect()}
    assert not good & bad_nos
    assert good | bad_nos == all_nos
    reasons = {r["reason"] for r in bad}
    assert reasons <= {"blank", "short", "long", "source"}
    header = [r for r in bad if r["line"].startswith("EventId,Source")]
    assert header and all(r["reason"] == "source" for r in header)


def test_quarantine_reasons_on_made_up_lines(spark):
    # A made-up event line and broken variants of it.
    good = "T-1,T,Congestion,Moderate,72,Delays of five minutes,2017-03-01 10:00:00,2017-03-01 11:00:00,US/Mountain,40.0,-105.0,1.25,KDEN,12,Main St,R,Denver,Adams,CO,80022"
    rows = [
        (0, good),
        (1, ""),
        (2, good.rsplit(",", 1)[0]),
        (3, good + ",extra"),
        (4, good.replace(",T,", ",X,", 1)),
        (5, good.replace("Delays of five minutes", '"Delays, of five minutes"')),
        (6, good.replace("80022", "")),
    ]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    events, rejected = L.split_lines(lines, keep=["line_no"])
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == {1: "blank", 2: "short", 3: "long", 4: "source"}
    ev = {r["line_no"]: r for r in events.collect()}
    assert set(ev) == {0, 5, 6}
    assert ev[5]["description"] == "Delays, of five minutes" and ev[5]["zip_code"] == "80022"
    assert ev[6]["zip_code"] is None
    assert ev[0]["lat"] == 40.0 and str(ev[0]["start_time"]) == "2017-03-01 10:00:00"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_encode_then_decode_round_trips(spark, tables):
    ev = read_table(spark, folder(tables), "road_events")
    lines = ingest.event_line_encode(spark, folder(tables)).withColumn("line_no", F.monotonically_increasing_id())
    back = L.decode_lines(lines, keep=[])
    # Times are written to the second.
    original = ev.select(*[F.date_trunc("second", c).alias(c) if c in ("start_time", "end_time") else F.col(c)
                           for c in EVENT_COLUMNS])
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


@pytest.mark.parametrize("mode,topics", [("A", {"traffic-data", "weather-data"}), ("W", {"weather-data"}),
                                         ("T", {"traffic-data"}), ("?", {"traffic-data"})])
def test_replay_modes(spark, mode, topics):
    routed = ingest.traffic_topic_replay(spark, folder("sf0.01"), mode=mode)
    assert {r["topic"] for r in routed.select("topic").distinct().collect()} == topics
    src = F.split("value", ",").getItem(1)
    wrong = routed.filter(((F.col("topic") == "traffic-data") & (src != "T")) | ((F.col("topic") == "weather-data") & (src != "W")))
    assert wrong.count() == 0


def test_replay_writes_topics_and_text_lines(spark, tmp_path):
    # A raw text file read as lines, header included, replayed to files per topic.
    text = tmp_path / "events.csv"
    src = duckdb.sql(f"SELECT line FROM '{folder('sf0.001')}/event_lines.parquet' ORDER BY line_no").fetchall()
    text.write_text("\n".join(r[0] for r in src) + "\n")
    lines = read_lines(spark, str(text))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == [r[0] for r in src]
    out = tmp_path / "topics"
    routed = ingest.traffic_topic_replay(spark, "", mode="A", lines_path=str(text), out=str(out))
    written = spark.read.parquet(str(out))
    assert written.count() == routed.count()
    with pytest.raises(Exception):
        read_lines(spark, str(tmp_path / "missing.csv")).count()


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    text = tmp_path / "many.csv"
    text.write_text("".join(f"line {i:06d}\n" for i in range(20000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_lines(spark, str(text))
        assert lines.rdd.getNumPartitions() > 1 or lines.count() == 20000
        got = [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, f"line {i:06d}") for i in range(20000)]


def test_nothing_to_ingest_or_replay_gives_empty_tables(spark, tmp_path):
    # Made-up lines, none of them an event.
    source = tmp_path / "lines.txt"
    source.write_text("EventId,Source\nnot an event\n")
    path = str(source)
    assert ingest.event_file_ingest(spark, str(tmp_path), lines_path=path).count() == 0
    replayed = ingest.traffic_topic_replay(spark, str(tmp_path), lines_path=path)
    assert replayed.columns == ["line_no", "topic", "value"] and replayed.count() == 0


@pytest.mark.parametrize("job", ["event_line_decode", "malformed_line_quarantine"])
def test_each_line_is_split_once(spark, job):
    plan = getattr(ingest, job)(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
