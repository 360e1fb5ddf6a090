"""Stream jobs: several micro-batches, restarts from the checkpoint, equality with batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import folder

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from roadlens.operators import feed as FD
from roadlens.operators import running
from roadlens.operators.pair_reports import prediction_hits
from roadlens.schema import FEED_SCHEMA
from roadlens.streaming import jobs as J
from roadlens.streaming import runner

HEADER = ("EventId,Source,Type,Severity,TMC,Description,StartTime(UTC),EndTime(UTC),TimeZone,LocationLat,"
          "LocationLng,Distance(mi),AirportCode,Number,Street,Side,City,County,State,ZipCode")


def _line(eid: str, delay: str, city: str = "Denver", typ: str = "Congestion") -> str:
    # A made-up traffic event line.
    return (f"{eid},T,{typ},Moderate,72,Delays of {delay} minutes,2017-03-01 10:00:00,2017-03-01 11:00:00,"
            f"US/Mountain,40.0,-105.0,1.25,KDEN,12,Main St,R,{city},Adams,CO,80022")


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _msg(offset, value, minute=0, topic="traffic-data"):
    return (topic, 0, offset, dt.datetime(2017, 3, 1, 12, minute), value)


def test_running_stats_survive_restart(spark, tmp_path):
    feed_dir, ck, out = str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "out")
    # First run: delays 5 then 0, after a header line.
    _write_batch(spark, feed_dir, "part=1", [_msg(0, HEADER), _msg(1, _line("T-1", "5"), 1), _msg(2, _line("T-2", "0"), 2)])
    first = J.delay_state_stream(spark, feed_dir + "/*", checkpoint=ck, out=out).collect()
    assert [(r.min_delay, r.max_delay, r.avg_delay, r.n_events) for r in first] == [(0, 5, 2.5, 2)]
    # Restart from the checkpoint with new input: delays 10 and 3.
    _write_batch(spark, feed_dir, "part=2", [_msg(3, _line("T-3", "10"), 3), _msg(4, _line("T-4", "3"), 4)])
    second = J.delay_state_stream(spark, feed_dir + "/*", checkpoint=ck, out=out).collect()
    assert [(r.min_delay, r.max_delay, r.avg_delay, r.n_events) for r in second] == [(0, 10, 4.5, 4)]


def test_trace_does_not_depend_on_batches_or_restarts(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    rows = [_msg(i, _line(f"T-{i}", str((i * 5) % 17), ["Denver", "Aurora"][i % 2]), i) for i in range(2, 40)]
    late = [_msg(0, _line("T-0", "16"), 0), _msg(1, _line("T-1", "1", "Aurora"), 1)]
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    for b in range(2):
        _write_batch(spark, feed_dir, f"part={b}", rows[b * 19:(b + 1) * 19])
    J.delay_trace_stream(spark, feed_dir + "/*", checkpoint=ck, out=out, max_files_per_trigger=1)
    _write_batch(spark, feed_dir, "part=2", late)  # first in the order, last in the feed
    many = J.delay_trace_stream(spark, feed_dir + "/*", checkpoint=ck, out=out)
    one = J.delay_trace_stream(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck1"), out=str(tmp_path / "out1"))
    got = sorted(map(tuple, many.collect()))
    assert got == sorted(map(tuple, one.collect())) and len(got) == 40
    denver = [t for t in got if t[0] == "Denver"]
    assert denver[0] == ("Denver", 1, "T-0", 16, 16, 16, 16.0)
    assert denver[1] == ("Denver", 2, "T-2", 10, 10, 16, 13.0)


def test_late_message_scans_only_its_minute_again(spark, tmp_path, monkeypatch):
    feed_dir, out = str(tmp_path / "feed"), str(tmp_path / "out")
    rows = [_msg(i, _line(f"T-{i}", str(i % 9), ["Denver", "Aurora"][i % 2]), i // 4) for i in range(40)]
    late = _msg(40, _line("T-40", "50"), 3)
    scanned, scan = [], running.scan_minutes
    monkeypatch.setattr(running, "scan_minutes", lambda df: (scanned.append({(r.city, r.arrival_time.minute) for r in df.collect()}), scan(df))[1])
    for n, batch in enumerate((rows, [late])):
        _write_batch(spark, feed_dir, f"part={n}", batch)
        got = J.delay_trace_stream(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck"), out=out)
    assert [len(s) for s in scanned] == [20, 1] and scanned[1] == {("Denver", 3)}
    monkeypatch.undo()
    whole = running.delay_trace(FD.congestion_feed_rows(spark.createDataFrame([*rows, late], FEED_SCHEMA)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_stream_equals_batch_across_many_batches(spark, tmp_path):
    feed_dir, ck, out = str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "out")
    cities = ["Denver", "Aurora", "Boulder"]
    rows = []
    for i in range(60):
        rows.append(_msg(i, _line(f"T-{i}", str((i * 7) % 23), cities[i % 3]), i % 60))
    rows.append(_msg(60, _line("T-5", "9", "Denver")))  # a redelivered event id counts again
    for b in range(4):
        _write_batch(spark, feed_dir, f"part={b}", rows[b::4])
    streamed = J.delay_state_stream(spark, feed_dir + "/*", checkpoint=ck, out=out)
    batch = running.delay_stats(FD.congestion_feed(spark.createDataFrame(rows, FEED_SCHEMA)))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_hourly_counts_keep_late_messages(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    early = _line("T-1", "5").replace("2017-03-01 10:00:00,2017", "2017-03-01 10:20:00,2017")
    late = _line("T-2", "5").replace("2017-03-01 10:00:00,2017", "2017-03-01 10:40:00,2017")
    _write_batch(spark, feed_dir, "part=1", [_msg(0, early)])
    _write_batch(spark, feed_dir, "part=2", [("traffic-data", 0, 1, dt.datetime(2017, 3, 9), late)])
    got = J.hourly_congestion_stream(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck"),
                                     out=str(tmp_path / "out")).collect()
    assert [(r.city, r.hour, r.n_events) for r in got] == [("Denver", dt.datetime(2017, 3, 1, 10), 2)]


def test_dedup_drops_redeliveries_across_batches(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    _write_batch(spark, feed_dir, "part=1", [_msg(0, _line("T-1", "5")), _msg(1, _line("T-1", "5"))])
    _write_batch(spark, feed_dir, "part=2", [_msg(0, _line("T-1", "5"))])
    got = J.dedup_stream(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck"), out=str(tmp_path / "out"))
    assert sorted(r.offset_id for r in got.collect()) == [0, 1]


def test_documents_keep_newest_delivery(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    _write_batch(spark, feed_dir, "part=1", [_msg(0, _line("T-1", "5"), 1), _msg(1, _line("T-1", "7"), 2)])
    _write_batch(spark, feed_dir, "part=2", [_msg(2, _line("T-1", "9"), 3), _msg(3, _line("T-2", "1"), 0)])
    docs = J.document_stream(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck"), out=str(tmp_path / "out"))
    assert sorted((r.event_id, r.duration) for r in docs.collect()) == [("T-1", 9), ("T-2", 1)]


def test_older_delivery_never_replaces_a_stored_document(spark, tmp_path, monkeypatch):
    """A stand-in for a document store, which replaces documents of the same event like the real one."""
    store, writes = {}, []

    def replace(docs, fmt, options=None):
        writes.append(fmt)
        store.update({r.event_id: r.duration for r in docs.collect()})

    monkeypatch.setattr(J, "write_documents", replace)
    feed_dir, at = str(tmp_path / "feed"), {"checkpoint": str(tmp_path / "ck"), "out": str(tmp_path / "out")}
    batches = [[_msg(0, _line("T-1", "9"), 5), _msg(1, _line("T-2", "4"), 1)], [_msg(2, _line("T-1", "5"), 2)], [_msg(3, _line("T-2", "6"), 3)]]
    for n, (rows, want) in enumerate(zip(batches, [{"T-1": 9, "T-2": 4}, {"T-1": 9, "T-2": 4}, {"T-1": 9, "T-2": 6}])):
        _write_batch(spark, feed_dir, f"part={n}", rows)
        docs = J.document_stream(spark, feed_dir + "/*", sink_format="mongodb", **at)
        assert store == want == {r.event_id: r.duration for r in docs.collect()}
    assert writes == ["mongodb"] * 3


def test_log_readers_open_a_bounded_number_of_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 10)
    log, schema = str(tmp_path / "log"), "city string, n long"
    write = runner.batch_writer(log)
    frame = lambda b: spark.createDataFrame([(f"c{b % 7}", b), ("all", b)], schema).coalesce(1)
    for b in range(34):
        write(frame(b), b)
        if b % 10 == 9:
            runner.write_snapshot(spark, log, ["city"], frame(0).schema, b)
    want = {f"c{k}": max(b for b in range(34) if b % 7 == k) for k in range(7)} | {"all": 33}
    read = lambda: {r.city: r.n for r in runner.read_update_log(spark, log, ["city"], frame(0).schema).collect()}
    assert read() == want
    assert len(runner.log_folders(spark, log)) == 5  # the snapshot of batch 29 and batches 30 to 33
    # A snapshot that was cut off before it ended is not read.
    (tmp_path / "log/_snapshots/batch_id=33").mkdir()
    assert read() == want and len(runner.log_folders(spark, log)) == 5
    # A batch that is run again after its snapshot was written changes nothing.
    write(frame(29), 29)
    runner.write_snapshot(spark, log, ["city"], frame(0).schema, 29)
    assert read() == want


def test_stream_writes_snapshots_and_survives_a_failed_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 2)
    feed_dir, at = str(tmp_path / "feed"), {"checkpoint": str(tmp_path / "ck"), "out": str(tmp_path / "out")}
    run = lambda n: (_write_batch(spark, feed_dir, f"part={n}", [_msg(n, _line(f"T-{n}", str(n)), n)]),
                     [r.n_events for r in J.delay_state_stream(spark, feed_dir + "/*", **at).collect()])[1]
    assert [run(0), run(1), run(2)] == [[1], [2], [3]]
    assert len(runner.log_folders(spark, at["out"])) == 2
    with monkeypatch.context() as broken:
        broken.setattr(runner, "write_snapshot", lambda *a: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run(3)
    assert run(4) == [5]


def test_decode_stream_quarantines_bad_messages(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    _write_batch(spark, feed_dir, "part=1", [_msg(0, _line("T-1", "5")), _msg(1, "cut,off"), _msg(2, "")])
    decoded, bad = J.decode_stream(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck"), out=str(tmp_path / "out"))
    assert [r.event_id for r in decoded.collect()] == ["T-1"]
    assert sorted(r.offset_id for r in bad.collect()) == [1, 2]
    assert decoded.filter(F.col("lat").isNull()).count() == 0


def test_continuous_trigger_runs_and_stops(spark, tmp_path):
    feed_dir, ck, out = str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "out")
    _write_batch(spark, feed_dir, "part=1", [_msg(0, _line("T-1", "5")), _msg(1, _line("T-2", "7"))])
    q = J.delay_state_stream(spark, feed_dir + "/*", checkpoint=ck, out=out, available_now=False,
                             interval="1 second")
    try:
        q.processAllAvailable()
        _write_batch(spark, feed_dir, "part=2", [_msg(2, _line("T-3", "9"))])
        q.processAllAvailable()
    finally:
        q.stop()
    state = running.finish_state(runner.read_update_log(spark, out, ["city"], J.STATE_SCHEMA)).collect()
    assert [(r.min_delay, r.max_delay, r.n_events) for r in state] == [(5, 9, 3)]


def test_monitor_sets_aside_undecodable_messages(spark, tmp_path):
    feed_dir, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_batch(spark, feed_dir, "part=1", [_msg(0, _line("T-1", "5")), _msg(1, "cut,off"), _msg(2, "")])
    stats, docs = J.congestion_monitor(spark, feed_dir + "/*", checkpoint=str(tmp_path / "ck"), out=out)
    assert [(r.city, r.n_events) for r in stats.collect()] == [("Denver", 1)]
    assert [r.event_id for r in docs.collect()] == ["T-1"]
    bad = spark.read.parquet(f"{out}/documents/quarantine")
    assert sorted(r.offset_id for r in bad.collect()) == [1, 2]


def test_single_file_table_streams_from_a_uri(spark):
    base = f"file:{folder('sf0.001')}"
    assert J.delay_state_stream(spark, f"{base}/feed_messages.parquet").count() > 0


def _alerts(spark, feed, model, **folders):
    return J.delay_alert_stream(spark, spark.createDataFrame([("Denver", 20.5)], "city string, threshold double"), feed, **folders)


def _review(spark, feed, model, **folders):
    return prediction_hits(*J.prediction_review_stream(spark, model, feed, preview=None, **folders))


RESTARTED = {
    "documents": lambda spark, feed, model, **at: J.document_stream(spark, feed, **at),
    "hourly": lambda spark, feed, model, **at: J.hourly_congestion_stream(spark, feed, **at),
    "accidents": lambda spark, feed, model, **at: J.accident_count_stream(spark, feed, **at),
    "features": lambda spark, feed, model, **at: J.weather_feature_stream(spark, feed, **at),
    "scoring": lambda spark, feed, model, **at: J.scoring_stream(spark, model, feed, **at)[0],
    "mix": lambda spark, feed, model, **at: J.prediction_mix_stream(spark, model, feed, **at),
    "alerts": _alerts,
    "review": _review,
}
EXPECTED = {
    "alerts": [(0, 1, dt.datetime(2017, 3, 1, 12, 1), "T-1", "Denver", 50, 20.5)],
    # Both weather messages meet five traffic messages, three of them congestion.
    "review": [(3, 2, 10, 6, 0.6, 0.6)],
}
