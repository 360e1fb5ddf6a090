"""Versions of events: whatever the order of files, the newest version stands."""

from __future__ import annotations

import datetime as dt
from roadlens.schema import  UPDATE_SCHEMA
from roadlens.sources import sinks
from roadlens.streaming import jobs as J
from roadlens.streaming import runner


def _line(eid, delay, typ="Congestion"):
    # A made-up traffic event line.
    return (f"{eid},T,{typ},Moderate,72,Delays of {delay} minutes,2019-08-01 10:00:00,2019-08-01 11:00:00,"
            f"US/Mountain,40.0,-105.0,1.25,KDEN,12,Main St,R,Denver,Adams,CO,80022")


def _deliveries(spark, rows):
    """Rows of (delivery_id, batch_no, hour sent, line)."""
    rows = [(d, b, dt.datetime(2019, 8, 1, h), line) for d, b, h, line in rows]
    return spark.createDataFrame(rows, UPDATE_SCHEMA).coalesce(1)


FILES = [
    [(1, 1, 3, _line("T-1", 30)), (2, 1, 1, _line("T-2", 5)), (3, 1, 2, "cut,off")],
    [(4, 2, 1, _line("T-1", 10)), (5, 2, 4, _line("T-2", 7)), (6, 2, 4, _line("T-2", 8))],
    [(7, 3, 2, _line("T-1", 20)), (8, 3, 3, _line("T-1", 30)), (9, 3, 0, _line("T-2", 1))],
]


def test_late_versions_leave_the_document_and_a_repeated_batch_changes_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 2)
    at = {"checkpoint": str(tmp_path / "ck"), "out": str(tmp_path / "out")}
    documents = lambda df: {r.event_id: (r.duration, r.delivery_id, r.n_received, r.n_stale) for r in df.collect()}
    want = [{"T-1": (30, 1, 1, 0), "T-2": (5, 2, 1, 0)}, {"T-1": (30, 1, 2, 1), "T-2": (8, 6, 3, 0)},
            {"T-1": (30, 8, 4, 2), "T-2": (8, 6, 4, 1)}]
    for n, rows in enumerate(FILES):
        _deliveries(spark, rows).write.parquet(f"{tmp_path}/files/part={n}")
        stored = J.versioned_document_stream(spark, f"{tmp_path}/files/*", **at)
        assert documents(stored) == want[n]
        # The batch runs again, as after a crash between its last write and its commit.
        (tmp_path / f"ck/commits/{n}").unlink()
        (tmp_path / f"ck/commits/.{n}.crc").unlink(missing_ok=True)
        assert documents(J.versioned_document_stream(spark, f"{tmp_path}/files/*", **at)) == want[n]
    rejected = spark.read.parquet(f"{at['out']}/deliveries").filter("outcome = 'rejected'")
    assert [(r.line, r.reason) for r in rejected.collect()] == [("cut,off", "short")]
    whole = J.versioned_document_stream(spark, f"{tmp_path}/files/*", checkpoint=str(tmp_path / "ck1"), out=str(tmp_path / "out1"))
    assert documents(whole) == want[-1]


def test_split_write_reads_its_input_once(spark, tmp_path, monkeypatch):
    """The lines are scanned once, and both tables come out of that scan."""
    from roadlens.plans import ingest

    lines = str(tmp_path / "lines.parquet")
    spark.createDataFrame([(0, _line("T-1", 3)), (1, "cut,off")], "line_no long, line string").write.parquet(lines)
    written, write = [], sinks.write_table
    monkeypatch.setattr(sinks, "write_table", lambda df, *a, **k: (written.append(df), write(df, *a, **k)))
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    assert ingest.event_file_ingest(spark, str(tmp_path), out, bad, lines_path=lines).count() == 1
    assert spark.read.parquet(bad).count() == 1
    assert len(written) == 1
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("regexp_extract_all") == 1
