"""Data quality, de-duplication and approximate counts against exact brute force."""

from __future__ import annotations

import pytest
from compare import duckdb_rows
from conftest import duck, folder
from pyspark.sql import functions as F

from roadlens.operators import documents
from roadlens.plans import ingest, reports
from roadlens.schema import EVENT_COLUMNS
from roadlens.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_deduplicate_keeps_one_latest_input_row_per_id(spark, tables):
    ev = read_table(spark, folder(tables), "road_events")
    deduped = ingest.event_deduplicate(spark, folder(tables))
    assert deduped.count() == ev.select("event_id").distinct().count()
    # Every output row is one of the input rows, unchanged.
    assert deduped.exceptAll(ev.select(*EVENT_COLUMNS).distinct()).count() == 0
    latest = ev.groupBy("event_id").agg(F.max("end_time").alias("m"))
    assert deduped.join(latest, "event_id").filter(F.col("end_time") != F.col("m")).count() == 0


def test_deduplicate_writes_table(spark, tmp_path):
    out = str(tmp_path / "dedup")
    ingest.event_deduplicate(spark, folder("sf0.001"), out=out)
    assert spark.read.parquet(out).count() == read_table(spark, folder("sf0.001"), "road_events").select(
        "event_id").distinct().count()


def test_ingest_writes_partitioned_table_and_quarantine(spark, tmp_path):
    out, bad = str(tmp_path / "events"), str(tmp_path / "bad")
    good = ingest.event_file_ingest(spark, folder("sf0.01"), out=out, quarantine=bad)
    written = spark.read.parquet(out)
    assert written.count() == good.count()
    assert {r["source"] for r in written.select("source").distinct().collect()} == {"T", "W"}
    assert spark.read.parquet(bad).count() == ingest.malformed_line_quarantine(spark, folder("sf0.01")).count()


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_distinct_streets_within_bound(spark, tables):
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(duck(tables), reports.EXACT_DISTINCT_STREETS_SQL,
                                                     ["city", "n_rows", "n_streets"])}
    got = reports.distinct_streets_approx(spark, folder(tables)).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_streets = exact[r["city"]]
        assert r["n_rows"] == n_rows and _within(r["n_streets"], n_streets)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_distinct_events_within_bound(spark, tables):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(
        duck(tables), reports.EXACT_DAILY_DISTINCT_EVENTS_SQL, ["day", "source", "n_rows", "n_events"])}
    got = reports.daily_distinct_events_approx(spark, folder(tables)).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_events = exact[(r["day"], r["source"])]
        assert r["n_rows"] == n_rows and _within(r["n_events"], n_events)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_delay_percentiles_within_rank_error(spark, tables):
    sql = f"""
        SELECT city, list({reports.SQL_DELAY}) AS d FROM road_events
        WHERE source = 'T' AND type = 'Congestion' AND city IS NOT NULL GROUP BY city"""
    delays = {r[0]: sorted(r[1]) for r in duckdb_rows(duck(tables), sql, ["city", "d"])}
    got = reports.congestion_delay_percentiles(spark, folder(tables)).collect()
    assert len(got) == len(delays)
    for r in got:
        values = delays[r["city"]]
        n = len(values)
        assert r["n_events"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x <= v for x in values) / n >= q - 0.01
            assert sum(x < v for x in values) / n <= q + 0.01


def test_document_merge_is_stable_when_rerun(spark):
    from roadlens.operators import documents as D
    from roadlens.sources.tables import read_table as rt

    stored = rt(spark, folder("odd"), "congestion_docs")
    new = D.feed_documents(rt(spark, folder("odd"), "feed_messages"))
    first = D.merge_documents(stored, new)
    # Merging the merged collection with the same feed again changes nothing.
    again = D.merge_documents(first.drop("origin"), new)
    assert sorted(first.drop("origin").collect()) == sorted(again.drop("origin").collect())
    assert first.filter(F.col("event_id").isNull()).count() == 0


def test_a_feed_document_without_an_id_is_kept(spark):
    stored = read_table(spark, folder("sf0.001"), "congestion_docs").limit(1)
    new = stored.select(*[(F.lit(None).cast("string") if c == "event_id" else F.col(c)).alias(c) for c in documents.DOC_FIELDS])
    merged = documents.merge_documents(stored, new).collect()
    assert sorted((r.origin, r.event_id is None, r.duration is None) for r in merged) == [("feed", True, False), ("stored", False, False)]
