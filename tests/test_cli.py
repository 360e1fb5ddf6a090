"""The command-line applications, run in-process on the test tables."""

from __future__ import annotations

from conftest import folder
from pyspark.sql import functions as F

from roadlens.cli import main


def test_reports_command(spark):
    suite = main(["reports", "--tables", folder("sf0.01"), "--more-than", "10"], spark=spark)
    assert {r["report"] for r in suite.select("report").distinct().collect()} == {
        "frequent_types", "distance_stats", "extreme_cities", "average_delay"}


def test_train_then_score_and_monitor_once(spark, tmp_path):
    model = str(tmp_path / "model")
    metrics = main(["train", "--tables", folder("sf0.1"), "--model", model], spark=spark).first()
    assert metrics["n_test"] > 0
    scored, bad = main(["score", "--tables", folder("sf0.01"), "--model", model, "--checkpoint",
                        str(tmp_path / "ck"), "--out", str(tmp_path / "scored"), "--once"], spark=spark)
    assert scored.count() > 0 and scored.filter(~F.col("prediction").between(0, 6)).count() == 0
    stats, docs = main(["monitor", "--tables", folder("sf0.01"), "--checkpoint", str(tmp_path / "mck"),
                        "--out", str(tmp_path / "mon"), "--once"], spark=spark)
    assert stats.count() > 0 and docs.count() > 0


def test_replay_command(spark, tmp_path):
    out = str(tmp_path / "topics")
    routed = main(["replay", "--tables", folder("sf0.01"), "--mode", "A", "--out", out], spark=spark)
    assert {r["topic"] for r in routed.select("topic").distinct().collect()} == {"traffic-data", "weather-data"}


def test_raw_file_commands(spark, tmp_path):
    """Lines of the event file, among them made-up broken ones, go through ingest, reports and training."""
    csv, rejected = str(tmp_path / "events.csv"), str(tmp_path / "rejected")
    lines = spark.read.parquet(f"{folder('sf0.01')}/event_lines.parquet").orderBy("line_no").select("line")
    with open(csv, "w", encoding="utf-8", newline="") as out:
        out.writelines(r["line"] + "\n" for r in lines.toLocalIterator())
        out.write("EventId,Source\n\nT-1,T,short\n")
    events = main(["ingest", "--csv", csv, "--out", str(tmp_path / "road_events.parquet"), "--rejected", rejected],
                  spark=spark)
    bad = spark.read.parquet(rejected)
    assert events.count() + bad.count() == lines.count() + 3
    assert bad.filter("line = 'T-1,T,short' AND reason = 'short'").count() == 1

    suite = main(["reports", "--csv", csv, "--more-than", "10"], spark=spark)
    from_table = main(["reports", "--tables", str(tmp_path), "--more-than", "10"], spark=spark)
    assert suite.count() > 0
    key = ["report", "city", "type", "metric"]
    rounded = [*key, F.round("value", 6).alias("value")]
    assert suite.select(*rounded).exceptAll(from_table.select(*rounded)).count() == 0

    metrics = main(["train", "--csv", csv, "--model", str(tmp_path / "model")], spark=spark).first()
    assert metrics["n_pairs"] == metrics["n_train"] + metrics["n_test"]
