"""Readers and writers: the headed CSV file, recorded topics and document output."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import folder
from pyspark.sql import functions as F

from roadlens.plans import ingest
from roadlens.schema import CSV_HEADER, EVENT_COLUMNS
from roadlens.sources.sinks import write_documents
from roadlens.sources.tables import read_events, read_table, read_topic, table_path


def test_read_headed_csv_types_every_column(spark, tmp_path):
    # Made-up rows: one valid, one with unparsable numbers and times, one quoted comma.
    rows = [
        "T-1,T,Congestion,Moderate,72,Delays of five minutes,2017-03-01 10:00:00,2017-03-01 11:00:00,US/Mountain,40.0,-105.0,1.25,KDEN,12,Main St,R,Denver,Adams,CO,80022",
        "W-1,W,Snow,Heavy,,,2017-03-01 09:00:00,2017-03-01,US/Mountain,n/a,-105.0,,KDEN,,,,Denver,Adams,CO,08022",
        'T-2,T,Accident,Short,1,"Crash, right lane",2017-03-02 00:00:00,2017-03-02 00:30:00,US/Mountain,40.1,-105.1,0.5,KDEN,1,Elm St,L,Denver,Adams,CO,',
    ]
    path = tmp_path / "events.csv"
    path.write_text(",".join(CSV_HEADER) + "\n" + "\n".join(rows) + "\n")
    ev = {r["event_id"]: r for r in read_events(spark, str(path), fmt="csv").collect()}
    assert list(read_events(spark, str(path), fmt="csv").columns) == EVENT_COLUMNS
    assert ev["T-1"]["start_time"] == dt.datetime(2017, 3, 1, 10) and ev["T-1"]["distance_mi"] == 1.25
    assert ev["W-1"]["lat"] is None and ev["W-1"]["end_time"] is None and ev["W-1"]["zip_code"] == "08022"
    assert ev["T-2"]["description"] == "Crash, right lane" and ev["T-2"]["zip_code"] is None


def test_recorded_topic_batch_and_stream_agree(spark, tmp_path):
    path = table_path(folder("sf0.01"), "feed_messages")
    batch = read_topic(spark, "weather-data", fmt="parquet", path=path, stream=False)
    q = (read_topic(spark, "weather-data", fmt="parquet", path=path, stream=True)
         .writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "out"))
    assert streamed.count() == batch.count() > 0
    assert batch.filter(F.col("topic") != "weather-data").count() == 0


def test_documents_and_topics_never_replace_existing_data(spark, tmp_path):
    docs = read_table(spark, folder("sf0.001"), "congestion_docs")
    out = str(tmp_path / "docs")
    write_documents(docs, path=out)
    write_documents(docs, path=out)  # appends, as a bulk insert does
    assert spark.read.parquet(out).count() == 2 * docs.count()
    topics = str(tmp_path / "topics")
    ingest.traffic_topic_replay(spark, folder("sf0.001"), out=topics)
    with pytest.raises(Exception, match="(?i)already exists"):
        ingest.traffic_topic_replay(spark, folder("sf0.001"), out=topics)
