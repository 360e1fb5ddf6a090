"""Shared fixtures: a local Spark session, the test tables and a DuckDB view of them."""

from __future__ import annotations

import os
import sys

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

TABLES = ["road_events", "event_lines", "feed_messages", "congestion_docs", "delay_state", "event_updates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return f"{data_root()}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("roadlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch))
    yield session
    session.stop()


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of one test folder as views."""
    if name not in _CONNECTIONS:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder(name)}/{t}.parquet'")
        _CONNECTIONS[name] = con
    return _CONNECTIONS[name]
