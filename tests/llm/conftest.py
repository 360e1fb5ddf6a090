"""A local Spark session for the corpus operators' tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("corpus-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("corpus")))
    return session


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text[, source]) rows, with a column that clashes."""

    def build(rows):
        filled = [(r[0], r[1], r[2] if len(r) > 2 else "web", "own") for r in rows]
        return spark.createDataFrame(filled, "doc_id bigint, text string, source string, score string")

    return build
