"""Reports and training straight from the raw event CSV file.

Both jobs first ingest the file: valid lines become a typed event table, the
others are set aside with their reason. ``lines_path`` names the CSV file;
without it the lines come from the ``event_lines`` table of ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.reports import report_suite
from roadlens.plans.ingest import event_file_ingest
from roadlens.plans.model import train_on
from roadlens.plans.reports import shown


def raw_file_traffic_reports(spark: SparkSession, base: str, lines_path: str | None = None,
                             quarantine: str | None = None, **options) -> DataFrame:
    """The four traffic reports over the valid lines; ``options`` are those of ``report_suite``."""
    found = event_file_ingest(spark, base, quarantine=quarantine, lines_path=lines_path)
    return shown(report_suite(found, **options))


def raw_file_model_training(spark: SparkSession, base: str, lines_path: str | None = None,
                            quarantine: str | None = None, model_path: str | None = None) -> DataFrame:
    """Train and save the traffic-type forest; one row of counts and held-out accuracy."""
    found = event_file_ingest(spark, base, quarantine=quarantine, lines_path=lines_path)
    run = train_on(found, model_path)
    if run.model is not None:
        run.model.transform(run.test).select("traffic_id", "weather_id", "label", "prediction").show(100, truncate=False)
    return run.metrics.select((F.col("n_train") + F.col("n_test")).alias("n_pairs"), "*")
