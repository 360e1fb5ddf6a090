"""The daily forecast counts as stated, never looks ahead and beats the plain average."""

from __future__ import annotations

import pytest
from compare import assert_same, duckdb_rows, spark_rows
from conftest import duck, folder
from pyspark.sql import functions as F

from roadlens.ml.forecast import daily_forecast
from roadlens.plans.common import events
from roadlens.plans.forecast import DAILY_CONGESTION_BASELINE_SQL, daily_congestion_forecast


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counts_and_baseline_match_sql(spark, tables):
    columns = ["city", "day", "n_actual", "baseline"]
    found = daily_congestion_forecast(spark, folder(tables))
    assert_same(spark_rows(found, columns), duckdb_rows(duck(tables), DAILY_CONGESTION_BASELINE_SQL, columns))
    assert found.filter("forecast IS NULL OR forecast < 0 OR isnan(forecast)").isEmpty()


def test_the_forecast_is_closer_than_the_average(spark):
    found = daily_congestion_forecast(spark, folder("sf0.1"))
    square = lambda name: F.avg(F.pow(F.col(name) - F.col("n_actual"), 2))
    forecast, baseline = found.agg(square("forecast"), square("baseline")).first()
    assert forecast < baseline


def test_later_rows_change_no_forecast(spark):
    rows = events(spark, folder("sf0.01"))
    period = ("2019-04-01", "2019-04-20")
    before = rows.filter("start_time < '2019-04-10'")
    # Made-up later events, in a known city and in a new one.
    later = before.limit(500).withColumn("start_time", F.lit("2019-04-10").cast("timestamp")).withColumn("event_id", F.concat(F.lit("new-"), "event_id"))
    until = lambda df: {(r.city, r.day): r.forecast for r in daily_forecast(df, *period).filter("day <= '2019-04-10'").collect()}
    want, found = until(before), until(before.union(later))
    assert want.keys() == found.keys()
    assert all(abs(want[k] - found[k]) < 1e-9 for k in want)
