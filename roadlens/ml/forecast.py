"""Forecast of the next day's congestion events per city.

The forecast starts from the city's mean of the last four weeks and corrects it
by a linear model of past traffic and weather. Each day has a model of its own,
fitted only on earlier days. No day reads the history again: the products that
least squares needs are summed per day, running totals over the days give the
sums of every model, and each model is then a system of a few equations.

Everything works on one row per city and day, so a city with a large share of
all events weighs no more than any other once its events are counted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from roadlens.operators.filters import by_source
from roadlens.operators.reports import congestion_rows
from roadlens.sources.sinks import written

BASELINE_DAYS = 28
# Days before the first forecast that the models learn from, and days that the slowest feature looks back.
TRAINING_DAYS = 365
LONG_DAYS = 182
# Weight of the plain mean against the evidence for a correction, in city days.
SHRINKAGE = 100.0
FEATURES = ["long_gap", "week_gap", "weekday_gap", "weather_day", "weather_week", "is_weekend", "one"]


def daily_counts(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``city, day, n_actual, n_weather`` for every city with earlier congestion and every day needed.

    Days run from the start of the history that the models use to ``last_day``.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    begin = F.date_sub(first, TRAINING_DAYS + LONG_DAYS)
    day = F.to_date("start_time")
    congestion = congestion_rows(events).filter("city IS NOT NULL")
    cities = congestion.filter(day < first).select("city").distinct()
    count = lambda rows, name: (
        rows.withColumn("day", day).filter(F.col("day").between(begin, last))
        .select("city", "day", "event_id").distinct().groupBy("city", "day").agg(F.count(F.lit(1)).alias(name))
    )
    grid = cities.withColumn("day", F.explode(F.sequence(begin, last)))
    counted = grid.join(count(congestion, "n_actual"), ["city", "day"], "left").join(
        count(by_source(events, "W"), "n_weather"), ["city", "day"], "left")
    return counted.fillna(0, ["n_actual", "n_weather"])


def with_features(counts: DataFrame) -> DataFrame:
    """Add ``baseline`` and the model's features, all of them from the days before."""
    by_day = Window.partitionBy("city").orderBy("day")
    # Means of past days from running totals, so that long means cost no more than short ones.
    upto = by_day.rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"{name}_upto": F.coalesce(F.sum(name).over(upto), F.lit(0)) for name in ("n_actual", "n_weather")}
    past = lambda name, days: (F.col(f"{name}_upto") - F.lag(f"{name}_upto", days, 0).over(by_day)) / days
    same_weekday = sum(F.lag("n_actual", 7 * k).over(by_day) for k in range(1, 5)) / 4
    base = F.col("baseline")
    return counts.withColumns(totals).withColumn("baseline", past("n_actual", BASELINE_DAYS)).select(
        "city", "day", "n_actual", "baseline",
        (past("n_actual", LONG_DAYS) - base).alias("long_gap"),
        (past("n_actual", 7) - base).alias("week_gap"),
        (same_weekday - base).alias("weekday_gap"),
        past("n_weather", 1).alias("weather_day"),
        past("n_weather", 7).alias("weather_week"),
        # Weekends differ in proportion to the city's usual number.
        F.when(F.weekday("day") >= 5, base).otherwise(0.0).alias("is_weekend"),
        F.lit(1.0).alias("one"),
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _solve(sums: pd.Series) -> pd.Series:
    """Ridge weights from the running sums of one day each: products of features, then of features and target."""
    n = len(FEATURES)
    upper = np.triu_indices(n)

    def weights(values) -> np.ndarray:
        products = np.zeros((n, n))
        products[upper] = values[:len(upper[0])]
        products = products + np.triu(products, 1).T
        return np.linalg.solve(products + SHRINKAGE * np.eye(n), values[len(upper[0]):])

    return sums.map(weights)


def daily_models(rows: DataFrame) -> DataFrame:
    """``day, weights``: for each day of ``rows`` the correction learned from all earlier days."""
    products = [F.col(a) * F.col(b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    products += [F.col(a) * (F.col("n_actual") - F.col("baseline")) for a in FEATURES]
    names = [f"s{i}" for i in range(len(products))]
    per_day = rows.groupBy("day").agg(*[F.sum(p).alias(n) for p, n in zip(products, names)])
    # One row per calendar day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("day", _solve(F.array(*[F.coalesce(F.sum(n).over(earlier), F.lit(0.0)) for n in names])).alias("weights"))


def daily_forecast(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Forecast of each day in ``[first_day, last_day]`` for every city with congestion before ``first_day``.

    Columns: ``city, day, n_actual, baseline, forecast``. ``n_actual`` counts
    the distinct events that start on the day (UTC), ``baseline`` is the mean
    of the 28 days before. Rows that start on a day or later never change its
    forecast. Without evidence the forecast is the baseline.
    """
    rows = with_features(daily_counts(events, first_day, last_day))
    known = written(rows.filter(F.col("day") >= F.date_sub(F.lit(first_day).cast("date"), TRAINING_DAYS)), "forecast_rows")
    correction = sum(F.col(name) * F.col("weights")[i] for i, name in enumerate(FEATURES))
    return known.filter(F.col("day") >= F.lit(first_day).cast("date")).join(daily_models(known), "day").select(
        "city", "day", "n_actual", "baseline", F.greatest(F.lit(0.0), F.col("baseline") + correction).alias("forecast")
    )
