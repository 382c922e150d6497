"""Next-day forecasts against a plain loop, and backtests against separate fits."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.operators import backtest, features, forecast, models
from hazeline.plans import queries
from hazeline.schemas import FEATURE_COLUMNS

T0 = datetime(2024, 1, 30, 5)


@pytest.fixture(scope="module")
def hourly(spark):
    """Hourly means of three made-up sensors, with gaps; the last has too few."""
    rng = np.random.default_rng(3)
    rows = []
    for sensor, count in (("a", 900), ("b", 700), ("c", 23)):
        hours = np.sort(rng.choice(2 * count, count, replace=False))
        values = 10 + np.cumsum(rng.normal(size=count)) * 0.3 + rng.normal(size=count)
        rows += [(sensor, T0 + timedelta(hours=int(h)), float(v)) for h, v in zip(hours, values)]
    table = spark.createDataFrame(rows, "sensor_id string, datetime timestamp, pm25 double")
    return table.select("*", F.hour("datetime").alias("hour"), F.dayofweek("datetime").alias("day_of_week"), F.month("datetime").alias("month")).repartition(4).checkpoint()


def loop(predict, rows):
    """24 steps of one sensor, each fed with the predictions before it."""
    rows = sorted(rows, key=lambda r: r.datetime)
    values, found = [r.pm25 for r in rows], []
    for step in range(1, 25):
        at = rows[-1].datetime + timedelta(hours=step)
        values.append(predict([at.hour, at.isoweekday() % 7 + 1, at.month, *values[:-25:-1]]))
        found.append((step, at, values[-1]))
    return found


@pytest.mark.parametrize("fit", [models.fit_ridge, lambda rows: models.fit_forest(rows, num_trees=3, max_depth=4)])
def test_forecast_equals_a_plain_loop(spark, hourly, fit):
    model = fit(features.feature_table(hourly))
    found = forecast.forecast_hours(model, hourly).collect()
    assert {r.sensor_id for r in found} == {"a", "b"} and len(found) == 48
    for sensor in ("a", "b"):
        expected = loop(lambda x: float(model.stages[-1].predict(_vector(x))), hourly.where(F.col("sensor_id") == sensor).collect())
        got = sorted((r.step, r.datetime, r.predicted_pm25) for r in found if r.sensor_id == sensor)
        assert [g[:2] for g in got] == [e[:2] for e in expected]
        np.testing.assert_allclose([g[2] for g in got], [e[2] for e in expected], rtol=1e-9)


def _vector(values):
    from pyspark.ml.linalg import Vectors

    return Vectors.dense(values)


def test_each_month_equals_a_separate_fit(spark, hourly):
    table = features.feature_table(hourly).checkpoint()
    odd = table.limit(1).withColumn("lag_3", F.lit(float("inf")))
    found = {r.month: r for r in backtest.monthly_backtest(table.unionByName(odd)).collect()}
    months = sorted(r[0] for r in table.select(F.trunc("datetime", "month")).distinct().collect())
    assert sorted(found) == months[1:] and len(months) > 2
    for month in months[1:]:
        train, test = table.where(F.col("datetime") < F.lit(month)), table.where(F.trunc("datetime", "month") == F.lit(month))
        scored = models.predict(models.fit_ridge(train), test)
        expected = models.regression_metrics(scored).first()
        naive = test.agg(models.rmse("pm25", "lag_1")).first()[0]
        row = found[month]
        assert (row.train_rows, row.test_rows) == (train.count(), test.count())
        np.testing.assert_allclose([row.rmse, row.mae, row.r2, row.naive_rmse], [*expected, naive], rtol=1e-6)


def test_constant_columns_and_little_history(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(50), rng.normal(size=(50, 2)) + 5, np.full(50, 0.1), rng.normal(size=50)])
    intercept, coefficients = backtest.Moments(x.T @ x).ridge()
    assert coefficients[2] == 0 and np.isfinite(intercept)
    x[:, -1] = 7.3
    intercept, coefficients = backtest.Moments(x.T @ x).ridge()
    assert intercept == pytest.approx(7.3) and not coefficients.any()
    empty = spark.createDataFrame([], "sensor_id string, datetime timestamp, pm25 double, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    assert backtest.monthly_backtest(empty).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reports_over_raw_tables(spark, root, name):
    folder = os.path.join(root, name)
    found = queries.forecast_next_day(spark, folder)
    enough = queries.hourly_mean(spark, folder).groupBy("sensor_id").count().where("count >= 24").count()
    assert found.count() == 24 * enough
    assert queries.monthly_backtest(spark, folder).where("rmse is null or naive_rmse is null").count() == 0
