"""Lag features, incomplete rows and the chronological split."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hazeline.operators import aggregates, features
from tests.helpers import clean, naive, ts


def _hours(sensor, n, start="2024-01-01 00:00"):
    t0 = ts(start)
    return [(sensor, (t0 + timedelta(hours=h)).strftime("%Y-%m-%d %H:%M"), h + 1) for h in range(n)]


def test_lags_and_warm_up(spark):
    hourly = aggregates.hourly_mean(clean(spark, _hours("A", 26) + _hours("B", 24)))
    rows = sorted(features.feature_table(hourly).collect(), key=lambda r: r.datetime)
    assert [r.sensor_id for r in rows] == ["A", "A"]
    assert (rows[0].pm25, rows[0].lag_1, rows[0].lag_24) == (25.0, 24.0, 1.0)
    assert list(rows[0].asDict()) == list(features.FEATURE_TABLE_COLUMNS)


def test_lags_count_rows_across_gaps(spark):
    rows = _hours("A", 25)
    rows[-1] = ("A", "2024-01-05 00:00", 25)
    table = features.lag_features(aggregates.hourly_mean(clean(spark, rows)))
    last = table.orderBy(F.col("datetime").desc()).first()
    assert (last.lag_1, last.lag_24) == (24.0, 1.0)


def test_changing_a_later_reading_keeps_earlier_rows(spark):
    base = _hours("A", 30)
    changed = base[:-1] + [("A", base[-1][1], 999)]
    a = features.lag_features(aggregates.hourly_mean(clean(spark, base)))
    b = features.lag_features(aggregates.hourly_mean(clean(spark, changed)))
    cut = ts(base[-1][1])
    assert sorted(a.where(F.col("datetime") < cut).collect()) == sorted(b.where(F.col("datetime") < cut).collect())


def _times(spark, hours):
    t0 = ts("2024-01-01 00:00")
    return spark.createDataFrame([(t0 + timedelta(hours=h),) for h in hours], "datetime timestamp")


@pytest.mark.parametrize("hours,cut,train,test", [
    (list(range(10)), 8, 8, 2),
    ([0, 1, 2, 3, 4, 5, 6, 6, 6, 7], 6, 6, 4),
])
def test_cutoff_position(spark, hours, cut, train, test):
    c = features.checked_cutoff(_times(spark, hours))
    assert (naive(c.cutoff), c.train_rows, c.test_rows) == (
        naive(ts("2024-01-01 00:00") + timedelta(hours=cut)), train, test)
    split = features.time_split(_times(spark, hours), c)
    assert split.where("split = 'train'").count() == train
    summary = {r.split: r for r in features.split_summary(split, c).collect()}
    assert summary["train"].share + summary["test"].share == pytest.approx(100.0)
    assert summary["train"].last_time < summary["test"].first_time


@pytest.mark.parametrize("hours", [[], [3, 3, 3]])
def test_split_fails_on_empty_sides(spark, hours):
    with pytest.raises(ValueError):
        features.checked_cutoff(_times(spark, hours))


def test_more_rows_are_fitted_in_more_parts(spark):
    table = spark.range(4000).select(F.col("id").cast("string").alias("sensor_id"), F.timestamp_seconds("id").alias("datetime"))
    cores = spark.sparkContext.defaultParallelism
    assert features.spread_for_fitting(table, 4000).rdd.getNumPartitions() == cores
    parts = features.spread_for_fitting(table, 4000, task_rows=100).rdd.glom().map(len).collect()
    assert len(parts) == 40 > cores and sum(parts) == 4000 and max(parts) < 200
