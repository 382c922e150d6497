"""Hourly means, seasonal profile and the trend reports on hand-made rows."""

from __future__ import annotations

import math

from hazeline.operators import aggregates
from tests.helpers import clean, naive, ts


def test_hourly_mean_truncates_to_the_hour(spark):
    df = clean(spark, [("s", "2024-01-01 09:10", 10), ("s", "2024-01-01 09:50", 20), ("s", "2024-01-08 09:00", 60)])
    rows = sorted(aggregates.hourly_mean(df).collect(), key=lambda r: r.datetime)
    assert [(naive(r.datetime), r.hour, r.day_of_week, r.month, r.pm25) for r in rows] == [
        (naive(ts("2024-01-01 09:00")), 9, 2, 1, 15.0), (naive(ts("2024-01-08 09:00")), 9, 2, 1, 60.0)]


def test_period_end_at_midnight_belongs_to_the_next_day(spark):
    rows = aggregates.hourly_mean(clean(spark, [("s", "2024-01-02 00:00", 5)])).collect()
    assert (naive(rows[0].datetime), rows[0].hour, rows[0].day_of_week) == (naive(ts("2024-01-02 00:00")), 0, 3)


def test_seasonal_profile_merges_dates(spark):
    df = clean(spark, [("s", "2024-01-01 09:10", 10), ("s", "2024-01-01 09:50", 20), ("s", "2024-01-08 09:00", 60)])
    rows = aggregates.seasonal_profile(df).collect()
    assert [(r.hour, r.day_of_week, r.month, r.pm25, r.n) for r in rows] == [(9, 2, 1, 30.0, 3)]


def test_daily_mean_pools_sensors(spark):
    df = clean(spark, [("A", "2024-01-05 01:00", 10), ("A", "2024-01-05 02:00", 20), ("B", "2024-01-05 03:00", 60)])
    assert [(r.pm25_avg, r.n) for r in aggregates.daily_mean(df).collect()] == [(30.0, 3)]


def test_daily_trend_counts_rows_not_days(spark):
    days = [f"2024-01-0{d} 12:00" for d in range(1, 8)] + ["2024-01-20 12:00"]
    df = clean(spark, [("s", t, v) for t, v in zip(days, range(1, 9))])
    got = [r.pm25_avg_7d for r in sorted(aggregates.daily_trend(df).collect(), key=lambda r: r.date)]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_daily_trend_propagates_infinity(spark):
    df = clean(spark, [("s", "2024-01-01 12:00", math.inf), ("s", "2024-01-02 12:00", 1)])
    got = [r.pm25_avg_7d for r in sorted(aggregates.daily_trend(df).collect(), key=lambda r: r.date)]
    assert got == [math.inf, math.inf]


def test_weekday_stats_lower_median(spark):
    df = clean(spark, [("s", "2024-01-07 10:00", v) for v in (1, 2, 3, 4)])
    r = aggregates.weekday_stats(df).collect()[0]
    assert (r.day_of_week, r.n, r.pm25_avg, r.pm25_median, r.pm25_min, r.pm25_max) == (1, 4, 2.5, 2.0, 1.0, 4.0)


def test_weekly_trend_calendar_and_iso_year(spark):
    df = clean(spark, [("s", "2024-01-01 10:00", 10), ("s", "2024-12-30 10:00", 30)])
    assert [(r.year, r.week_of_year, r.pm25_avg, r.n) for r in aggregates.weekly_trend(df).collect()] == [
        (2024, 1, 20.0, 2)]
    iso = sorted((r.year, r.week_of_year, r.pm25_avg) for r in aggregates.weekly_trend(df, True).collect())
    assert iso == [(2024, 1, 10.0), (2025, 1, 30.0)]


def test_calendar_parts_of_an_iso_boundary_day(spark):
    r = aggregates.calendar_table(clean(spark, [("s", "2024-12-30 10:00", 1)])).collect()[0]
    assert (r.hour, r.day_of_week, r.month, r.year, r.week_of_year, r.iso_year) == (10, 2, 12, 2024, 1, 2025)


def test_sensor_coverage_span_and_longest_gap(spark):
    df = clean(spark, [("s", "2024-01-01 00:10", 1), ("s", "2024-01-01 01:00", 2), ("s", "2024-01-01 05:30", 3),
                       ("t", "2024-01-01 03:00", 4)])
    rows = {r.sensor_id: r for r in aggregates.sensor_coverage(aggregates.hourly_mean(df)).collect()}
    assert (rows["s"].hours, rows["s"].observed, rows["s"].longest_gap) == (6, 3, 3)
    assert rows["s"].coverage == 0.5
    assert (rows["t"].hours, rows["t"].observed, rows["t"].coverage, rows["t"].longest_gap) == (1, 1, 1.0, 0)


def test_weekday_median_rank_is_within_tolerance_at_larger_scale(spark, root):
    from pyspark.sql import functions as F

    from hazeline.plans import queries

    folder = f"{root}/sf0.1"
    clean = queries.clean_readings(spark, folder).withColumn("d", F.dayofweek("datetime"))
    stats = {r.day_of_week: r.pm25_median for r in queries.weekday_stats(spark, folder).collect()}
    ranks = (clean.join(spark.createDataFrame(list(stats.items()), "d int, m double"), "d")
             .groupBy("d").agg(F.count("*").alias("n"), F.count_if(F.col("pm25") < F.col("m")).alias("below"),
                               F.count_if(F.col("pm25") <= F.col("m")).alias("upto")).collect())
    for r in ranks:
        target = math.ceil(r.n / 2)
        distance = 0 if r.below < target <= r.upto else min(abs(r.below + 1 - target), abs(r.upto - target))
        assert distance <= r.n / 10000, (r.d, distance)
