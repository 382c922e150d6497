"""Streaming cleaning, restart, hourly means and landing against their batch equivalents."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hazeline.functions.validity import is_valid_pm25
from hazeline.operators import aggregates, cleaning, normalize
from hazeline.plans import queries
from hazeline.streaming import landing
from hazeline.streaming import readings as streams


def _split_readings(spark, root, scratch, files=3):
    src = spark.read.parquet(f"{root}/sf0.001/readings.parquet")
    src.repartition(files).write.parquet(f"{scratch}/in")
    return src


def _rows(df):
    return sorted((r.sensor_id, r.datetime, r.pm25 if not math.isnan(r.pm25) else "nan") for r in df.collect())


def test_stream_cleaning_survives_a_restart(spark, root, scratch):
    src = _split_readings(spark, root, scratch)
    paths = streams.StreamPaths(f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck")
    first = streams.start_clean_readings(spark, paths, src.schema, processing_time="1 hour", max_files_per_trigger=1)
    streams.stop_after_batches(first, 1)
    partial = spark.read.parquet(paths.table).count()
    streams.run_to_end(streams.start_clean_readings(spark, paths, src.schema, max_files_per_trigger=1))
    streams.run_to_end(streams.start_clean_readings(spark, paths, src.schema))
    batch = cleaning.clean_readings(normalize.normalize_flat(src))
    assert 0 < partial < batch.count()
    assert _rows(spark.read.parquet(paths.table)) == _rows(batch)


def test_stream_hourly_equals_batch_on_closed_hours(spark, root, scratch):
    src = spark.read.parquet(f"{root}/odd/readings.parquet")
    paths = streams.StreamPaths(f"{root}/odd", f"{scratch}/hourly", f"{scratch}/ck", glob="readings.parquet")
    for _ in range(2):  # the restart adds nothing
        streams.run_to_end(streams.start_hourly(spark, paths, src.schema))
    got = spark.read.parquet(paths.table)
    valid = normalize.normalize_flat(src).where(is_valid_pm25())
    newest = valid.agg(F.max("datetime")).first()[0]
    keys = valid.groupBy("sensor_id", "period_label", "datetime").agg(
        F.min("pm25").alias("lo"), F.max("pm25").alias("hi"), F.first("pm25").alias("pm25"))
    agreeing = keys.groupBy("sensor_id", F.date_trunc("hour", "datetime").alias("h")).agg(
        F.avg("pm25").alias("pm25"), F.max(F.col("hi") != F.col("lo")).alias("open"))
    want = agreeing.where(F.col("h") + F.expr("INTERVAL 1 HOUR") <= F.lit(newest) - F.expr("INTERVAL 24 HOURS"))
    assert got.count() == want.count()
    joined = got.join(want, (got.sensor_id == want.sensor_id) & (got.window_start == want.h))
    assert joined.count() == want.count()
    bad = joined.where(~F.col("open") & (F.abs(got.pm25 - want.pm25) > 1e-9) & ~(got.pm25 == want.pm25))
    assert bad.count() == 0


def test_landing_twice_lands_nothing_new(spark, root, scratch):
    folder = f"{root}/sf0.001"
    schema = spark.read.parquet(f"{folder}/poll_pages.parquet").schema
    for _ in range(2):
        streams.run_to_end(landing.start_landing(spark, folder, schema, f"{scratch}/raw", f"{scratch}/log",
                                                 f"{scratch}/ck", glob="poll_pages.parquet"))
    log = landing.read_landing_log(spark, f"{scratch}/log")
    pages = spark.read.parquet(f"{folder}/poll_pages.parquet")
    assert log.count() == pages.where(F.size("results") > 0).count()
    assert log.select("file_name").distinct().count() == log.count()
    files = [n for n in os.listdir(f"{scratch}/raw") if not n.startswith(".")]
    assert sorted(files) == sorted(r.file_name for r in log.collect())


def test_hourly_merge_equals_full_recompute(spark, root, scratch):
    from hazeline.operators import merge

    readings = spark.read.parquet(f"{root}/odd/readings.parquet")
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp")
    early = cleaning.clean_readings(normalize.normalize_flat(readings.where(F.col("landed_at") < cut)))
    late = cleaning.clean_readings(normalize.normalize_flat(readings.where(~(F.col("landed_at") < cut))))
    path = f"{scratch}/hourly"
    merge.write_hourly(early, path)
    merge.merge_hourly(late, path)
    got = {(r.sensor_id, r.datetime): (r.pm25, r.n) for r in merge.read_hourly(path, spark).collect()}
    full = aggregates.hourly_mean(cleaning.clean_readings(normalize.normalize_flat(readings)), with_count=True)
    want = {(r.sensor_id, r.datetime): (r.pm25, r.n) for r in full.collect()}
    assert got.keys() == want.keys()
    for k, (p, n) in want.items():
        assert got[k][1] == n
        assert math.isclose(got[k][0], p, rel_tol=1e-9) or got[k][0] == p


def test_live_table_does_not_depend_on_triggers_and_takes_late_readings(spark, root, scratch):
    from hazeline.streaming import live

    # The table lies in landing order; here it arrives in mixed order, in four triggers and with a restart.
    src = spark.read.parquet(f"{root}/sf0.001/readings.parquet")
    src.orderBy(F.xxhash64("source_file", "value")).repartition(4).write.parquet(f"{scratch}/in")
    paths = streams.StreamPaths(f"{scratch}/in", f"{scratch}/live", f"{scratch}/ck")
    first = live.start_live_hourly(spark, paths, src.schema, processing_time="1 hour", max_files_per_trigger=1)
    streams.stop_after_batches(first, 1)
    for _ in range(2):
        streams.run_to_end(live.start_live_hourly(spark, paths, src.schema, max_files_per_trigger=1))
    found = {(r.sensor_id, r.datetime): (r.pm25, r.n) for r in live.read_live_hourly(spark, paths.table).collect()}
    live.merge_readings(src, f"{scratch}/whole")
    whole = {(r.sensor_id, r.datetime): (r.pm25, r.n) for r in live.read_live_hourly(spark, f"{scratch}/whole").collect()}
    assert found.keys() == whole.keys() and len(found) > 100
    assert all(n == whole[k][1] and math.isclose(p, whole[k][0], rel_tol=1e-9) for k, (p, n) in found.items())

    # A reading 30 days late raises the count of its hour once, also when it arrives or is merged again.
    (sensor, hour), (_, n) = min(found.items())
    name = src.where(F.col("source_file").contains(f"sensor_{sensor}_")).first().source_file
    period = F.struct(F.lit("1hour").alias("label"), F.lit("PT1H").alias("interval"), F.lit(None).cast(src.schema["period"].dataType["datetimeFrom"].dataType).alias("datetimeFrom"),
                      F.struct(F.lit(hour.strftime("%Y-%m-%dT%H:59:07Z")).alias("utc"), F.lit("").alias("local")).alias("datetimeTo"))
    late = src.where(F.col("parameter.name") == "pm25").limit(1).withColumns({
        "sensor_id": F.lit(sensor), "source_file": F.lit(name), "value": F.lit(5.0), "period": period, "landed_at": F.lit("2025-03-01").cast("timestamp")})
    for _ in range(2):
        live.merge_readings(late, paths.table)
        row = live.read_live_hourly(spark, paths.table).where((F.col("sensor_id") == sensor) & (F.col("datetime") == F.lit(hour))).first()
        assert row.n == n + 1
    assert live.read_live_hourly(spark, paths.table).count() == len(found)


@pytest.mark.parametrize("report, table", [
    (queries.live_hourly_table, "readings"),
    (queries.stream_clean_readings, "readings"),
    (queries.stream_hourly, "readings"),
    (queries.stream_landing, "poll_pages"),
])
def test_streams_read_tables_of_several_files(spark, root, scratch, report, table):
    spark.read.parquet(f"{root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    keys = [c for c, kind in report(spark, scratch).dtypes if kind in ("string", "timestamp")]
    several, single = (sorted(report(spark, folder).select(*keys).collect()) for folder in (scratch, f"{root}/sf0.001"))
    assert several == single and several
