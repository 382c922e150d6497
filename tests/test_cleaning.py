"""Validity rule, strict time parsing, raw-shape normalization and range selection."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hazeline.functions.names import file_interval, file_polled, file_sensor_id, file_stamp
from hazeline.functions.time import parse_utc
from hazeline.operators import cleaning, normalize
from hazeline.schemas import RAW_DOCUMENT
from tests.helpers import naive, readings, ts


def test_only_positive_non_nan_values_survive(spark):
    values = [12.5, 0.01, math.inf, 0.0, -1.0, -999.0, None, math.nan]
    df = readings(spark, [("s", "2024-01-01 01:00", "pm25", "1hour", v) for v in values])
    kept = sorted(r.pm25 for r in cleaning.clean_readings(df).collect())
    assert kept == [0.01, 12.5, math.inf]


def test_parameter_must_be_exactly_pm25_and_time_must_parse(spark):
    rows = [("s", "2024-01-01 01:00", p, "1hour", 5.0) for p in ("pm10", "PM25", " pm25", "pm2.5", "ｐｍ２５", None)]
    rows.append(("s", None, "pm25", "1hour", 5.0))
    assert cleaning.clean_readings(readings(spark, rows)).count() == 0


def test_cleaning_is_idempotent_and_a_sub_bag(spark):
    df = readings(spark, [("a", "2024-01-01 01:00", "pm25", "1hour", 3.0)] * 2
                  + [("a", "2024-01-01 02:00", "pm10", "1hour", 3.0)])
    once = cleaning.clean_readings(df)
    twice = cleaning.clean_readings(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2


def test_strict_utc_parsing(spark):
    cases = {
        "2024-03-01T05:00:00Z": ts("2024-03-01 05:00"),
        "2024-03-01T05:00:00+00:00": ts("2024-03-01 05:00"),
        "2024-03-01T05:00:00.000Z": ts("2024-03-01 05:00"),
        "2024-03-01T05:00:00.0000000000Z": ts("2024-03-01 05:00"),
        "2024-03-01T05:00:00Z\n": None,
        "2024-02-30T25:00:00Z": None, "n/a": None, "": None, "1714521600": None,
        "yesterday": None, "2024-03-01T05:00:00+01:00": None, "2024-03-01 05:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", parse_utc("s").alias("t")).collect()}
    for text, want in cases.items():
        assert (got[text] is None) == (want is None), text
        if want is not None:
            assert naive(got[text]) == naive(want), text
    assert got[None] is None


def test_file_name_fields(spark):
    names = ["sensor_8842_raw_20240802_113100.json", "pm25_sensor_202_hourly_20240102_000000.json",
             "sensor_export_20240101_000000.json",
             "sensor_1003462_hourly_20240209_120500_resent-resent-resent.json"]
    rows = {r.n: r for r in spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", file_sensor_id("n").alias("id"), file_interval("n").alias("iv"),
        file_stamp("n").alias("st"), file_polled("n").alias("p")).collect()}
    assert (rows[names[0]].id, rows[names[0]].iv, rows[names[0]].p) == ("8842", "raw", False)
    assert (rows[names[1]].id, rows[names[1]].iv, rows[names[1]].p) == ("202", "hourly", True)
    assert (rows[names[2]].id, rows[names[2]].iv) == (None, None)
    assert naive(rows[names[2]].st) == naive(ts("2024-01-01 00:00"))
    assert (rows[names[3]].id, rows[names[3]].iv) == ("1003462", "hourly")
    assert naive(rows[names[3]].st) == naive(ts("2024-02-09 12:05"))


def _doc(spark, rows):
    return spark.createDataFrame(rows, RAW_DOCUMENT).withColumn("file_name", F.lit(None).cast("string"))


def _measurement(value, name="pm25", utc="2024-01-01T01:00:00Z"):
    return (value, (None, name, None), ("1hour", None, None, (utc, None)), None, None)


def test_documents_attach_the_sensor_id_and_skip_empty_results(spark):
    schema = "file_name string, sensor_id string, results " + RAW_DOCUMENT["results"].dataType.simpleString()
    docs = spark.createDataFrame([
        ("pm25_sensor_202_hourly_20240102_000000.json", None, [_measurement(12.5)]),
        ("sensor_101_hourly_20240102_000000.json", "101", [_measurement(1.0), _measurement(2.0)]),
        ("pm25_sensor_303_hourly_20240102_000000.json", None, []),
        ("pm25_sensor_304_hourly_20240102_000000.json", None, None),
        ("odd.json", None, [_measurement(3.0)]),
    ], schema)
    rows = normalize.normalize_documents(docs).collect()
    assert sorted(r.sensor_id for r in rows) == ["101", "101", "202", "unknown"]
    exploded = normalize.explode_results(docs).collect()
    assert sorted((r.file_name[:16], r.pos) for r in exploded)[:2] == [("odd.json", 0), ("pm25_sensor_202_", 0)]


def test_flat_records_take_the_file_name_id_then_unknown(spark):
    schema = "source_file string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RAW_DOCUMENT.fields if f.name in
        ("sensor_id", "value", "parameter", "period"))
    rows = [("sensor_77_hourly_20240101_000000.json", None, 1.0, (None, "pm25", None), ("1hour", None, None, ("2024-01-01T01:00:00Z", None))),
            ("sensor_export_20240101_000000.json", None, 2.0, None, None),
            ("sensor_77_hourly_20240101_000000.json", "88", 3.0, None, None)]
    got = sorted((r.sensor_id, r.pm25) for r in normalize.normalize_flat(spark.createDataFrame(rows, schema)).collect())
    assert got == [("77", 1.0), ("88", 3.0), ("unknown", 2.0)]


def test_dedup_collapses_copies_and_is_idempotent(spark):
    df = readings(spark, [("a", "2024-01-01 01:00", "pm25", "1hour", 3.0)] * 3
                  + [("a", "2024-01-01 01:00", "pm25", None, 4.0), ("a", "2024-01-01 01:00", "pm25", None, 4.0)])
    once = cleaning.dedup_clean_readings(df)
    assert once.count() == 2
    again = cleaning.dedup_clean_readings(once.withColumn("parameter", F.lit("pm25")))
    assert sorted(map(str, once.collect())) == sorted(map(str, again.select(*once.columns).collect()))


def test_select_range_bounds_interval_and_parameter(spark):
    df = readings(spark, [("s", "2024-01-01 01:00", "pm25", "1hour", 1.0),
                          ("s", "2024-01-01 05:00", "pm10", "1hour", 2.0),
                          ("s", "2024-01-02 00:00", "pm25", "1day", 3.0),
                          ("s", None, "pm25", "1hour", 4.0)])
    req = spark.createDataFrame(
        [(1, "s", "hourly", None, None, None), (2, "s", "hourly", "pm25", ts("2024-01-01 01:00"), ts("2024-01-01 01:00")),
         (3, "s", "daily", None, None, ts("2024-01-01 00:00")), (4, "s", "Hourly", None, None, None),
         (5, "s", "hourly", None, ts("2024-01-02 00:00"), ts("2024-01-01 00:00"))],
        "request_id long, sensor_id string, interval string, parameter string, datetime_from timestamp, datetime_to timestamp")
    got = sorted((r.request_id, r.pm25) for r in cleaning.select_range(req, df).collect())
    assert got == [(1, 1.0), (1, 2.0), (2, 1.0)]
