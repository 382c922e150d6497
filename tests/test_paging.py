"""Paged fetching through a transport, and through a catalogue."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from hazeline.sources import paged
from hazeline.sources.assembled import write_record_documents
from tests.helpers import ts

REQUESTS = "request_id long, sensor_id string, interval string, parameter string, " \
           "datetime_from timestamp, datetime_to timestamp"


def _measurement(i):
    return {"value": float(i), "parameter": {"name": "pm25"},
            "period": {"label": "1hour", "datetimeTo": {"utc": f"2024-01-01T{i:02d}:00:00Z"}}}


class ScriptedService:
    """Made-up service for the test: serves fixed page sizes per sensor; 'E' raises."""

    def __init__(self, script):
        self.script = script

    def __call__(self, sensor_id, interval, page, params):
        step = self.script[sensor_id][page - 1]
        if step == "E":
            raise RuntimeError("service unavailable")
        return {"meta": {"limit": params["limit"]}, "results": [_measurement(i) for i in range(step)]}


@pytest.mark.parametrize("sizes,calls,rows,status", [
    ([2, 2, 1], 3, 5, "ok"), ([2, 2, 0], 3, 4, "ok"), ([0], 1, 0, "ok"), ([2, "E"], 2, 2, "failed"),
])
def test_transport_paging(spark, sizes, calls, rows, status):
    script = {"x": sizes, "other": [1]}
    req = spark.createDataFrame([(1, "x", "hourly", "pm25", None, None), (2, "other", "hourly", None, None, None),
                                 (3, "x", "weekly", None, None, None)], REQUESTS)
    fetched = paged.fetch_with_transport(req, ScriptedService(script), page_size=2)
    st = {r.request_id: r for r in fetched.status.collect()}
    assert (st[1].pages, st[1].records, st[1].status) == (calls, rows, status)
    assert (st[2].pages, st[2].records, st[2].status) == (1, 1, "ok")
    assert (st[3].pages, st[3].records, st[3].status) == (1, 0, "failed")
    assert fetched.records.where("request_id = 1").count() == rows


def test_catalogue_paging_and_envelopes(spark, scratch):
    record = "struct<value:double>"
    cat = spark.createDataFrame(
        [("s", "hourly", "pm25", ts(f"2024-01-01 {h:02d}:00"), (float(h),)) for h in range(5)]
        + [("s", "hourly", "pm10", ts("2024-01-01 01:00"), (9.0,)), ("s", "hourly", "pm25", None, (7.0,))],
        f"sensor_id string, interval string, parameter string, period_end timestamp, record {record}")
    req = spark.createDataFrame([(1, "s", "hourly", "pm25", ts("2024-01-01 01:00"), None),
                                 (2, "s", "hourly", None, None, ts("2024-01-01 01:00")),
                                 (3, "t", "hourly", None, None, None),
                                 (4, "s", "hourly", None, ts("2024-01-02 00:00"), ts("2024-01-01 00:00"))], REQUESTS)
    fetched = paged.fetch_from_catalogue(req, cat, page_size=2)
    st = {r.request_id: (r.pages, r.records, r.status) for r in fetched.status.collect()}
    assert st == {1: (3, 4, "ok"), 2: (2, 3, "ok"), 3: (1, 0, "ok"), 4: (1, 0, "ok")}
    env = paged.sink_envelopes(fetched, req, scratch, ts("2025-01-09 00:00"))
    rows = {r.request_id: r for r in env.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["count"] == 4 and rows[1].file_name == "sensor_s_hourly_20250109_000000.json"
    assert rows[2].file_name == "sensor_s_hourly_20250109_000001.json"
    back = spark.read.option("multiLine", True).json(f"{scratch}/{rows[1].file_name}").first()
    assert [r.value for r in back.results] == [1.0, 2.0, 3.0, 4.0]
    summary = paged.ingest_summary(fetched.status).first()
    assert (summary.requests, summary.sensors, summary.records, summary.envelopes, summary.failed) == (4, 2, 7, 2, 0)


def test_requests_from_settings(spark):
    sensors = paged.sensor_table(spark, " 8842, 1000123,, 8842 ,")
    rows = paged.range_requests(sensors, "hourly", "2024-01-01", "2024-06-30T12:00:00Z", "pm25").orderBy("sensor_id").collect()
    assert [r.sensor_id for r in rows] == ["1000123", "8842"] and rows[0].request_id != rows[1].request_id
    assert (rows[0].datetime_from, rows[0].datetime_to) == (ts("2024-01-01 00:00").replace(tzinfo=None), ts("2024-06-30 12:00").replace(tzinfo=None))
    assert paged.range_requests(sensors, "daily").first().datetime_from is None
    with pytest.raises(ValueError):
        paged.range_requests(sensors, "daily", "yesterday")


class RecordingService:
    """Made up for the test: records the parameters of every call and serves nothing."""

    def __call__(self, sensor_id, interval, page, params):
        raise RuntimeError(json.dumps(params))


def test_transport_receives_whole_second_utc_bounds(spark):
    from datetime import timedelta

    req = spark.createDataFrame([(1, "x", "daily", "pm25", ts("2024-03-01 05:00") + timedelta(microseconds=250),
                                  ts("2024-03-02 00:00"))], REQUESTS)
    fetched = paged.fetch_with_transport(req, RecordingService())
    assert fetched.status.first().status == "failed"
    error = fetched.errors.first().error
    assert json.loads(error) == {"parameter": "pm25", "datetime_from": "2024-03-01T05:00:00Z",
                                 "datetime_to": "2024-03-02T00:00:00Z", "limit": 100}


def test_records_are_fetched_once_for_their_documents(spark, scratch):
    fetched = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def fetch(k):
        fetched.add(1)
        return float(k)

    records = spark.range(200).select((F.col("id") % 2).alias("key"), F.timestamp_seconds("id").alias("period_end"), F.struct(fetch("id").alias("value")).alias("record"))
    heads = spark.createDataFrame([(0, "even.json", "{}"), (1, "odd.json", "{}")], "key long, file_name string, head string")
    write_record_documents(heads, records, f"{scratch}/documents")
    with open(f"{scratch}/documents/odd.json") as file:
        assert [r["value"] for r in json.load(file)["results"]] == list(range(1, 200, 2))
    assert fetched.value == 200
