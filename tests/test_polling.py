"""Poll windows, cursor moves, daily fallback, failures and landing."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hazeline.operators import polling
from hazeline.sources import paged
from hazeline.streaming import poller
from tests.helpers import naive, ts

CLOCK = datetime(2024, 1, 10, tzinfo=timezone.utc)
CATALOGUE = ("sensor_id string, interval string, parameter string, period_end timestamp, value double, "
             "record struct<value:double,period:struct<label:string,datetimeTo:struct<utc:string>>>")


def _catalogue(spark, rows):
    data = [(s, iv, "pm25", ts(t), v, (v, ("1hour" if iv == "hourly" else "1day", (t.replace(" ", "T") + ":00Z",))))
            for s, iv, t, v in rows]
    return spark.createDataFrame(data, CATALOGUE)


def _service(catalogue, failing=()):
    def serve(requests):
        fetched = paged.fetch_from_catalogue(requests, catalogue, 1 << 30)
        bad = F.col("sensor_id").isin(*failing) if failing else F.lit(False)
        status = fetched.status.withColumn("status", F.when(bad, F.lit(paged.FAILED)).otherwise(F.col("status")))
        return paged.Fetched(status, fetched.records)
    return serve


def _run(spark, scratch, rows, fallback=True, failing=(), save_empty=False):
    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    sensors = spark.createDataFrame([("s",)], "sensor_id string")
    settings = poller.PollSettings(fallback=fallback, save_empty=save_empty)
    version = poller.poll_batch(spark, _service(_catalogue(spark, rows), failing), state, sensors, 1, CLOCK, settings)
    landed = sorted(os.listdir(state.landing)) if os.path.isdir(state.landing) else []
    landed = [n for n in landed if not n.startswith(".")]
    return naive(version.first().cursor), landed


HOURLY = [("s", "hourly", "2024-01-08 05:00", 3.0), ("s", "hourly", "2024-01-08 22:00", 4.0)]
OLD_DAILY = [("s", "daily", "2024-01-05 00:00", 7.0)]


@pytest.mark.parametrize("rows,fallback,failing,cursor,landed", [
    (HOURLY, True, (), "2024-01-08 22:00:01", ["pm25_sensor_s_hourly_20240110_000000.json"]),
    ([], False, (), "2024-01-09 00:00", []),
    ([], True, (), "2024-01-09 00:00", []),
    (OLD_DAILY, True, (), "2024-01-05 00:00:01", ["pm25_sensor_s_daily_20240110_000000.json"]),
    (HOURLY, True, ("s",), "2024-01-08 00:00", []),
])
def test_poll_cases(spark, scratch, rows, fallback, failing, cursor, landed):
    got_cursor, got_landed = _run(spark, scratch, rows, fallback, failing)
    assert got_cursor == naive(ts(cursor))
    assert got_landed == landed


def test_a_failed_fallback_keeps_the_cursor(spark, scratch):
    serve = _service(_catalogue(spark, OLD_DAILY))
    # The hourly request succeeds and finds nothing; only the daily one fails.
    failing = _service(_catalogue(spark, OLD_DAILY), ("s",))
    service = lambda requests: (failing if requests.first().interval == "daily" else serve)(requests)
    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    sensors = spark.createDataFrame([("s",)], "sensor_id string")
    version = poller.poll_batch(spark, service, state, sensors, 1, CLOCK, poller.PollSettings(fallback=True))
    assert naive(version.first().cursor) == naive(ts("2024-01-08 00:00"))


def test_save_empty_lands_an_empty_page(spark, scratch):
    _, landed = _run(spark, scratch, [], fallback=False, save_empty=True)
    assert landed == ["pm25_sensor_s_hourly_20240110_000000.json"]


def test_windows_and_request_text(spark):
    cursors = spark.createDataFrame(
        [("a", 1, ts("2024-01-01 00:00"), None), ("b", 1, ts("2024-01-01 00:00"), ts("2024-01-08 10:00:30")),
         ("b", 2, ts("2024-01-01 00:10"), ts("2024-01-09 12:00"))],
        "sensor_id string, batch_id long, clock timestamp, cursor timestamp")
    w = {r.sensor_id: r for r in polling.poll_windows(cursors, CLOCK).collect()}
    assert (naive(w["a"].window_start), naive(w["a"].window_end), w["a"].empty) == (
        naive(ts("2024-01-08 00:00")), naive(ts("2024-01-09 00:00")), False)
    assert w["b"].empty
    text = {r.sensor_id: r for r in polling.window_text(polling.poll_windows(cursors, CLOCK)).collect()}
    assert text["a"].from_text == "2024-01-08T00:00:00Z" and text["a"].to_text == "2024-01-09T00:00:00Z"
    resume = {r.sensor_id: r for r in polling.poll_state_resume(cursors).collect()}
    assert resume["b"].batch_id == 2 and resume["a"].next_batch == 3
    assert naive(resume["a"].next_clock) == naive(ts("2024-01-01 00:30"))


def test_cursors_never_move_back(spark):
    schema = "file_name string, results array<struct<period:struct<datetimeTo:struct<utc:string>>>>"
    pages = spark.createDataFrame([
        ("pm25_sensor_5_hourly_20240110_000000.json", [((("2024-01-08T22:00:00Z",),),), ((("bad",),),)]),
        ("pm25_sensor_5_daily_20240110_001000.json", [((("2024-01-05T00:00:00Z",),),)]),
        ("pm25_sensor_5_hourly_20240110_002000.json", []),
    ], schema)
    r = polling.advance_cursors(pages).first()
    assert (r.sensor_id, naive(r.cursor), r.pages) == ("5", naive(ts("2024-01-09 00:20")), 3)
    latest = {x.file_name: x.latest for x in polling.latest_reading(pages).collect()}
    assert naive(latest["pm25_sensor_5_hourly_20240110_000000.json"]) == naive(ts("2024-01-08 22:00"))
    assert latest["pm25_sensor_5_hourly_20240110_002000.json"] is None


def test_a_tick_that_runs_again_keeps_its_number_and_clock(spark, scratch):
    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    sensors = spark.createDataFrame([("s",)], "sensor_id string")
    later = lambda b: datetime(2030, 1, 1, tzinfo=timezone.utc)
    first = poller.planned_poll(spark, state, 7, lambda b: CLOCK)
    assert first == (0, CLOCK)
    poller.poll_batch(spark, _service(_catalogue(spark, HOURLY)), state, sensors, *first)
    # The stream stopped after saving its version and before committing the tick.
    assert poller.planned_poll(spark, state, 7, later) == first
    assert poller.planned_poll(spark, state, 8, later) == (1, later(1))


def test_polling_goes_on_from_saved_rows(spark, scratch):
    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    saved = spark.createDataFrame([("s", 3, ts("2024-01-09 00:00"), ts("2024-01-08 06:00")), ("t", 2, ts("2024-01-08 00:00"), None)],
                                  "sensor_id string, batch_id long, clock timestamp, cursor timestamp")
    poller.seed_cursors(spark, state, saved)
    assert poller.next_batch(spark, state) == 4
    report = poller.poll_batch(spark, _service(_catalogue(spark, HOURLY)), state, saved.select("sensor_id"), 4, CLOCK)
    assert {r.sensor_id: (naive(r.window_start), r.records) for r in report.collect()} == {
        "s": (naive(ts("2024-01-08 06:00")), 1), "t": (naive(ts("2024-01-08 00:00")), 0)}
    assert {naive(r.clock) for r in poller.saved_versions(spark, state, before=4).collect()} == {naive(ts("2024-01-09 00:00"))}


def test_a_sensor_with_daily_data_only_lands_each_day_once(spark, scratch):
    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    sensors = spark.createDataFrame([("s",)], "sensor_id string")
    rows, found = list(OLD_DAILY), []
    for batch in range(12):
        clock = CLOCK + timedelta(hours=4 * batch)
        if batch == 6:
            rows.append(("s", "daily", "2024-01-09 00:00", 8.0))
        found.append(poller.poll_batch(spark, _service(_catalogue(spark, rows)), state, sensors, batch, clock).first().records)
    assert found == [1] + [0] * 5 + [1] + [0] * 5
    assert len([n for n in os.listdir(state.landing) if not n.startswith(".")]) == 2
    # However many polls ran, few versions stay, and the newest has every sensor.
    assert spark.read.parquet(state.cursors).count() == poller.VERSIONS
    other = spark.createDataFrame([("t",)], "sensor_id string")
    poller.poll_batch(spark, _service(_catalogue(spark, [])), state, other, 12, CLOCK)
    assert {r.sensor_id for r in poller.saved_versions(spark, state).collect()} == {"s", "t"}


def test_replaying_a_batch_repeats_its_window_and_version(spark, scratch):
    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    sensors = spark.createDataFrame([("s",)], "sensor_id string")
    service = _service(_catalogue(spark, HOURLY))
    first = poller.poll_batch(spark, service, state, sensors, 1, CLOCK).collect()
    replay = poller.poll_batch(spark, service, state, sensors, 1, CLOCK).collect()
    assert first == replay
    assert spark.read.parquet(state.cursors).count() == 1


def test_daily_fallback_only_for_windows_without_hourly_data(spark):
    served = _catalogue(spark, [("a", "hourly", "2024-01-08 05:00", 1.0), ("a", "daily", "2024-01-05 00:00", 2.0),
                                ("b", "daily", "2024-01-05 00:00", 3.0), ("b", "daily", "2023-12-01 00:00", 4.0),
                                ("c", "daily", "2024-01-06 00:00", 5.0)])
    cursors = spark.createDataFrame(
        [("a", 1, ts("2024-01-01 00:00"), None), ("b", 1, ts("2024-01-01 00:00"), None),
         ("c", 1, ts("2024-01-01 00:00"), ts("2024-01-09 12:00"))],
        "sensor_id string, batch_id long, clock timestamp, cursor timestamp")
    got = sorted((r.sensor_id, r.pm25, r.interval)
                 for r in polling.daily_fallback(polling.poll_windows(cursors, CLOCK), served).collect())
    assert got == [("b", 3.0, "daily"), ("c", 5.0, "daily")]


def test_poll_stream_saves_a_version_per_batch_and_never_moves_back(spark, scratch):
    from hazeline.streaming.readings import stop_after_batches

    state = poller.PollState(f"{scratch}/cursors", f"{scratch}/clocks", f"{scratch}/raw")
    sensors = spark.createDataFrame([("s",), ("t",)], "sensor_id string")
    rows = HOURLY + [("t", "hourly", "2024-01-08 23:00", 6.0), ("t", "hourly", "2024-01-09 03:00", 7.0)]
    query = poller.start_polling(spark, _service(_catalogue(spark, rows)), state, sensors,
                                 lambda b: CLOCK + timedelta(hours=6 * b), f"{scratch}/ck",
                                 processing_time="8 seconds", max_batches=2)
    stop_after_batches(query, 2)
    versions = spark.read.parquet(state.cursors).orderBy("batch_id").collect()
    by_sensor = {}
    for v in versions:
        by_sensor.setdefault(v.sensor_id, []).append(v.cursor)
    assert sorted({v.batch_id for v in versions}) == [0, 1]
    assert all(a <= b for cs in by_sensor.values() for a, b in zip(cs, cs[1:]))
    assert naive(by_sensor["t"][-1]) == naive(ts("2024-01-09 03:00:01"))
    landed = [n for n in os.listdir(state.landing) if not n.startswith(".")]
    assert len(landed) == len(set(landed)) >= 2
