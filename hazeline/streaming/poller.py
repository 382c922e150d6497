"""Polling many sensors for new readings, as a micro-batch stream.

State is a cursor table: one version per poll batch with every known sensor's
``cursor`` and ``last_day``.  A batch reads the newest version of the batches before
it, asks the service for readings from each cursor to the clock minus the delay
(hourly, optionally one parameter), falls back to daily values of the last 30
days where that finds nothing, lands every response as a raw JSON page, and saves
its own version:

* the cursor moves to one second after the latest period end served, or, without
  records, to the window end; it never moves back;
* daily values are asked for from the day after ``last_day`` on, so a sensor that
  only has daily data lands each day once;
* a failed request keeps its cursor, so the next batch asks again.

Only the newest few versions are kept, each overwriting an older one, so a poll
reads as much after a year as on the first day.

The stream is driven by Spark's ``rate-micro-batch`` source, one tick per poll
period.  Before polling, a tick writes down its batch number and clock.  A tick that
runs again after a stop finds them, asks the same windows, rewrites the same pages
and overwrites its own version: nothing is landed or saved twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.time import utc_literal
from hazeline.operators import polling
from hazeline.session import use_utc
from hazeline.sources import paged
from hazeline.sources.assembled import write_record_documents

#: A service answers a request table with a :class:`hazeline.sources.paged.Fetched`.
Service = Callable[[DataFrame], paged.Fetched]


@dataclass
class PollSettings:
    parameter: str | None = "pm25"
    interval: str = "hourly"
    delay_hours: int = polling.LAG_HOURS       # readings are published this late
    window_hours: int = polling.WINDOW_HOURS   # first window of a sensor without a cursor
    fallback: bool = True
    fallback_days: int = polling.FALLBACK_DAYS
    save_empty: bool = False
    poll_seconds: int = polling.POLL_SECONDS


@dataclass
class PollState:
    cursors: str    # versions of the cursor table
    clocks: str     # batch number and clock of the latest ticks
    landing: str    # folder of landed pages


#: Versions of the cursor table that are kept.
VERSIONS = 4
#: Ticks whose number and clock are kept; only the latest can run again.
TICKS = 2
VERSION = ("sensor_id", "batch_id", "clock", "cursor", "last_day")


def one_second():
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1))


def saved_versions(spark: SparkSession, state: PollState, before: int | None = None) -> DataFrame:
    """The newest saved version, or the newest of a batch earlier than ``before``; empty before the first."""
    try:
        saved = spark.read.parquet(state.cursors).select(*VERSION)
    except AnalysisException:  # no version saved yet
        return spark.createDataFrame([], "sensor_id string, batch_id long, clock timestamp, cursor timestamp, last_day timestamp")
    if before is not None:
        saved = saved.where(F.col("batch_id") < before)
    newest = saved.agg(F.max("batch_id")).first()[0]
    return saved.where(F.col("batch_id") == F.lit(newest))


def current_cursors(spark: SparkSession, state: PollState, sensors: DataFrame | None = None,
                    before: int | None = None) -> DataFrame:
    """``sensor_id, cursor, last_day`` of every known sensor, or of ``sensors``."""
    last = saved_versions(spark, state, before).select("sensor_id", "cursor", "last_day")
    return last if sensors is None else sensors.select("sensor_id").distinct().join(last, "sensor_id", "left")


def save_version(version: DataFrame, state: PollState, batch_id: int) -> None:
    """Save the cursors of a batch in place of the oldest version kept."""
    version.select(*VERSION).write.mode("overwrite").parquet(f"{state.cursors}/slot={batch_id % VERSIONS}")


def seed_cursors(spark: SparkSession, state: PollState, saved: DataFrame) -> None:
    """Start a cursor table from saved rows (sensor_id, batch_id, clock, cursor); each sensor's newest counts."""
    newest = saved.agg(F.max(F.struct("batch_id", F.unix_micros("clock").alias("clock")))).first()[0]
    if newest is not None:
        rows = polling.poll_state_resume(saved).select(
            "sensor_id", F.lit(newest.batch_id).cast("long").alias("batch_id"), F.timestamp_micros(F.lit(newest.clock)).alias("clock"), "cursor",
            F.lit(None).cast("timestamp").alias("last_day"))
        save_version(rows, state, newest.batch_id)


def _requests(windows: DataFrame, interval: str, parameter: str | None, start: str = "window_start") -> DataFrame:
    return windows.select(
        F.xxhash64("sensor_id", F.lit(interval)).alias("request_id"), "sensor_id",
        F.lit(interval).alias("interval"), F.lit(parameter).cast("string").alias("parameter"),
        F.col(start).alias("datetime_from"), F.col("window_end").alias("datetime_to"))


def _ask(service: Service, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers (request_id, sensor_id, interval, status, records, latest) and the records of completed requests."""
    fetched = service(requests)
    status = fetched.status.select("request_id", "sensor_id", "interval", "status").checkpoint(eager=True)
    ok = status.where(F.col("status") == paged.OK).select("request_id")
    records = fetched.records.join(ok, "request_id", "left_semi").checkpoint(eager=True)
    served = records.groupBy("request_id").agg(F.count("*").alias("records"), F.max("period_end").alias("latest"))
    answers = status.join(served, "request_id", "left").withColumn("records", F.coalesce("records", F.lit(0)))
    return answers.checkpoint(eager=True), records


def _land(answers: DataFrame, records: DataFrame, settings: PollSettings, clock: datetime, folder: str) -> None:
    """Write the page of each completed request, its records in ascending period end."""
    stamp = clock.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")
    kept = answers.where((F.col("status") == paged.OK) & (F.lit(settings.save_empty) | (F.col("records") > 0)))
    name = F.concat(F.lit("pm25_sensor_"), "sensor_id", F.lit("_"), "interval", F.lit(f"_{stamp}.json"))
    found = F.struct(F.struct(F.col("records").cast("string").alias("found")).alias("meta"))
    heads = kept.select(F.col("request_id").alias("key"), name.alias("file_name"), F.to_json(found).alias("head"))
    write_record_documents(heads, records.withColumnRenamed("request_id", "key"), folder)


def poll_batch(spark: SparkSession, service: Service, state: PollState, sensors: DataFrame,
               batch_id: int, clock: datetime, settings: PollSettings = PollSettings()) -> DataFrame:
    """Poll ``sensors`` once at ``clock``, land the responses and save cursor version ``batch_id``.

    Returns a row per sensor: the version's columns, the window asked for, the
    ``interval`` that answered ('daily' after a fallback), ``status`` and ``records``.
    """
    use_utc(spark)
    known = current_cursors(spark, state, before=batch_id).checkpoint(eager=True)
    asked = sensors.select("sensor_id").distinct().join(known, "sensor_id", "left")
    windows = polling.poll_windows_from(asked, clock, settings.delay_hours, settings.window_hours).join(asked, "sensor_id").checkpoint(eager=True)
    answers, records = _ask(service, _requests(windows, settings.interval, settings.parameter))
    _land(answers.where((F.col("records") > 0) | F.lit(not settings.fallback)), records, settings, clock, state.landing)
    if settings.fallback:
        nothing = answers.where((F.col("status") == paged.OK) & (F.col("records") == 0)).select("sensor_id")
        first_day = F.greatest(F.col("window_end") - F.make_dt_interval(F.lit(settings.fallback_days)), F.col("last_day") + one_second())
        days = windows.join(nothing, "sensor_id", "left_semi").withColumn("first_day", first_day)
        daily, daily_records = _ask(service, _requests(days, "daily", settings.parameter, start="first_day"))
        _land(daily, daily_records, settings, clock, state.landing)
        answers = answers.join(daily.select("sensor_id"), "sensor_id", "left_anti").unionByName(daily)
    ok = F.col("status") == paged.OK
    reached = F.greatest("cursor", F.coalesce(F.col("latest") + one_second(), F.col("window_end")))
    day = F.when(ok & (F.col("interval") == "daily"), F.greatest("last_day", "latest")).otherwise(F.col("last_day"))
    report = windows.join(answers, "sensor_id").select(
        "sensor_id", F.lit(batch_id).cast("long").alias("batch_id"), utc_literal(clock).alias("clock"),
        F.when(ok, reached).otherwise(F.col("window_start")).alias("cursor"), day.alias("last_day"),
        "window_start", "window_end", "interval", "status", "records").checkpoint(eager=True)
    # Sensors that this poll left out keep their state.
    others = known.join(report.select("sensor_id"), "sensor_id", "left_anti").select(
        "sensor_id", F.lit(batch_id).cast("long").alias("batch_id"), utc_literal(clock).alias("clock"), "cursor", "last_day")
    save_version(report.select(*VERSION).unionByName(others), state, batch_id)
    return report


def next_batch(spark: SparkSession, state: PollState) -> int:
    newest = saved_versions(spark, state).agg(F.max("batch_id")).first()[0]
    return 0 if newest is None else newest + 1


def planned_poll(spark: SparkSession, state: PollState, tick: int, clock_for: Callable[[int], datetime]) -> tuple[int, datetime]:
    """Batch number and clock of a tick: as written down when it ran before, else new and written down now."""
    path = f"{state.clocks}/slot={tick % TICKS}"
    try:
        row = spark.read.parquet(path).where(F.col("tick") == tick).first()
    except AnalysisException:  # no tick has used this place yet
        row = None
    if row is not None:
        return row.batch_id, datetime.fromtimestamp(row.clock_micros / 1e6, tz=timezone.utc)
    batch_id = next_batch(spark, state)
    clock = clock_for(batch_id)
    micros = round(clock.timestamp() * 1e6)
    spark.createDataFrame([(tick, batch_id, micros)], "tick long, batch_id long, clock_micros long").write.mode("overwrite").parquet(path)
    return batch_id, clock


def start_polling(spark: SparkSession, service: Service, state: PollState, sensors: DataFrame,
                  clock_for: Callable[[int], datetime], checkpoint: str,
                  settings: PollSettings = PollSettings(),
                  processing_time: str | None = None, max_batches: int | None = None) -> StreamingQuery:
    """Poll every ``settings.poll_seconds`` (or ``processing_time``) until stopped.

    ``clock_for(batch_id)`` gives the wall clock of a new batch (for example
    the current UTC time).  Batches are numbered on from the newest version saved.
    With ``max_batches``, this run polls that often and then idles until it is
    stopped; a later run goes on from there.
    """
    polled = 0

    def run(_tick: DataFrame, tick: int) -> None:
        nonlocal polled
        if max_batches is not None and polled >= max_batches:
            return
        polled += 1
        poll_batch(spark, service, state, sensors, *planned_poll(spark, state, tick, clock_for), settings)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return (ticks.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time or f"{settings.poll_seconds} seconds").start())


def batch_clock(batch_id: int) -> datetime:
    """Clock of a numbered batch on the 600-second grid from the poll epoch."""
    return polling.POLL_EPOCH + timedelta(seconds=polling.POLL_SECONDS * batch_id)
