"""Poll state: latest readings per page, cursors, resume points and windows.

The poller asks the service for each sensor's readings from its cursor up to
``clock - 24 h`` (data is published about a day late).  Its state is a
cursor table, one row per sensor and saved batch; every step here is a
grouped aggregate or a projection over that table or over the landed pages,
so state for any number of sensors is handled by Spark, never by a loop.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.names import file_interval, file_sensor_id, file_stamp
from hazeline.functions.time import parse_utc, utc_iso_text, utc_literal
from hazeline.schemas import require_columns

#: Publication delay: a window ends this many hours before the clock.
LAG_HOURS = 24
#: Length of the first window of a sensor that has no cursor yet.
WINDOW_HOURS = 24
#: Days of daily data fetched when an hourly window comes back empty.
FALLBACK_DAYS = 30
#: Seconds between poll batches, and the clock of batch 0.
POLL_SECONDS = 600
POLL_EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))




def latest_reading(pages: DataFrame) -> DataFrame:
    """Greatest parsable period end in each page, over all elements.

    Computed per row with array higher-order functions, so no page is ever
    exploded or shuffled.  Elements whose time does not parse are skipped;
    an empty page gives null.
    """
    require_columns(pages, ["file_name", "results"], "latest_reading")
    ends = F.transform("results", lambda e: parse_utc(e.getField("period").getField("datetimeTo").getField("utc")))
    return pages.select("file_name", file_sensor_id("file_name").alias("sensor_id"),
                        F.array_max(ends).alias("latest"))


def page_candidates(pages: DataFrame) -> DataFrame:
    """Per landed page: its sensor, clock (the name's stamp) and cursor candidate.

    The candidate is one second after the page's latest reading, or, for a
    page without one, the end of the window it asked for (clock - 24 h).
    """
    latest = latest_reading(pages).withColumn("clock", file_stamp("file_name"))
    candidate = F.coalesce(F.col("latest") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1)),
                           F.col("clock") - hours(LAG_HOURS))
    return latest.select("file_name", "sensor_id", "clock", "latest", candidate.alias("candidate"))


def advance_cursors(pages: DataFrame, cursors: DataFrame | None = None) -> DataFrame:
    """Replay each sensor's pages in clock order and carry its cursor forward.

    A cursor never moves back, so replaying pages one by one gives the
    greatest candidate, and the result is the same however pages are batched.
    That turns the replay into one grouped ``max``.  Optional starting
    ``cursors`` (sensor_id, cursor) take part in the maximum.
    """
    cand = page_candidates(pages)
    state = (cand.groupBy("sensor_id")
             .agg(F.max("candidate").alias("cursor"), F.count(F.lit(1)).alias("pages"),
                  F.max("clock").alias("last_clock")))
    if cursors is None:
        return state
    start = cursors.select("sensor_id", F.col("cursor").alias("start"))
    joined = state.join(start, "sensor_id", "full_outer")
    return joined.select(
        "sensor_id",
        F.greatest("cursor", "start").alias("cursor"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
        "last_clock")


def batch_clock(batch: Column) -> Column:
    """The stored clock of a poll batch: epoch + 600 s per batch."""
    return F.timestamp_seconds(F.lit(int(POLL_EPOCH.timestamp())) + batch * F.lit(POLL_SECONDS))


def poll_state_resume(cursors: DataFrame) -> DataFrame:
    """Each sensor's last saved cursor, and the next batch number and clock.

    The last state of a sensor is its row with the greatest batch id (a null
    cursor stays null).  The next batch follows the greatest batch id of the
    whole table, the same for every sensor.
    """
    require_columns(cursors, ["sensor_id", "batch_id", "cursor"], "poll_state_resume")
    last = (cursors.groupBy("sensor_id")
            .agg(F.max_by(F.struct("batch_id", "cursor"), "batch_id").alias("s"))
            .select("sensor_id", F.col("s.batch_id").alias("batch_id"), F.col("s.cursor").alias("cursor")))
    # The greatest batch id is one number: aggregate it, then use it as a literal.
    top = cursors.agg(F.max("batch_id").alias("b")).first()["b"]
    next_batch = F.lit(0 if top is None else top + 1).cast("long")
    return last.select("sensor_id", "batch_id", "cursor", next_batch.alias("next_batch"),
                       batch_clock(next_batch).alias("next_clock"))


def poll_windows(cursors: DataFrame, clock: datetime) -> DataFrame:
    """Next window of each sensor: from its cursor to ``clock - 24 h``.

    ``cursors`` holds saved versions (sensor_id, batch_id, cursor); each
    sensor's latest version counts.  A sensor never polled starts at
    ``clock - 48 h``.  A stored cursor is used as it is, so one that lies past
    the window end gives an empty window.
    """
    return poll_windows_from(poll_state_resume(cursors), clock)


def poll_windows_from(state: DataFrame, clock: datetime, delay_hours: int = LAG_HOURS,
                      window_hours: int = WINDOW_HOURS) -> DataFrame:
    """Windows from current cursors (sensor_id, cursor), as in :func:`poll_windows`, for any delay and first window."""
    end = utc_literal(clock) - hours(delay_hours)
    start = F.coalesce(F.col("cursor"), end - hours(window_hours))
    return (state.select("sensor_id", start.alias("window_start"), end.alias("window_end"))
            .withColumn("empty", F.col("window_start") > F.col("window_end")))


def window_text(windows: DataFrame) -> DataFrame:
    """Window bounds as whole-second UTC request text, and parsed back."""
    return (windows
            .select("sensor_id", utc_iso_text("window_start").alias("from_text"),
                    utc_iso_text("window_end").alias("to_text"))
            .select("sensor_id", "from_text", "to_text",
                    parse_utc("from_text").alias("from_back"), parse_utc("to_text").alias("to_back")))


def daily_fallback(windows: DataFrame, served: DataFrame, days: int = FALLBACK_DAYS) -> DataFrame:
    """Daily records for sensors whose hourly window comes back empty.

    ``served`` is what the measurement service holds: (sensor_id, interval,
    period_end, value) with interval 'hourly' or 'daily'.  For each window with no
    hourly record in [start, end] (an empty window, whose stored cursor lies
    past its end, has none), the sensor's daily records with period end in
    [end - days, end] are returned, tagged interval 'daily'.

    The sensors that have hourly records are found first, as a short list that is
    put together where the records lie.  So a sensor with very many records never
    gathers in one task, and the anti join sees two short tables.
    """
    w = windows.select(F.col("sensor_id").alias("w_sensor"), "window_start", "window_end")
    hourly = served.where(F.col("interval") == "hourly")
    inside = ((hourly["sensor_id"] == w["w_sensor"])
              & hourly["period_end"].between(w["window_start"], w["window_end"]))
    heard = hourly.join(w, inside).select("w_sensor").distinct()
    empty_windows = w.join(heard, "w_sensor", "left_anti")
    daily = served.where(F.col("interval") == "daily")
    in_range = ((daily["sensor_id"] == empty_windows["w_sensor"])
                & daily["period_end"].between(
                    empty_windows["window_end"] - F.make_dt_interval(F.lit(days)),
                    empty_windows["window_end"]))
    return (daily.join(empty_windows, in_range, "inner")
            .select("sensor_id", F.col("period_end").alias("datetime"),
                    F.col("value").alias("pm25"), F.lit("daily").alias("interval")))


def landed_documents(pages: DataFrame) -> DataFrame:
    """Landing summary of page documents: sensor, interval, clock, records."""
    return pages.select("file_name", file_sensor_id("file_name").alias("sensor_id"),
                        file_interval("file_name").alias("interval"),
                        file_stamp("file_name").alias("clock"),
                        F.coalesce(F.size("results"), F.lit(0)).cast("long").alias("records"))
