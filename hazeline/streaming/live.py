"""The hourly table kept current by a stream, late readings included.

Two tables are kept, both by date.  ``readings`` holds, for each measurement, the
copy that counts: the one landed last, and of several landed then the greatest.
``hourly`` holds the means of closed hours.  A trigger merges its readings into the
dates they belong to and computes the closed hours of those dates anew, and of the
dates in which hours have closed since.

Choosing the copy that counts is the same in any order and however often it is
done.  So neither the split into triggers nor a trigger that runs again after a
stop changes the result, and a reading may be a month late.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.time import utc_literal
from hazeline.functions.validity import is_valid_pm25
from hazeline.operators.merge import replace_dates
from hazeline.operators.normalize import normalize_flat
from hazeline.session import use_utc
from hazeline.streaming.readings import StreamPaths, read_records

#: An hour closes when its end is this far behind the newest reading.
CLOSE_AFTER = timedelta(hours=24)
COPY = ("sensor_id", "period_label", "datetime")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def counted_readings(readings: DataFrame) -> DataFrame:
    """Of copies of one measurement, the one landed last, then the greatest."""
    last = F.max(F.struct("landed_at", "pm25")).alias("last")
    return readings.groupBy(*COPY).agg(last).select(*COPY, "last.landed_at", "last.pm25", F.to_date("datetime").alias("date"))


def closed_hours(readings: DataFrame, newest: datetime) -> DataFrame:
    """Mean and count of each sensor's hours that end 24 hours or more before ``newest``."""
    hour = F.date_trunc("hour", "datetime")
    closed = hour + F.make_dt_interval(F.lit(0), F.lit(1)) <= utc_literal(newest - CLOSE_AFTER)
    means = readings.where(closed).groupBy("sensor_id", hour.alias("datetime")).agg(F.avg("pm25").alias("pm25"), F.count("*").alias("n"))
    return means.withColumn("date", F.to_date("datetime"))


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing was written yet
        return None


def _days(first: date, last: date) -> set[date]:
    return {first + timedelta(days=k) for k in range((last - first).days + 1)}


def merge_readings(records: DataFrame, folder: str) -> None:
    """Take newly landed flat records into the tables below ``folder``."""
    spark = records.sparkSession
    clean = normalize_flat(records, keep=("landed_at",)).where(is_valid_pm25())
    new = counted_readings(clean).checkpoint(eager=True)
    # The calendar bounds the list of dates.
    touched = {row.date for row in new.select("date").distinct().collect()}
    if not touched:
        return
    table, clock = f"{folder}/readings", f"{folder}/newest"
    old = _saved(spark, table)
    if old is not None:
        new = counted_readings(new.drop("date").unionByName(old.where(F.col("date").isin(touched)).drop("date"))).checkpoint(eager=True)
    before = _saved(spark, clock)
    before = before.first().micros if before is not None else None
    micros = new.agg(F.max(F.unix_micros("datetime"))).first()[0]
    micros = micros if before is None else max(micros, before)
    newest = EPOCH + timedelta(microseconds=micros)
    replace_dates(new, table)
    if before is not None:
        # Hours between the old and the new limit close now.
        touched |= _days((EPOCH + timedelta(microseconds=before) - CLOSE_AFTER - timedelta(hours=1)).date(), (newest - CLOSE_AFTER).date())
    hours = closed_hours(spark.read.parquet(table).where(F.col("date").isin(touched)), newest)
    replace_dates(hours, f"{folder}/hourly")
    # Last, so that a trigger that stops before closes the same hours again.
    spark.createDataFrame([(micros,)], "micros long").write.mode("overwrite").parquet(clock)


def start_live_hourly(spark: SparkSession, paths: StreamPaths, schema, *, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the tables below ``paths.table`` current with the records that land in ``paths.source``."""
    use_utc(spark)
    records = read_records(spark, paths, schema, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(lambda batch, _: merge_readings(batch, paths.table)).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_live_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """``sensor_id, datetime, pm25, n`` of every closed hour."""
    return spark.read.parquet(f"{folder}/hourly").select("sensor_id", "datetime", "pm25", "n")
