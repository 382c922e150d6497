"""Streaming jobs over flat measurement records as they land.

Both jobs read the records as a file stream with the declared schema of the
landed table, run the same normalization and validity rule as the batch
path, and write through checkpointed sinks: the Parquet sink's commit log
makes every micro-batch land exactly once, so a restart from the checkpoint
neither loses nor doubles rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.validity import is_valid_pm25
from hazeline.operators.normalize import normalize_flat
from hazeline.schemas import CLEAN_COLUMNS
from hazeline.session import use_utc

#: Event-time lateness accepted before an hour is final: data lands about a day late.
WATERMARK = "24 hours"


@dataclass
class StreamPaths:
    source: str        # folder of landed record files (Parquet)
    table: str         # output table
    checkpoint: str    # the query's checkpoint folder
    glob: str = "*.parquet"


def read_records(spark: SparkSession, paths: StreamPaths, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed record files of ``paths.source`` as a stream, oldest first."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", paths.glob)
              .option("latestFirst", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths.source)


def clean_stream(records: DataFrame) -> DataFrame:
    """normalize_flat, then the validity rule, as a streaming projection."""
    return normalize_flat(records).where(is_valid_pm25()).select(*CLEAN_COLUMNS)


def start_clean_readings(spark: SparkSession, paths: StreamPaths, schema, *,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append valid PM2.5 rows of newly landed records to ``paths.table``."""
    use_utc(spark)
    writer = (clean_stream(read_records(spark, paths, schema, max_files_per_trigger))
              .writeStream.format("parquet").outputMode("append")
              .option("path", paths.table).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def hourly_stream(records: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Hourly means of de-duplicated valid readings, each hour emitted once when final.

    Copies of one measurement (same sensor, period label and time) count once.
    The watermark trails the newest event time by ``watermark``; an hour is
    emitted when its end passes the watermark, and the state of both the
    de-duplication and the hour is dropped then, so state stays bounded by
    a day of readings per sensor.
    """
    valid = normalize_flat(records).where(is_valid_pm25())
    deduped = (valid.withWatermark("datetime", watermark)
               .dropDuplicates(["sensor_id", "period_label", "datetime"]))
    return (deduped.groupBy("sensor_id", F.window("datetime", "1 hour"))
            .agg(F.avg("pm25").alias("pm25"))
            .select("sensor_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "pm25"))


def start_hourly(spark: SparkSession, paths: StreamPaths, schema, *,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append each closed hour of each sensor once to ``paths.table``."""
    use_utc(spark)
    writer = (hourly_stream(read_records(spark, paths, schema))
              .writeStream.format("parquet").outputMode("append")
              .option("path", paths.table).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume all input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_after_batches(query: StreamingQuery, batches: int, poll_seconds: float = 0.2,
                       timeout_seconds: float = 600.0) -> StreamingQuery:
    """Stop a running query once it completed ``batches`` micro-batches.

    The stop waits for the gap between triggers, so no batch is interrupted
    half-way (an interrupted batch would only be redone after a restart).
    """
    import time

    deadline = time.monotonic() + timeout_seconds
    while query.isActive and len(query.recentProgress) < batches:
        if time.monotonic() > deadline:
            done = len(query.recentProgress)
            query.stop()
            raise TimeoutError(f"{done} of {batches} batches ended within {timeout_seconds:g} seconds")
        time.sleep(poll_seconds)
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(poll_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
