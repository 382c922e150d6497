"""Cleaning: valid PM2.5 readings, de-duplication and range selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.validity import is_valid_pm25, rejection_reason
from hazeline.schemas import CLEAN_COLUMNS, require_columns

#: The service's period label for each requestable interval.
INTERVAL_LABELS = {"hourly": "1hour", "daily": "1day"}


def valid_readings(readings: DataFrame) -> DataFrame:
    """Reading rows that pass the validity rule, all columns kept."""
    require_columns(readings, ["parameter", "pm25", "datetime"], "valid_readings")
    return readings.where(is_valid_pm25())


def clean_readings(readings: DataFrame) -> DataFrame:
    """Valid PM2.5 readings as (sensor_id, datetime, pm25); repeats are kept.

    Idempotent, and always a sub-bag of its input.  The filter is a narrow,
    row-local step: no shuffle, and it runs before any aggregate.
    """
    cols = readings.columns
    if "parameter" not in cols:
        # Already clean: re-applying the rule keeps every row.
        return readings.select(*CLEAN_COLUMNS).where(
            F.col("pm25").isNotNull() & ~F.isnan("pm25") & (F.col("pm25") > 0)
            & F.col("datetime").isNotNull())
    return valid_readings(readings).select(*CLEAN_COLUMNS)


def dedup_clean_readings(readings: DataFrame) -> DataFrame:
    """Valid readings collapsed to one row per (sensor_id, period_label, datetime).

    Repeated landings of one measurement (exact copies, later re-landings,
    envelopes landed twice, fallback pages repeating stored days) collapse to
    one row.  When copies disagree the greatest valid value is kept.  The
    aggregate is partial on the map side, so each distinct key crosses the
    shuffle once per task however often it was landed; keys hash evenly even
    when one sensor reports far more often than the rest.
    """
    return (valid_readings(readings)
            .groupBy("sensor_id", "period_label", "datetime")
            .agg(F.max("pm25").alias("pm25"))
            .select("sensor_id", "period_label", "datetime", "pm25"))


def select_range(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Reading rows matching each request's sensor, interval, parameter and bounds.

    ``interval`` 'hourly' selects period label '1hour' and 'daily' selects
    '1day'; any other interval matches nothing.  A null parameter or bound is
    open; bounds are inclusive; a request with from after to matches nothing.
    A reading matching several requests appears once per request.

    The join is an equi-join on (sensor_id, period_label) plus range
    predicates.  The request side has one row per request; Spark's adaptive
    execution turns the join into a broadcast join once it measures that side
    small, and otherwise splits a sensor that holds a large share of all rows
    with its skew-join handling.
    """
    require_columns(requests, ["request_id", "sensor_id", "interval", "parameter",
                               "datetime_from", "datetime_to"], "select_range")
    label = F.coalesce(*[F.when(F.col("interval") == k, F.lit(v)) for k, v in INTERVAL_LABELS.items()])
    req = (requests
           .select("request_id", F.col("sensor_id").alias("r_sensor"), label.alias("r_label"),
                   F.col("parameter").alias("r_parameter"),
                   F.col("datetime_from").alias("r_from"), F.col("datetime_to").alias("r_to"))
           .where(F.col("r_label").isNotNull()
                  & (F.col("r_from").isNull() | F.col("r_to").isNull() | (F.col("r_from") <= F.col("r_to")))))
    rows = readings.where(F.col("datetime").isNotNull())
    cond = ((rows["sensor_id"] == req["r_sensor"])
            & (rows["period_label"] == req["r_label"])
            & (req["r_parameter"].isNull() | (rows["parameter"] == req["r_parameter"]))
            & (req["r_from"].isNull() | (rows["datetime"] >= req["r_from"]))
            & (req["r_to"].isNull() | (rows["datetime"] <= req["r_to"])))
    return (rows.join(req, cond, "inner")
            .select("request_id", "sensor_id", "datetime", "parameter", "period_label", "pm25"))


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Every reading row that cleaning drops, with the first ``reason`` that applies; repeats are kept."""
    return readings.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def rejection_counts(readings: DataFrame) -> DataFrame:
    """Dropped rows per sensor and reason, and their share of all rows of the sensor."""
    counts = readings.groupBy("sensor_id", rejection_reason().alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("sensor_id"))
    return counts.withColumn("share", F.col("n") / total).where(F.col("reason").isNotNull())
