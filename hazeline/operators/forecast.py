"""Forecasts beyond a sensor's latest hour, each built on the ones before it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.time import calendar_parts
from hazeline.schemas import FEATURE_COLUMNS, LAG_COLUMNS, require_columns

STEPS = 24


def latest_lags(hourly: DataFrame) -> DataFrame:
    """One row per sensor with enough history: its last hour and its newest means as ``lag_1`` on.

    Rows count, not clock hours, as in the training lags.  Only the newest rows
    of a sensor leave the sort.
    """
    newest = Window.partitionBy("sensor_id").orderBy(F.desc("datetime"))
    recent = hourly.select("sensor_id", "datetime", "pm25", F.row_number().over(newest).alias("age")).where(F.col("age") <= len(LAG_COLUMNS))
    lags = [F.max(F.when(F.col("age") == k, F.col("pm25"))).alias(name) for k, name in enumerate(LAG_COLUMNS, 1)]
    return (recent.groupBy("sensor_id").agg(F.max("datetime").alias("last"), F.count("*").alias("rows"), *lags)
            .where(F.col("rows") == len(LAG_COLUMNS)).drop("rows"))


def forecast_hours(model: PipelineModel, hourly: DataFrame, steps: int = STEPS) -> DataFrame:
    """Predict the ``steps`` hours after each sensor's latest hourly mean.

    Step 1 is predicted from known means; every later step takes the predictions
    before it as its newest lags.  All steps are one chain of projections over one
    row per sensor, so the readings are scanned and shuffled once, whichever model
    was saved.  Sensors with fewer than 24 hourly rows get no forecast.
    """
    require_columns(hourly, ["sensor_id", "datetime", "pm25"], "forecast_hours")
    state = latest_lags(hourly)
    done: list[str] = []
    for step in range(1, steps + 1):
        time = F.col("last") + F.make_dt_interval(F.lit(0), F.lit(step))
        inputs = state.select("sensor_id", "last", *done, *LAG_COLUMNS, *calendar_parts(time))
        inputs = inputs.select("sensor_id", "last", *done, *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])
        name = f"step_{step}"
        kept = [F.col(a).alias(b) for a, b in zip(LAG_COLUMNS[:-1], LAG_COLUMNS[1:])]
        state = model.transform(inputs).select("sensor_id", "last", *done, F.col("prediction").alias(name), F.col("prediction").alias(LAG_COLUMNS[0]), *kept)
        done.append(name)
    return (state.select("sensor_id", "last", F.posexplode(F.array(*done)).alias("at", "predicted_pm25"))
            .select("sensor_id", (F.col("at") + 1).alias("step"),
                    (F.col("last") + F.make_dt_interval(F.lit(0), F.col("at") + 1)).alias("datetime"), "predicted_pm25"))
