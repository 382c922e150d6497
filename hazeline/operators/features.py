"""Lag features and the chronological train/test split."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.schemas import FEATURE_TABLE_COLUMNS, N_LAGS, require_columns

TRAIN_FRACTION = 0.8
#: Feature rows that one task holds while models are fitted, about 130 MB.
TASK_ROWS = 500_000


def lag_features(hourly: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Attach lag_1 .. lag_n: the pm25 of the k-th preceding hourly row.

    Lags count rows of the same sensor in time order, not clock hours, so
    across gaps a lag reaches further back; it is null before the series
    starts.  All lags share one window specification in one projection, so
    Spark plans a single shuffle by sensor and a single sort; a sensor's hourly
    series is bounded by the hours it covers (8,760 a year) however many raw
    readings fed it.
    """
    require_columns(hourly, ["sensor_id", "datetime", "pm25", "hour", "day_of_week", "month"],
                    "lag_features")
    w = Window.partitionBy("sensor_id").orderBy("datetime")
    lags = [F.lag("pm25", k).over(w).alias(f"lag_{k}") for k in range(1, n_lags + 1)]
    return hourly.select("sensor_id", "datetime", "pm25", "hour", "day_of_week", "month", *lags)


def _present(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def drop_incomplete(lagged: DataFrame) -> DataFrame:
    """Keep rows whose label and every lag are neither null nor NaN."""
    cond = _present("pm25")
    for c in [c for c in lagged.columns if c.startswith("lag_")]:
        cond = cond & _present(c)
    return lagged.where(cond)


def feature_table(hourly: DataFrame) -> DataFrame:
    """The 30-column training table: key, time, label, calendar parts, 24 lags."""
    return drop_incomplete(lag_features(hourly)).select(*FEATURE_TABLE_COLUMNS)


def split_cutoff(features: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The time at zero-based position floor(fraction * N) of all sorted times.

    One row: cutoff, n, train_rows (times before the cutoff), test_rows.  Rows
    tied at the cutoff all go to test.  Instead of sorting and collecting every
    time, the rows are counted per distinct time (a map-side combined
    aggregate), and a running sum over those counts finds the position; the
    running sum sees one row per distinct time only.  Empty input gives no row.
    """
    per_time = features.groupBy("datetime").agg(F.count(F.lit(1)).alias("k"))
    running = Window.orderBy("datetime").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = (per_time
              .withColumn("through", F.sum("k").over(running))
              .withColumn("n", F.sum("k").over(everything))
              .withColumn("position", F.floor(F.col("n") * F.lit(fraction)))
              .where(F.col("through") > F.col("position")))
    first = ranked.agg(F.min_by(F.struct("datetime", "through", "k", "n"), "datetime").alias("c"))
    c = F.col("c")
    return (first.where(c.isNotNull())
            .select(c.datetime.alias("cutoff"), c.n.cast("long").alias("n"),
                    (c.through - c.k).cast("long").alias("train_rows"),
                    (c.n - c.through + c.k).cast("long").alias("test_rows")))


@dataclass(frozen=True)
class Cutoff:
    """The split point, kept as epoch microseconds so no time zone can shift it."""
    micros: int
    n: int
    train_rows: int
    test_rows: int

    @property
    def column(self):
        return F.timestamp_micros(F.lit(self.micros))

    @property
    def cutoff(self) -> datetime:
        return datetime.fromtimestamp(self.micros / 1e6, tz=timezone.utc)


def checked_cutoff(features: DataFrame, fraction: float = TRAIN_FRACTION) -> Cutoff:
    """Compute the cutoff and fail before any fit when a side would be empty."""
    rows = (split_cutoff(features, fraction)
            .select(F.unix_micros("cutoff").alias("micros"), "n", "train_rows", "test_rows")
            .collect())
    if not rows:
        raise ValueError("chronological split: the feature table is empty")
    cut = Cutoff(**rows[0].asDict())
    if cut.train_rows == 0:
        raise ValueError(
            f"chronological split: no row precedes the cutoff {cut.cutoff}; the train side is empty")
    return cut


def time_split(features: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Label each row 'train' (before the cutoff) or 'test'; one global cutoff."""
    return features.withColumn(
        "split", F.when(F.col("datetime") < cutoff.column, "train").otherwise("test"))


def spread_for_fitting(table: DataFrame, rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal about ``rows`` feature rows to tasks by key, in a fixed order.

    Model fitting scans the table many times, so every core gets a part of it,
    and more rows make more parts, not larger ones.  The same table is always
    dealt and ordered alike, which makes a refit draw the same trees.
    """
    parts = max(table.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows), 1)
    return table.repartition(parts, "sensor_id", "datetime").sortWithinPartitions("sensor_id", "datetime")


def split_summary(split: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Size, share of all rows and time range of each side of the split."""
    return (split.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("datetime").alias("first_time"),
                 F.max("datetime").alias("last_time"))
            .select("split", "n",
                    (F.col("n") * F.lit(100.0) / F.lit(cutoff.n)).alias("share"),
                    "first_time", "last_time", cutoff.column.alias("cutoff")))


def finite(*cols: str):
    """True when every column is a finite number (not null, NaN or infinite)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.abs(F.col(c)) < F.lit(math.inf))
    return F.coalesce(cond, F.lit(False))


__all__ = ["FEATURE_TABLE_COLUMNS", "Cutoff", "checked_cutoff", "drop_incomplete", "feature_table", "finite",
           "lag_features", "split_cutoff", "split_summary", "spread_for_fitting", "time_split"]
