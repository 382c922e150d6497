"""Small input builders for hand-made test cases."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import READING

UTC = timezone.utc


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]' text."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt).replace(tzinfo=UTC)


def readings(spark: SparkSession, rows) -> DataFrame:
    """Reading rows (sensor_id, time text, parameter, period_label, pm25)."""
    data = [(s, ts(t) if isinstance(t, str) else t, p, label, v) for s, t, p, label, v in rows]
    return spark.createDataFrame(data, READING)


def clean(spark: SparkSession, rows) -> DataFrame:
    """Clean rows (sensor_id, time text, pm25)."""
    return spark.createDataFrame([(s, ts(t), float(v)) for s, t, v in rows],
                                 "sensor_id string, datetime timestamp, pm25 double")


def naive(value: datetime) -> datetime:
    """A timestamp collected from Spark (session in UTC) as a naive UTC value."""
    return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(UTC).replace(tzinfo=None)
