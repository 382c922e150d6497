"""Declared schemas of the raw layers and the processed tables.

One measurement struct is shared by flat records, backfill envelopes and
polled API pages.  Declaring it, instead of inferring a schema per file,
lets one scan read every layout and keeps numeric and text sensor ids apart
from the data's whims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

UTC_TEXT = T.StructType([
    T.StructField("utc", T.StringType()),
    T.StructField("local", T.StringType()),
])

PARAMETER = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("units", T.StringType()),
])

PERIOD = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("datetimeFrom", UTC_TEXT),
    T.StructField("datetimeTo", UTC_TEXT),
])

COVERAGE = T.StructType([
    T.StructField("expectedCount", T.IntegerType()),
    T.StructField("observedCount", T.IntegerType()),
    T.StructField("percentComplete", T.DoubleType()),
])

SUMMARY = T.StructType([
    T.StructField(name, T.DoubleType()) for name in ("min", "q25", "median", "q75", "max", "sd")
])

#: One measurement as the service returns it.
MEASUREMENT = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("parameter", PARAMETER),
    T.StructField("period", PERIOD),
    T.StructField("coverage", COVERAGE),
    T.StructField("summary", SUMMARY),
])

META = T.StructType([
    T.StructField("found", T.StringType()),
    T.StructField("limit", T.IntegerType()),
])

#: Every raw JSON document or line: the flat measurement fields, the envelope
#: fields and the page fields together.  Absent fields read as null.
RAW_DOCUMENT = T.StructType(
    [T.StructField("sensor_id", T.StringType())]
    + list(MEASUREMENT.fields)
    + [
        T.StructField("interval", T.StringType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("meta", META),
        T.StructField("results", T.ArrayType(MEASUREMENT)),
    ]
)

#: Reading rows, the common shape after normalization.
READING = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("period_label", T.StringType()),
    T.StructField("pm25", T.DoubleType()),
])

CLEAN_COLUMNS = ("sensor_id", "datetime", "pm25")
CALENDAR_COLUMNS = ("hour", "day_of_week", "month")
N_LAGS = 24
LAG_COLUMNS = tuple(f"lag_{k}" for k in range(1, N_LAGS + 1))
#: The model inputs, in vector order.
FEATURE_COLUMNS = CALENDAR_COLUMNS + LAG_COLUMNS
#: The training table, in column order.
FEATURE_TABLE_COLUMNS = ("sensor_id", "datetime", "pm25") + FEATURE_COLUMNS


def require_columns(df: DataFrame, columns, where: str) -> DataFrame:
    """Fail early, with a readable message, when an input lacks columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{where}: input lacks columns {missing}; it has {df.columns}")
    return df
