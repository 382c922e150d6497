"""From raw shapes to reading rows.

Every raw shape turns into the same five columns: ``sensor_id``, ``datetime``
(the END of the measurement period, parsed strictly as UTC), ``parameter``,
``period_label`` and ``pm25`` (the value, unchanged).  Nothing is dropped or
de-duplicated here: that is the cleaning step's job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.names import file_sensor_id
from hazeline.functions.time import parse_utc
from hazeline.schemas import require_columns

READING_COLUMNS = ("sensor_id", "datetime", "parameter", "period_label", "pm25")
UNKNOWN_SENSOR = "unknown"


def _flat_fields() -> list[Column]:
    """The four fields the jobs read, from the flat measurement columns."""
    return [
        parse_utc(F.col("period.datetimeTo.utc")).alias("datetime"),
        F.col("parameter.name").alias("parameter"),
        F.col("period.label").alias("period_label"),
        F.col("value").cast("double").alias("pm25"),
    ]


def normalize_flat(readings: DataFrame, name_col: str = "source_file", keep: tuple[str, ...] = ()) -> DataFrame:
    """One reading row per flat record, with the columns of ``keep`` as they are.

    ``sensor_id`` is the record's own id, else the digits after ``sensor_`` in
    its source file name, else ``'unknown'``.
    """
    require_columns(readings, ["sensor_id", "value", "parameter", "period", name_col], "normalize_flat")
    sensor = F.coalesce(F.col("sensor_id"), file_sensor_id(name_col), F.lit(UNKNOWN_SENSOR))
    return readings.select(sensor.alias("sensor_id"), *_flat_fields(), *keep)


def _element_fields() -> Column:
    """The four read fields of every ``results`` element, zipped per element.

    Selecting ``results.value``, ``results.period.datetimeTo.utc`` and so on
    as parallel arrays lets Parquet read only those leaves of the nested
    element struct instead of whole measurements.
    """
    return F.arrays_zip(
        F.col("results.value").alias("value"),
        F.col("results.parameter.name").alias("parameter"),
        F.col("results.period.label").alias("label"),
        F.col("results.period.datetimeTo.utc").alias("utc"))


def explode_results(documents: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One row per element of each document's ``results`` array.

    Columns: file_name, pos (0-based), value, parameter, label, utc (the period
    end text as stored).  Null or empty arrays give no rows; a null element
    gives a row of nulls.
    """
    require_columns(documents, [name_col, "results"], "explode_results")
    exploded = documents.select(
        F.col(name_col).alias("file_name"), F.posexplode(_element_fields()).alias("pos", "r"))
    r = F.col("r")
    return exploded.select(
        "file_name", F.col("pos").cast("int").alias("pos"),
        *[r.getField(k).alias(k) for k in ("value", "parameter", "label", "utc")])


def normalize_documents(documents: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One reading row per element of envelope or page ``results``.

    ``sensor_id`` is the document's own id when it has one (envelopes), else
    the digits after ``sensor_`` in its file name (polled pages), else
    ``'unknown'``.  The ``file_name`` column is kept.
    """
    require_columns(documents, [name_col, "results"], "normalize_documents")
    own_id = F.col("sensor_id") if "sensor_id" in documents.columns else F.lit(None).cast("string")
    sensor = F.coalesce(own_id, file_sensor_id(name_col), F.lit(UNKNOWN_SENSOR))
    exploded = documents.select(
        F.col(name_col).alias("file_name"), sensor.alias("sensor_id"), F.explode(_element_fields()).alias("r"))
    r = F.col("r")
    return exploded.select(
        "file_name", "sensor_id",
        parse_utc(r.getField("utc")).alias("datetime"),
        r.getField("parameter").alias("parameter"),
        r.getField("label").alias("period_label"),
        r.getField("value").cast("double").alias("pm25"))


def normalize_envelopes_and_pages(envelopes: DataFrame, pages: DataFrame) -> DataFrame:
    """Reading rows of backfill envelopes and polled pages together."""
    return normalize_documents(envelopes).unionByName(
        normalize_documents(pages.select("file_name", "results")))


def union_sources(readings: DataFrame, envelopes: DataFrame, pages: DataFrame) -> DataFrame:
    """Bag union of the three raw shapes as reading rows; every repeat stays."""
    docs = normalize_envelopes_and_pages(envelopes, pages).select(*READING_COLUMNS)
    return normalize_flat(readings).select(*READING_COLUMNS).unionByName(docs)
