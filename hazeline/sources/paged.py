"""Paged fetching of sensor measurements, and the backfill envelopes.

A fetch request names a sensor, an interval ('hourly' or 'daily'), an
optional parameter and optional inclusive time bounds.  The service answers
page by page, ``page_size`` records per page in ascending period end, and a
request is done at the first page shorter than ``page_size``, which may be empty.

Two services are supported:

* a **catalogue**: a DataFrame of everything the service holds (a mirror of
  the service, or a replay of earlier landings).  Serving is then a join of
  the request table with the catalogue on (sensor_id, interval) plus the
  parameter and time-bound predicates, and a running count over each request's
  period ends cuts the served records into pages, so no request is ever held in
  one task;
* a **transport**: a Python function that performs one API call.  Requests
  are spread over tasks by sensor and each task pages through its requests;
  its output is checkpointed at once, because fetching is a side effect and
  must not be repeated when later steps branch from it.

Either way the result is a :class:`Fetched`: one status row per request and
the served records.  A failed request keeps what it fetched, is marked
'failed', and never stops the others.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazeline.functions.time import parse_utc, utc_iso_text, utc_literal
from hazeline.schemas import MEASUREMENT, require_columns
from hazeline.sources.assembled import write_record_documents

PAGE_SIZE = 100
INTERVALS = ("hourly", "daily")
OK, FAILED = "ok", "failed"

STATUS_COLUMNS = ("request_id", "sensor_id", "interval", "pages", "records", "status")


@dataclass
class Fetched:
    status: DataFrame    # request_id, sensor_id, interval, pages int, records bigint, status
    records: DataFrame   # request_id, period_end, record (measurement struct)
    errors: DataFrame | None = None   # request_id, error: why a transport request failed


def _valid_interval():
    return F.col("interval").isin(*INTERVALS)


def fetch_from_catalogue(requests: DataFrame, catalogue: DataFrame, page_size: int = PAGE_SIZE) -> Fetched:
    """Serve every request from a catalogue of (sensor_id, interval, parameter, period_end, record).

    Records without a parsable period end are never served.  An interval other
    than exactly 'hourly' or 'daily' is a failed request (one call, nothing
    served).
    """
    require_columns(requests, ["request_id", "sensor_id", "interval", "parameter",
                               "datetime_from", "datetime_to"], "fetch_from_catalogue")
    require_columns(catalogue, ["sensor_id", "interval", "parameter", "period_end", "record"],
                    "fetch_from_catalogue")
    req = requests.select(
        "request_id", F.col("sensor_id").alias("r_sensor"), F.col("interval").alias("r_interval"),
        F.col("parameter").alias("r_parameter"), F.col("datetime_from").alias("r_from"),
        F.col("datetime_to").alias("r_to"))
    cat = catalogue.where(F.col("period_end").isNotNull() & F.col("sensor_id").isNotNull())
    cond = ((cat["sensor_id"] == req["r_sensor"]) & (cat["interval"] == req["r_interval"])
            & req["r_interval"].isin(*INTERVALS)
            & (req["r_parameter"].isNull() | (cat["parameter"] == req["r_parameter"]))
            & (req["r_from"].isNull() | (cat["period_end"] >= req["r_from"]))
            & (req["r_to"].isNull() | (cat["period_end"] <= req["r_to"])))
    served = cat.join(req, cond, "inner").select("request_id", "period_end", "record")
    counts = (served_pages(served, page_size).groupBy("request_id")
              .agg(F.count("*").alias("filled"), F.sum("records").alias("served"), F.min("records").alias("shortest")))
    # Paging stops at a short page, so a full last page is followed by an empty one.
    calls = F.coalesce("filled", F.lit(0)) + F.when(F.col("shortest") < page_size, 0).otherwise(1)
    status = (requests.join(counts, "request_id", "left")
              .select("request_id", "sensor_id", "interval", calls.cast("int").alias("pages"),
                      F.coalesce("served", F.lit(0)).alias("records"),
                      F.when(_valid_interval(), F.lit(OK)).otherwise(F.lit(FAILED)).alias("status")))
    return Fetched(status, served)


def served_pages(served: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages in which a request's records are served: ``request_id, page, records``.

    Records are counted per period end first, so the running count that cuts them
    into pages sees one row per request and hour however many records it has.
    """
    times = served.groupBy("request_id", "period_end").agg(F.count("*").alias("n"))
    until = F.sum("n").over(Window.partitionBy("request_id").orderBy("period_end"))
    cut = times.select("request_id", (until - F.col("n")).alias("start"), until.alias("stop"))
    pages = cut.select("*", F.explode(F.expr(f"sequence(start div {page_size}, (stop - 1) div {page_size})")).alias("at"))
    inside = F.least("stop", (F.col("at") + 1) * page_size) - F.greatest("start", F.col("at") * page_size)
    return pages.groupBy("request_id", (F.col("at") + 1).cast("int").alias("page")).agg(F.sum(inside).alias("records"))


# ---- transport-backed fetching --------------------------------------------------------------

FETCH_OUTPUT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("results", T.StringType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("records", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _iso(v) -> str | None:
    import pandas as pd

    if v is None or pd.isna(v):
        return None
    ts = v.to_pydatetime() if hasattr(v, "to_pydatetime") else v
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _pager(transport, page_size: int):
    """Page through requests; each page leaves the task before the next is asked for."""
    def rows(row):
        rid = int(row["request_id"])
        if row["interval"] not in INTERVALS:
            yield rid, None, None, 1, 0, FAILED, f"interval {row['interval']!r} is not served"
            return
        params = {"parameter": row["parameter"] if isinstance(row["parameter"], str) else None,
                  "datetime_from": _iso(row["datetime_from"]), "datetime_to": _iso(row["datetime_to"]),
                  "limit": page_size}
        pages = records = 0
        status, error, more = OK, None, True
        while more:
            pages += 1
            try:
                body = transport(str(row["sensor_id"]), row["interval"], pages, params)
            except Exception as exc:  # a failed call ends this request only
                status, error = FAILED, str(exc)
                break
            results = body.get("results") or []
            records += len(results)
            more = len(results) >= ((body.get("meta") or {}).get("limit") or page_size)
            yield rid, pages, json.dumps(results), None, None, None, None
        yield rid, None, None, pages, records, status, error

    def run(batches):
        import pandas as pd

        names = [f.name for f in FETCH_OUTPUT.fields]
        for batch in batches:
            for row in batch.to_dict("records"):
                for found in rows(row):
                    yield pd.DataFrame([found], columns=names).astype(
                        {"request_id": "int64", "page": "Int32", "pages": "Int32", "records": "Int64"})
    return run


def fetch_with_transport(requests: DataFrame, transport, page_size: int = PAGE_SIZE,
                         partitions: int | None = None) -> Fetched:
    """Page through a live service with ``transport(sensor_id, interval, page, params) -> dict``.

    ``params`` holds parameter, datetime_from and datetime_to as whole-second
    UTC text (None when unset) and the page limit; the returned dict is the API
    page, ``{"meta": {"limit": ...}, "results": [...]}``.  Requests are
    hash-partitioned by sensor, so the partition count bounds the number of
    concurrent calls.  The raw pages are checkpointed before anything else
    reads them.
    """
    spark = requests.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    pages = (requests.select("request_id", "sensor_id", "interval", "parameter", "datetime_from", "datetime_to")
             .repartition(n, "sensor_id")
             .mapInPandas(_pager(transport, page_size), FETCH_OUTPUT)
             .checkpoint(eager=True))
    status = (pages.where(F.col("status").isNotNull())
              .join(requests.select("request_id", "sensor_id", "interval"), "request_id")
              .select(*STATUS_COLUMNS))
    elements = (pages.where(F.col("results").isNotNull())
                .select("request_id", F.explode(F.from_json("results", T.ArrayType(MEASUREMENT))).alias("record")))
    records = elements.select(
        "request_id", parse_utc(F.col("record.period.datetimeTo.utc")).alias("period_end"), "record")
    errors = pages.where(F.col("error").isNotNull()).select("request_id", "error")
    return Fetched(status, records, errors)


# ---- envelopes and the run summary ----------------------------------------------------------

ENVELOPE_COLUMNS = ("request_id", "sensor_id", "interval", "count", "first_end", "last_end")


def _bound_text(c: str):
    return F.coalesce(utc_iso_text(c), F.lit(""))


def sink_envelopes(fetched: Fetched, requests: DataFrame, folder: str, run_time: datetime) -> DataFrame:
    """Write one JSON envelope per request that served records; returns one row per envelope.

    Each envelope holds sensor_id, interval, the request bounds as text (empty
    when unset; as given where ``requests`` has them as ``date_from`` and
    ``date_to``), count and the records in ascending period end, and is named
    ``sensor_<id>_<interval>_<yyyyMMdd_HHmmss>.json``.  The stamp is the run
    time, plus one second for each earlier request of the same sensor and
    interval, which keeps names unique.  An envelope may have any length.
    """
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    base = int(run_time.timestamp())
    order = Window.partitionBy("sensor_id", "interval").orderBy("request_id")
    given = "date_from" in requests.columns
    named = requests.select(
        "request_id", "sensor_id", "interval",
        (F.col("date_from") if given else _bound_text("datetime_from")).alias("date_from"),
        (F.col("date_to") if given else _bound_text("datetime_to")).alias("date_to"),
        F.date_format(F.timestamp_seconds(F.lit(base) + F.row_number().over(order) - 1),
                      "yyyyMMdd_HHmmss").alias("stamp"))
    counts = (fetched.records.groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("count"), F.min("period_end").alias("first_end"), F.max("period_end").alias("last_end")))
    envelopes = counts.join(named, "request_id").select(
        "request_id", "sensor_id", "interval", "date_from", "date_to", "count", "first_end", "last_end",
        F.concat(F.lit("sensor_"), "sensor_id", F.lit("_"), "interval", F.lit("_"), "stamp", F.lit(".json")).alias("file_name")).checkpoint(eager=True)
    heads = envelopes.select(F.col("request_id").alias("key"), "file_name",
                             F.to_json(F.struct("sensor_id", "interval", "date_from", "date_to", "count")).alias("head"))
    write_record_documents(heads, fetched.records.withColumnRenamed("request_id", "key"), folder)
    return envelopes.select(*ENVELOPE_COLUMNS, "file_name")


def sensor_table(spark: SparkSession, sensors: str) -> DataFrame:
    """Sensor ids typed as text, separated by commas; white space and blank entries do not matter."""
    ids = sorted({s.strip() for s in sensors.split(",")} - {""})
    return spark.createDataFrame([(s,) for s in ids], "sensor_id string")


def range_requests(sensors: DataFrame, interval: str, date_from: str = "", date_to: str = "",
                   parameter: str | None = None) -> DataFrame:
    """One fetch request per sensor for one interval and date range.

    Dates are ``2024-01-01``, which means midnight UTC, or a whole UTC time;
    empty text leaves the range open.  Text that is neither is an error.
    """
    def bound(text: str):
        if not text:
            return F.lit(None).cast("timestamp")
        return utc_literal(datetime.fromisoformat(text))

    return sensors.select("sensor_id").where("sensor_id is not null").distinct().select(
        F.xxhash64("sensor_id").alias("request_id"), "sensor_id", F.lit(interval).alias("interval"),
        F.lit(parameter).cast("string").alias("parameter"), bound(date_from).alias("datetime_from"),
        bound(date_to).alias("datetime_to"), F.lit(date_from).alias("date_from"), F.lit(date_to).alias("date_to"))


def ingest_summary(status: DataFrame) -> DataFrame:
    """One row: requests, distinct sensors, records fetched, envelopes written, failures."""
    return status.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.count_if(F.col("records") > 0).alias("envelopes"),
        F.count_if(F.col("status") == FAILED).alias("failed"))
