"""Hourly means and the trend reports built on clean readings.

All aggregates are built-in hash aggregates: Spark combines partial results
on the map side, so only one row per group and task crosses the shuffle,
however many readings a busy sensor contributes.  Trend reports pool all
sensors, so busier sensors weigh more, and read clean readings rather than
hourly means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.time import calendar_parts, iso_week, iso_year
from hazeline.schemas import require_columns
from hazeline.session import checkpoint_root

#: Rows (not calendar days) in the trailing moving average of daily means.
TREND_ROWS = 7


def calendar_table(clean: DataFrame) -> DataFrame:
    """Calendar parts of every clean reading's time, in UTC; repeats kept."""
    t = F.col("datetime")
    return clean.select(
        "sensor_id", "datetime", *calendar_parts(t),
        F.year(t).cast("int").alias("year"),
        iso_week(t).cast("int").alias("week_of_year"),
        iso_year(t).alias("iso_year"),
        F.to_date(t).alias("date"),
    )


def hourly_mean(clean: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean PM2.5 per sensor and clock hour, with hour, weekday and month.

    ``datetime`` is the period end truncated to the hour, so a reading ending
    at 00:00:00 belongs to hour 0 of its day.  Hours without readings get no
    row.  ``with_count`` adds ``n``, the number of readings in the hour, which
    makes the table mergeable with later landings.
    """
    require_columns(clean, ["sensor_id", "datetime", "pm25"], "hourly_mean")
    aggs = [F.avg("pm25").alias("pm25")]
    if with_count:
        aggs.append(F.count("pm25").alias("n"))
    hourly = (clean
              .groupBy("sensor_id", F.date_trunc("hour", "datetime").alias("datetime"))
              .agg(*aggs))
    cols = ["sensor_id", "datetime", *calendar_parts("datetime"), "pm25"] + (["n"] if with_count else [])
    return hourly.select(*cols)


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Mean and count per sensor, hour of day, weekday and month.

    All dates sharing those parts merge, e.g. all January Mondays at 09:00.
    """
    return (clean
            .groupBy("sensor_id", *calendar_parts("datetime"))
            .agg(F.avg("pm25").alias("pm25"), F.count("pm25").alias("n")))


def daily_mean(clean: DataFrame) -> DataFrame:
    """Mean and count of clean readings per UTC date, pooled over sensors."""
    return (clean
            .groupBy(F.to_date("datetime").alias("date"))
            .agg(F.avg("pm25").alias("pm25_avg"), F.count("pm25").alias("n")))


def daily_trend(clean: DataFrame, rows: int = TREND_ROWS) -> DataFrame:
    """Daily means with the mean of the current and ``rows - 1`` preceding rows.

    The frame counts rows, so across missing days it reaches further back.
    The window has no partition key and runs in one task, which is bounded by
    the number of distinct days (a few hundred per year), not by readings.
    """
    frame = Window.orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    return daily_mean(clean).select(
        "date", "pm25_avg", "n", F.avg("pm25_avg").over(frame).alias("pm25_avg_7d"))


def value_counts(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group, value, n`` and the range partition ``part`` that holds the value, in ascending order."""
    checkpoint_root(values.sparkSession)
    counts = values.groupBy(group, value).agg(F.count("*").alias("n"))
    return counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)


def lower_medians(counts: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median``: of the values counted by :func:`value_counts`, the one of rank ceil(n / 2).

    Totals of the ranges tell which range holds the rank, and only that one is
    looked through, so no task sees all values of a group.
    """
    until = Window.partitionBy(group).orderBy("part")
    ranges = counts.groupBy(group, "part").agg(F.sum("n").alias("size")).select(
        group, "part", "size", F.sum("size").over(until).alias("until"), F.ceil(F.sum("size").over(Window.partitionBy(group)) / 2).alias("rank"))
    holding = ranges.where((F.col("rank") <= F.col("until")) & (F.col("rank") > F.col("until") - F.col("size")))
    # One row per group.
    inside = counts.join(F.broadcast(holding.select(group, "part", (F.col("rank") - F.col("until") + F.col("size")).alias("left"))), [group, "part"])
    reached = inside.withColumn("upto", F.sum("n").over(Window.partitionBy(group).orderBy(value))).where("upto >= left")
    return reached.groupBy(group).agg(F.min(value).alias("median"))


def weekday_stats(clean: DataFrame) -> DataFrame:
    """Count, mean, lower median, min and max per weekday (1 = Sunday).

    Readings are first counted per value, and everything follows from the counts.
    """
    counts = value_counts(clean.select(F.dayofweek("datetime").cast("int").alias("day_of_week"), "pm25"), "day_of_week", "pm25")
    stats = counts.groupBy("day_of_week").agg(
        F.sum("n").alias("n"), (F.sum(F.col("pm25") * F.col("n")) / F.sum("n")).alias("pm25_avg"),
        F.min("pm25").alias("pm25_min"), F.max("pm25").alias("pm25_max"))
    return stats.join(lower_medians(counts, "day_of_week", "pm25"), "day_of_week").select(
        "day_of_week", "n", "pm25_avg", F.col("median").alias("pm25_median"), "pm25_min", "pm25_max")


def weekly_trend(clean: DataFrame, iso_based_year: bool = False) -> DataFrame:
    """Mean and count per (year, ISO week), pooled over sensors.

    By default ``year`` is the calendar year, so 2024-12-30 (ISO week 1 of
    2025) joins week 1 of 2024.  With ``iso_based_year`` the year is the ISO
    week-based year and that week stands on its own.
    """
    t = F.col("datetime")
    year = iso_year(t) if iso_based_year else F.year(t).cast("int")
    return (clean
            .groupBy(year.alias("year"), iso_week(t).cast("int").alias("week_of_year"))
            .agg(F.avg("pm25").alias("pm25_avg"), F.count("pm25").alias("n")))


def sensor_coverage(hourly: DataFrame) -> DataFrame:
    """Span, observed hours, coverage share and longest gap of each sensor's hourly series.

    Lags count rows, not hours, so a sensor with outages feeds lags that
    reach further back than 24 hours; this report shows how far.  ``hours``
    is the number of clock hours from the first to the last hourly row
    (inclusive), ``coverage`` the observed share of them, and ``longest_gap``
    the most consecutive missing hours between two observed ones.  The gaps
    come from one window per sensor over the hourly table, which holds at most
    one row per hour however many readings the sensor sends.
    """
    w = Window.partitionBy("sensor_id").orderBy("datetime")
    gaps = hourly.select(
        "sensor_id", "datetime",
        ((F.unix_seconds("datetime") - F.unix_seconds(F.lag("datetime").over(w))) / 3600 - 1)
        .cast("long").alias("gap"))
    return (gaps.groupBy("sensor_id")
            .agg(F.min("datetime").alias("first_hour"), F.max("datetime").alias("last_hour"),
                 F.count(F.lit(1)).alias("observed"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"))
            .withColumn("hours", ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1)
                        .cast("long"))
            .select("sensor_id", "first_hour", "last_hour", "hours", "observed",
                    (F.col("observed") / F.col("hours")).alias("coverage"), "longest_gap"))


#: US air quality index of 2024 for PM2.5: first and last concentration of each
#: band in tenths of a microgram, and the index at both ends.
AQI_BANDS = (
    (0, 90, 0, 50),
    (91, 354, 51, 100),
    (355, 554, 101, 150),
    (555, 1254, 151, 200),
    (1255, 2254, 201, 300),
    (2255, 3254, 301, 500),
)


def air_quality_index(hourly: DataFrame) -> DataFrame:
    """Daily air quality index per sensor from the plain mean of its hourly means.

    The mean is cut, not rounded, to one decimal before its band is looked up;
    the index lies on the straight line between the ends of the band.  Means
    beyond the last band get its highest index.  A day counts however few
    hours it has; ``hours`` tells how many.
    """
    daily = (hourly.groupBy("sensor_id", F.to_date("datetime").alias("date"))
             .agg(F.count(F.lit(1)).alias("hours"), F.avg("pm25").alias("pm25"))
             # Rounding first keeps sums like 9.1999999999 from dropping a tenth.
             .withColumn("tenths", F.floor(F.round("pm25", 6) * 10)))
    aqi, band = F.lit(AQI_BANDS[-1][3]), F.lit(len(AQI_BANDS))
    for number, (low, high, first, last) in reversed(list(enumerate(AQI_BANDS, 1))):
        inside = F.col("tenths") <= high
        # Whole numbers make halves round up exactly.
        line = F.floor((2 * (last - first) * (F.col("tenths") - low) + (high - low)) / (2 * (high - low))) + first
        aqi, band = F.when(inside, line).otherwise(aqi), F.when(inside, number).otherwise(band)
    return daily.select("sensor_id", "date", "hours", "pm25", aqi.cast("int").alias("aqi"), band.cast("int").alias("band"))


def gap_requests(hourly: DataFrame) -> DataFrame:
    """One fetch request for every run of missing hours inside a sensor's hourly series.

    Readings whose sensor is unknown cannot be fetched again and ask for nothing.
    ``request_id`` is unique within one computation, so store the table before use.
    """
    w = Window.partitionBy("sensor_id").orderBy("datetime")
    hour = F.expr("INTERVAL 1 HOUR")
    gaps = (hourly.where(F.col("sensor_id") != "unknown")
            .select("sensor_id", F.lag("datetime").over(w).alias("before"), "datetime")
            .withColumn("hours", ((F.unix_seconds("datetime") - F.unix_seconds("before")) / 3600 - 1).cast("long"))
            .where("hours > 0"))
    return gaps.select(F.monotonically_increasing_id().alias("request_id"), "sensor_id", F.lit("hourly").alias("interval"),
                       F.lit("pm25").alias("parameter"), (F.col("before") + hour).alias("datetime_from"),
                       (F.col("datetime") - hour).alias("datetime_to"), "hours")
