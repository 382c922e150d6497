"""Fields encoded in landed file names.

Landed names look like ``[pm25_]sensor_<id>_<interval>_<yyyyMMdd>_<HHmmss>[_suffix].json``:
backfill and record files start with ``sensor_``, polled pages with
``pm25_sensor_``.  Exports without a sensor read ``sensor_export_<stamp>.json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The sensor id: the digits between 'sensor_' and the next '_'.
SENSOR_IN_NAME = r"sensor_(\d+)_"
#: The interval word that follows the sensor id.
INTERVAL_IN_NAME = r"sensor_\d+_([A-Za-z]+)"
#: The first yyyyMMdd_HHmmss group.
STAMP_IN_NAME = r"(\d{8}_\d{6})"
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract_or_null(name: Column, pattern: str) -> Column:
    found = F.regexp_extract(name, pattern, 1)
    return F.when(found != "", found)


def file_sensor_id(name) -> Column:
    """Sensor id digits from a file name, or null when the name has none."""
    return _extract_or_null(_col(name), SENSOR_IN_NAME)


def file_interval(name) -> Column:
    """Interval word after the sensor id (raw, hourly, daily), or null."""
    return _extract_or_null(_col(name), INTERVAL_IN_NAME)


def file_stamp(name) -> Column:
    """The first yyyyMMdd_HHmmss group of a file name as a UTC timestamp."""
    stamp = _extract_or_null(_col(name), STAMP_IN_NAME)
    return F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT))


def file_polled(name) -> Column:
    """True for pages landed by the poller (names starting with 'pm25_')."""
    return _col(name).startswith("pm25_")
