"""Column expressions shared by the operators; all run inside the JVM."""

from hazeline.functions.names import file_interval, file_polled, file_sensor_id, file_stamp
from hazeline.functions.time import (
    calendar_parts,
    iso_week,
    iso_year,
    parse_utc,
    utc_iso_text,
)
from hazeline.functions.validity import is_valid_pm25

__all__ = [
    "calendar_parts",
    "file_interval",
    "file_polled",
    "file_sensor_id",
    "file_stamp",
    "is_valid_pm25",
    "iso_week",
    "iso_year",
    "parse_utc",
    "utc_iso_text",
]
