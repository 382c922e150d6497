"""Time expressions: strict ISO-8601 UTC parsing, request text, calendar parts.

All of them assume the session time zone is UTC (see ``hazeline.session``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An ISO-8601 UTC instant as the measurement service writes it: date, 'T',
#: time to the second, an optional fraction and a 'Z' or '+00:00' suffix.
UTC_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)\z"

#: Whole-second UTC request text, e.g. 2024-03-01T05:00:00Z.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """Parse service time text to a timestamp; anything else becomes null.

    Only the strict form above is accepted.  Impossible dates such as
    ``2024-02-30T25:00:00Z``, empty text, bare numbers and words give null
    instead of failing the job.
    """
    t = _col(text)
    return F.when(t.rlike(UTC_INSTANT_PATTERN), t.try_cast("timestamp"))


def utc_iso_text(ts) -> Column:
    """Format a timestamp as whole-second UTC text ending in 'Z'."""
    return F.date_format(_col(ts), UTC_TEXT_FORMAT)


def iso_week(ts) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds a Thursday)."""
    return F.weekofyear(_col(ts))


def iso_year(ts) -> Column:
    """ISO-8601 week-based year, e.g. 2025 for 2024-12-30."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def calendar_parts(ts) -> list[Column]:
    """hour (0-23), day_of_week (1 = Sunday .. 7 = Saturday) and month of a time."""
    t = _col(ts)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofweek(t).cast("int").alias("day_of_week"),
        F.month(t).cast("int").alias("month"),
    ]


def utc_literal(value: datetime) -> Column:
    """A timestamp literal of an instant; naive values are taken as UTC.

    Built from epoch microseconds, so neither the session nor the Python
    process time zone can shift it.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
