"""The validity rule for PM2.5 readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one parameter name that denotes PM2.5, compared exactly.
PM25 = "pm25"


def is_valid_pm25(parameter="parameter", value="pm25", time="datetime") -> Column:
    """A reading is valid PM2.5 when all of these hold.

    * the parameter name is exactly ``pm25`` (case and white space matter,
      so ``PM25``, `` pm25``, ``pm2.5`` and full-width forms fail);
    * the value is not null, not NaN and greater than zero, which also drops
      zero, negatives and the -999 sentinel (NaN must be tested on its own,
      because Spark orders NaN above every number);
    * the event time parsed.

    +Infinity and spikes pass: the rule sets no upper bound.
    """
    p, v, t = (F.col(c) if isinstance(c, str) else c for c in (parameter, value, time))
    return (
        (p == F.lit(PM25))
        & v.isNotNull()
        & ~F.isnan(v)
        & (v > 0)
        & t.isNotNull()
    )


#: What the service sends for a missing measurement.
SENTINEL = -999


def rejection_reason(parameter="parameter", value="pm25", time="datetime") -> Column:
    """The first reason why a reading is not valid PM2.5; null for a valid one."""
    p, v, t = (F.col(c) if isinstance(c, str) else c for c in (parameter, value, time))
    return (F.when(p.isNull() | (p != PM25), "parameter")
            .when(v.isNull(), "missing")
            .when(F.isnan(v), "nan")
            .when(v == SENTINEL, "sentinel")
            .when(v <= 0, "not_positive")
            .when(t.isNull(), "time"))
