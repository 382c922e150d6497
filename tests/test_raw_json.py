"""The declared-schema JSON scan over mixed raw layouts."""

from __future__ import annotations

import io
import json
import os

import pytest

MEASUREMENT = {"value": 12.5, "parameter": {"name": "pm25"},
               "period": {"label": "1hour", "datetimeTo": {"utc": "2024-01-01T01:00:00Z"}}}


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_etl_options_dedup_and_label_filter(spark, scratch):
    from hazeline.plans import jobs

    envelope = {"sensor_id": "101", "interval": "hourly", "date_from": "", "date_to": "", "count": 2,
                "results": [MEASUREMENT, dict(MEASUREMENT, period={"label": "1day",
                                                                  "datetimeTo": {"utc": "2024-01-02T00:00:00Z"}})]}
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    for day in ("01", "02"):  # the same envelope landed twice
        _write(raw, f"sensor_101_hourly_202401{day}_000000.json", json.dumps(envelope, indent=2))
    plain = jobs.etl_job(spark, raw, os.path.join(scratch, "a"))
    deduped = jobs.etl_job(spark, raw, os.path.join(scratch, "b"), dedup=True)
    hourly_only = jobs.etl_job(spark, raw, os.path.join(scratch, "c"), dedup=True, labels=("1hour",))
    assert (plain.raw, plain.clean, deduped.clean, hourly_only.clean) == (4, 4, 2, 1)
