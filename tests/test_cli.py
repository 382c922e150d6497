"""The command line runs the whole chain on a small raw folder."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from hazeline.__main__ import main


def _record(sensor, when, value):
    return {"sensor_id": sensor, "value": value, "parameter": {"name": "pm25"},
            "period": {"label": "1hour", "datetimeTo": {"utc": when.strftime("%Y-%m-%dT%H:%M:%SZ")}}}


def test_full_run_from_the_command_line(spark, scratch, capsys):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    t0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
    for sensor in ("11", "12"):
        lines = [json.dumps(_record(sensor, t0 + timedelta(hours=h), 5.0 + (h * 7) % 11)) for h in range(40)]
        with open(os.path.join(raw, f"sensor_{sensor}_hourly_20240303_000000.json"), "w") as f:
            f.write("\n".join(lines) + "\n")
    out = os.path.join(scratch, "out")
    assert main(["run", "--raw", raw, "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "features" in printed and "test" in printed
    for table in ("pm25_clean", "pm25_hourly", "eda/daily_trend", "features", "model_metrics", "predictions",
                  "models/pm25_lr_model", "models/pm25_rf_model"):
        assert os.path.isdir(os.path.join(out, table)), table
    assert spark.read.parquet(os.path.join(out, "features")).count() == 2 * (40 - 24)
    assert main(["score", "--out", out, "--model-type", "RandomForest"]) == 0
    assert os.path.isdir(os.path.join(out, "predictions_rf"))
