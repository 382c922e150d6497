"""Reports that watch landings and the hourly series."""

from __future__ import annotations

import pytest

from hazeline.operators import aggregates, cleaning
from hazeline.plans import queries as Q
from hazeline.plans.reference_sql import GAP_REQUESTS_SQL
from hazeline.sources.landed import count_objects
from tests.compare import assert_same_rows
from tests.helpers import clean, naive, readings, ts
from tests.test_reference_sql import duck_rows


# Texts made up for the test.
@pytest.mark.parametrize(("text", "expected"), [
    ('{"a": 1}\n{"a": 2}\r\n\n{"a": 3}\n{"a": ', (3, 1)),
    ('{\n  "results": [\n    {"value": 1}\n  ]\n}\n', (1, 0)),
    ('{"a": 1}{"a": 2}\n{"a": 3}', (1, 1)),
    ('{"a": 1}{"a": 2}', (0, 1)),
    ("", (0, 1)), (None, (0, 1)), (" \n\n", (0, 1)),
    ("<html>\n<body>error</body>", (0, 1)),
    ('[1, 2]\n"text"', (0, 1)),
    ('{"a": NaN}\n{"a": 1}', (1, 1)),
    ('{"a": ' + "9" * 5000 + "}", (1, 0)),
])
def test_objects_and_corrupt_lines(text, expected):
    assert count_objects(text) == expected


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_corrupt_report_has_every_file(spark, root, data):
    report = Q.corrupt_report(spark, f"{root}/{data}")
    files = spark.read.parquet(f"{root}/{data}/landed_files.parquet")
    assert report.count() == files.count()
    assert report.where("parsed + corrupt = 0").count() == 0


def test_air_quality_bands(spark):
    values = {9.09: (50, 1), 9.19: (51, 2), 9.1: (51, 2), 20.0: (71, 2), 35.49: (100, 2), 55.5: (151, 4), 325.4: (500, 6), 325.5: (500, 6), float("inf"): (500, 6)}
    rows = clean(spark, [(str(v), "2024-03-01 05:00", v) for v in values])
    got = {float(r.sensor_id): (r.aqi, r.band) for r in aggregates.air_quality_index(rows).collect()}
    assert got == values


def test_gap_becomes_one_request(spark):
    hours = clean(spark, [(s, f"2024-03-01 0{h}:00", 5) for s in ("7", "unknown") for h in (1, 2, 6, 7)])
    [gap] = aggregates.gap_requests(hours).collect()
    assert (gap.sensor_id, gap.interval, gap.parameter, gap.hours) == ("7", "hourly", "pm25", 3)
    assert (naive(gap.datetime_from), naive(gap.datetime_to)) == (naive(ts("2024-03-01 03:00")), naive(ts("2024-03-01 05:00")))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_gaps_match_reference_sql(spark, root, data):
    gaps = Q.gap_requests(spark, f"{root}/{data}")
    assert gaps.select("request_id").distinct().count() == gaps.count()
    assert_same_rows(gaps.drop("request_id").collect(), duck_rows(f"{root}/{data}", GAP_REQUESTS_SQL))


def test_first_reason_counts(spark):
    rows = readings(spark, [("1", None, "PM25", "raw", -999.0), ("1", None, "pm25", "raw", -999.0), ("1", None, "pm25", "raw", 3.0), ("1", "2024-03-01 05:00", "pm25", "raw", 3.0)])
    assert {(r.reason, r.n, r.share) for r in cleaning.rejection_counts(rows).collect()} == {("parameter", 1, 0.25), ("sentinel", 1, 0.25), ("time", 1, 0.25)}
    assert cleaning.rejected_readings(rows).count() + cleaning.clean_readings(rows).count() == 4


def test_forecast_errors_add_up_to_the_metrics(spark, root):
    folder = f"{root}/sf0.001"
    rows = Q.forecast_horizon(spark, folder).collect()
    held_out = [r for r in rows if r.split == "test"]
    mae = sum(r.mae * r.n for r in held_out) / sum(r.n for r in held_out)
    assert mae == pytest.approx(Q.regression_metrics(spark, folder).first().mae, rel=1e-6)
    assert all(r.rmse >= r.mae * (1 - 1e-12) for r in rows)


def test_preview_is_the_start_of_the_predictions(spark, root):
    preview = Q.prediction_preview(spark, f"{root}/sf0.001").collect()
    keys = sorted((r.sensor_id, r.datetime) for r in Q.feature_table(spark, f"{root}/sf0.001").select("sensor_id", "datetime").collect())
    assert [(r.sensor_id, r.datetime) for r in preview] == keys[:10]
