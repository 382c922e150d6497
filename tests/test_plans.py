"""Physical plan properties: pushdown, pruning, one window for all lags, no Python."""

from __future__ import annotations

import pytest

from hazeline.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_readings_scan(spark, root):
    text = plan(Q.clean_readings(spark, f"{root}/sf0.01"))
    assert "EqualTo(parameter.name,pm25)" in text and "GreaterThan(value,0.0)" in text
    assert "coverage" not in text and "summary" not in text and "landed_at" not in text


def test_lags_share_one_window(spark, root):
    text = plan(Q.lag_features(spark, f"{root}/sf0.01"))
    assert text.count("Window [") == 1 or text.count("Window ") == 1


@pytest.mark.parametrize("name", ["clean_readings", "hourly_mean", "daily_trend", "weekday_stats", "feature_table",
                                  "select_range", "dedup_clean_readings"])
def test_no_python_evaluation(spark, root, name):
    text = plan(getattr(Q, name)(spark, f"{root}/sf0.01"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_aggregates_combine_on_the_map_side(spark, root):
    text = plan(Q.hourly_mean(spark, f"{root}/sf0.01"))
    assert "partial_avg" in text
