"""Merging into the hourly table: interrupted runs and the dates that are read."""

from __future__ import annotations

import pytest

from hazeline.operators import merge
from tests.helpers import clean


def rows(spark, path):
    return sorted((r.sensor_id, str(r.datetime), r.pm25, r.n) for r in merge.read_hourly(path, spark).collect())


@pytest.fixture
def table(spark, scratch):
    path = f"{scratch}/hourly"
    merge.write_hourly(clean(spark, [("1", f"2024-03-0{day} 05:00", day) for day in range(1, 6)]), path)
    return path


def test_interrupted_merge_is_completed_once(spark, table, monkeypatch):
    log = merge.MergeLog(spark, table)
    files = spark.createDataFrame([("sensor_1_hourly_20240302_000000.json",)], "file_name string")
    replace = merge.replace_dates

    def stop(*_):
        raise ConnectionError("made up for the test")

    monkeypatch.setattr(merge, "replace_dates", stop)
    with pytest.raises(ConnectionError):
        log.merge(clean(spark, [("1", "2024-03-02 05:30", 4)]), files)
    monkeypatch.setattr(merge, "replace_dates", replace)
    assert log.new_files(files).count() == 0
    for _ in range(2):
        log.finish()
        assert rows(spark, table)[1][2:] == (3.0, 2)
        assert len(rows(spark, table)) == 5


def test_merge_reads_only_touched_dates(spark, table):
    merged = merge.merged_dates(merge.hourly_partials(clean(spark, [("2", "2024-03-02 05:30", 4)])), table)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-03-02" in plan
    assert merged.count() == 2
