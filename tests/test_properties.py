"""Properties on generated inputs: cleaning is idempotent, the split is disjoint, complete and ordered."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazeline.operators import cleaning, features
from hazeline.schemas import READING

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
values = st.one_of(st.none(), st.just(math.nan), st.just(math.inf), st.just(-999.0),
                   st.floats(min_value=-5, max_value=500, allow_nan=False))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 200)),
                          st.sampled_from(["pm25", "PM25", "pm10", None]), st.sampled_from(["1hour", "raw", None]),
                          values), max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else str(v) for v in r)


@SLOW
@given(rows)
def test_cleaning_is_idempotent_and_a_sub_bag(spark, data):
    df = spark.createDataFrame([(s, None if h is None else T0 + timedelta(hours=h), p, lab, v)
                                for s, h, p, lab, v in data], READING)
    once = sorted(map(_key, cleaning.clean_readings(df).collect()))
    twice = sorted(map(_key, cleaning.clean_readings(cleaning.clean_readings(df)).collect()))
    assert once == twice
    source = sorted(map(_key, df.select("sensor_id", "datetime", "pm25").collect()))
    remaining = list(source)
    for r in once:
        remaining.remove(r)


@SLOW
@given(st.lists(st.integers(0, 50), min_size=2, max_size=60))
def test_split_is_disjoint_complete_and_ordered(spark, hours):
    df = spark.createDataFrame([(T0 + timedelta(hours=h),) for h in hours], "datetime timestamp")
    try:
        cut = features.checked_cutoff(df)
    except ValueError:
        assert len(set(hours)) == 1 or sorted(hours)[int(0.8 * len(hours))] == min(hours)
        return
    split = features.time_split(df, cut).collect()
    train = [r.datetime for r in split if r.split == "train"]
    test = [r.datetime for r in split if r.split == "test"]
    assert len(train) + len(test) == len(hours) == cut.n
    assert len(train) == cut.train_rows and train
    assert max(train) < min(test)
    assert sorted(hours)[int(0.8 * len(hours))] == (min(test) - T0.replace(tzinfo=None)
                                                    if min(test).tzinfo is None else min(test) - T0) \
        // timedelta(hours=1)
