"""Ridge against its closed form, metrics, model choice, save/load and forest laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.operators import models


def _table(spark, x, y, names):
    rows = [tuple(float(v) for v in xi) + (float(yi), "s", i) for i, (xi, yi) in enumerate(zip(x, y))]
    schema = ", ".join(f"{n} double" for n in names) + ", pm25 double, sensor_id string, k long"
    return spark.createDataFrame(rows, schema).withColumn(
        "datetime", F.timestamp_seconds(F.col("k") * 3600)).drop("k")


def test_ridge_one_feature_example(spark):
    model = models.fit_ridge(_table(spark, [[1], [2], [3], [4]], [2, 4, 6, 8], ["x"]), columns=["x"])
    lr = model.stages[-1]
    assert lr.coefficients[0] == pytest.approx(1.914386, abs=1e-6)
    assert lr.intercept == pytest.approx(0.214035, abs=1e-6)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3)) * [1.0, 5.0, 0.2] + [0, 3, 1]
    x[:, 2] = 4.0  # a constant feature gets a zero coefficient
    y = x @ [1.5, -0.3, 0.0] + rng.normal(size=200)
    model = models.fit_ridge(_table(spark, x, y, ["a", "b", "c"]), columns=["a", "b", "c"])
    cov = np.cov(x, rowvar=False, bias=True)
    cxy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    sd_y = y.std()
    b = np.zeros(3)
    live = [0, 1]
    sub = cov[np.ix_(live, live)] + (0.1 / sd_y) * np.diag(np.diag(cov)[live])
    b[live] = np.linalg.solve(sub, cxy[live])
    lr = model.stages[-1]
    np.testing.assert_allclose(lr.coefficients.toArray(), b, rtol=1e-5, atol=1e-8)
    assert lr.intercept == pytest.approx(y.mean() - x.mean(0) @ b, rel=1e-6)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "pm25 double, prediction double")
    r = models.regression_metrics(df).first()
    assert (r.rmse, r.mae, r.r2) == (pytest.approx(1.154701, abs=1e-6), pytest.approx(0.666667, abs=1e-6),
                                     pytest.approx(-1.0))


def test_constant_labels_give_null_r2(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "pm25 double, prediction double")
    assert models.regression_metrics(df).first().r2 is None


def test_best_model_tie_goes_to_the_forest(spark):
    df = spark.createDataFrame([("linear_regression", 1.0, 1.0, 0.5), ("random_forest", 1.0, 2.0, 0.1)],
                               "model string, rmse double, mae double, r2 double")
    assert models.best_model(df).first().model == "random_forest"


def test_model_type_names():
    assert models.model_kind("RF") == models.FOREST
    assert models.model_kind("Linear") == models.LINEAR
    assert models.model_kind(None) == models.LINEAR
    with pytest.raises(ValueError):
        models.model_kind("gbt")
    for name in (" lr ", ""):
        with pytest.raises(ValueError):
            models.model_kind(name)


def test_roundtrip_and_forest_laws(spark, scratch):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, size=(300, 4))
    y = 3.0 * x[:, 2] + rng.normal(scale=0.1, size=300)
    names = ["hour", "day_of_week", "month", "lag_1"]
    df = _table(spark, x, y, names).repartition(2, "datetime")
    forest = models.fit_forest(df, columns=names, num_trees=10, max_depth=5)
    ridge = models.fit_ridge(df, columns=names)
    imp = models.feature_importance(spark, forest, k=4, columns=names).collect()
    assert imp[0].feature == "month"
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    for kind, model in ((models.LINEAR, ridge), (models.FOREST, forest)):
        models.save_model(model, scratch, kind)
        models.save_model(model, scratch, kind)  # overwriting works
        loaded = models.load_model(scratch, kind)
        a = {r.datetime: r.prediction for r in models.predict(model, df, names).collect()}
        b = {r.datetime: r.prediction for r in models.predict(loaded, df, names).collect()}
        assert a == b
    preds = [r.prediction for r in models.predict(forest, df, names).collect()]
    assert min(y) <= min(preds) and max(preds) <= max(y)


def test_a_refitted_forest_repeats_every_prediction(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    table = _table(spark, x, x @ [1.0, -2.0, 0.5] + rng.normal(size=300), ["a", "b", "c"])
    rows = table.repartition(4, "datetime").sortWithinPartitions("datetime").checkpoint()
    found = [models.predict(models.fit_forest(rows, columns=["a", "b", "c"], num_trees=5, max_depth=4), rows, ["a", "b", "c"])
             .orderBy("datetime").collect() for _ in range(2)]
    assert found[0] == found[1] and len({r.prediction for r in found[0]}) > 10
