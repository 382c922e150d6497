"""Regression models of PM2.5 on calendar parts and lags.

Each model is a ``PipelineModel`` whose first stage is the feature assembly,
so a saved model scores any table that has the input columns, with exactly
the features it was fitted on.  Fitting, scoring and evaluation are MLlib and
built-in aggregates: the data never passes through the Spark driver; only
model statistics (27 coefficients, the trees) do.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazeline.operators.features import finite
from hazeline.schemas import FEATURE_COLUMNS, require_columns

LINEAR = "linear_regression"
FOREST = "random_forest"

#: Accepted model type names, compared case-insensitively.
MODEL_TYPES = {
    "lr": LINEAR, "linear": LINEAR, "linear_regression": LINEAR,
    "rf": FOREST, "random_forest": FOREST, "randomforest": FOREST,
}

RIDGE_REG = 0.1
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_BINS = 32
FOREST_SEED = 42
FOREST_MEMORY_MB = 64


def model_kind(name: str | None) -> str:
    """Resolve a model type name; unknown names fail before any work."""
    key = "lr" if name is None else name.lower()
    if key not in MODEL_TYPES:
        raise ValueError(f"unknown model type {name!r}; use one of {sorted(MODEL_TYPES)}")
    return MODEL_TYPES[key]


def assembler(features=FEATURE_COLUMNS) -> VectorAssembler:
    """Pack the feature columns, in order, into one vector column.

    Values are copied as they are; non-finite values are kept, not rejected.
    """
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def assemble_features(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(sensor_id, datetime, label, features array) for every feature row."""
    require_columns(features, ["sensor_id", "datetime", "pm25", *columns], "assemble_features")
    cast = features.select("sensor_id", "datetime", "pm25", *[F.col(c).cast("double") for c in columns])
    return (assembler(columns).transform(cast)
            .select("sensor_id", "datetime", F.col("pm25").alias("label"),
                    vector_to_array("features").alias("features")))


def fit_rows(split: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Train-side rows whose label and every feature are finite numbers."""
    return split.where((F.col("split") == "train") & finite("pm25", *columns))


def test_rows(split: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Test-side rows whose label and every feature are finite numbers."""
    return split.where((F.col("split") == "test") & finite("pm25", *columns))


def _with_double_features(df: DataFrame, columns) -> DataFrame:
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, *[F.col(c).cast("double").alias(c) for c in columns])


def fit_ridge(train: DataFrame, columns=FEATURE_COLUMNS, reg_param: float = RIDGE_REG) -> PipelineModel:
    """L2-regularized least squares with intercept on standardized features.

    MLlib solves the normal equations from one distributed pass of
    feature moments, so the cost is one scan of the fit rows.
    """
    lr = LinearRegression(featuresCol="features", labelCol="pm25", predictionCol="prediction",
                          regParam=reg_param, elasticNetParam=0.0, standardization=True,
                          fitIntercept=True)
    return Pipeline(stages=[assembler(columns), lr]).fit(_with_double_features(train, columns))


def fit_forest(train: DataFrame, columns=FEATURE_COLUMNS, num_trees: int = FOREST_TREES,
               max_depth: int = FOREST_DEPTH, max_bins: int = FOREST_BINS,
               seed: int = FOREST_SEED, memory_mb: int = FOREST_MEMORY_MB) -> PipelineModel:
    """Random forest regression: bootstrap samples, variance impurity, a third
    of the features tried per split; calendar parts are numeric, not categories.

    Trees grow level by level from distributed split statistics; node ids are
    cached between levels so no pass re-walks the trees.  ``memory_mb`` bounds the
    statistics that each task gathers at a time.
    """
    rf = RandomForestRegressor(featuresCol="features", labelCol="pm25", predictionCol="prediction",
                               numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                               impurity="variance", featureSubsetStrategy="onethird",
                               bootstrap=True, subsamplingRate=1.0, cacheNodeIds=True,
                               maxMemoryInMB=memory_mb)
    return Pipeline(stages=[assembler(columns), rf]).fit(_with_double_features(train, columns))


def predict(model: PipelineModel, rows: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Score rows; keeps sensor_id, datetime and pm25 and adds ``prediction``."""
    return (model.transform(_with_double_features(rows, columns))
            .select("sensor_id", "datetime", "pm25", "prediction"))


def rmse(label: str, prediction: str) -> Column:
    """Root mean squared error, as an aggregate."""
    e = F.col(prediction) - F.col(label)
    return F.sqrt(F.avg(e * e))


def error_metrics(label: str, prediction: str) -> list[Column]:
    """RMSE, MAE and R² as aggregates of one pass (R² null when the labels are constant)."""
    e = F.col(prediction) - F.col(label)
    unexplained = F.try_divide(F.avg(e * e), F.var_pop(label))
    return [rmse(label, prediction).alias("rmse"), F.avg(F.abs(e)).alias("mae"), (F.lit(1.0) - unexplained).alias("r2")]


def regression_metrics(predictions: DataFrame, label: str = "pm25",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R² of all predictions."""
    return predictions.agg(*error_metrics(label, prediction))


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Errors of one-step-ahead predictions per sensor, hour of day and side of the split."""
    e = F.col("prediction") - F.col("pm25")
    return (predictions
            .groupBy("sensor_id", F.hour("datetime").alias("hour"), "split")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("pm25").alias("actual_pm25"),
                 F.avg("prediction").alias("predicted_pm25"), F.avg(F.abs(e)).alias("mae"),
                 F.sqrt(F.avg(e * e)).alias("rmse")))


def model_comparison(linear_predictions: DataFrame, forest_predictions: DataFrame) -> DataFrame:
    """One metrics row per model, in the saved metrics-table layout."""
    return (regression_metrics(linear_predictions).select(F.lit(LINEAR).alias("model"), "*")
            .unionByName(regression_metrics(forest_predictions).select(F.lit(FOREST).alias("model"), "*")))


def best_model(comparison: DataFrame) -> DataFrame:
    """The row with the lowest RMSE; on equal RMSE the forest wins."""
    forest_first = F.when(F.col("model") == FOREST, 0).otherwise(1)
    return comparison.orderBy(F.col("rmse").asc_nulls_last(), forest_first).limit(1)


def ridge_coefficients(spark: SparkSession, model: PipelineModel,
                       columns=FEATURE_COLUMNS) -> DataFrame:
    """(position, feature, coefficient): position 0 is the intercept."""
    lr = model.stages[-1]
    rows = [(0, "intercept", float(lr.intercept))]
    rows += [(i + 1, name, float(v)) for i, (name, v) in enumerate(zip(columns, lr.coefficients.toArray()))]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def feature_importance(spark: SparkSession, model: PipelineModel, k: int = 10,
                       columns=FEATURE_COLUMNS) -> DataFrame:
    """The k most important forest features; ties keep feature order."""
    imp = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(columns)), key=lambda i: (-imp[i], i))[:k]
    rows = [(rank + 1, columns[i], float(imp[i])) for rank, i in enumerate(order)]
    schema = T.StructType([T.StructField("rank", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def model_path(folder: str, kind: str) -> str:
    """Each model kind has its own folder below ``folder``."""
    return f"{folder.rstrip('/')}/{'pm25_lr_model' if kind == LINEAR else 'pm25_rf_model'}"


def save_model(model: PipelineModel, folder: str, kind: str) -> str:
    """Save a model with its feature assembly, replacing an earlier save."""
    path = model_path(folder, kind)
    model.write().overwrite().save(path)
    return path


def load_model(folder: str, kind: str) -> PipelineModel:
    return PipelineModel.load(model_path(folder, model_kind(kind)))


def scored_table(model: PipelineModel, features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Predictions for every feature row: key, date, actual and predicted PM2.5."""
    return (predict(model, features, columns)
            .select("sensor_id", "datetime", F.to_date("datetime").alias("date"),
                    F.col("pm25").alias("actual_pm25"), F.col("prediction").alias("predicted_pm25")))
