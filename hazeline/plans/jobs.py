"""The jobs: ETL, trend reports, features, training, scoring and a full run.

Each job reads what the previous one wrote and replaces its own outputs as a
whole, so any job can be rerun alone.  Paths are arguments; the layout below
an output folder is:

``pm25_clean``, ``pm25_hourly``           ETL
``eda/daily_trend``, ``eda/weekday_stats``, ``eda/weekly_trend``   trends
``features``                              features
``models/pm25_lr_model``, ``models/pm25_rf_model``, ``model_metrics``,
``reports/split_summary``, ``reports/feature_importance``, ``reports/best_model``   training
``predictions``, ``predictions_rf``       scoring
``forecast``, ``forecast_rf``             next-day forecast
``reports/monthly_backtest``              monthly backtest
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazeline.operators import aggregates, backtest, cleaning, features, forecast, merge, models
from hazeline.schemas import FEATURE_TABLE_COLUMNS
from hazeline.session import checkpoint_root, use_utc
from hazeline.sources import paged
from hazeline.sources.raw_json import list_raw_files, scan_files, scan_raw_json
from hazeline.sources.tables import write_table


def _path(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the next action on ``df``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


@dataclass
class EtlResult:
    clean_path: str
    hourly_path: str
    raw_files: int
    raw: int
    clean: int
    hourly: int
    corrupt: int


def etl_job(spark: SparkSession, raw_folder: str, out_folder: str, dedup: bool = False,
            labels: tuple[str, ...] | None = None) -> EtlResult:
    """Raw JSON of all layouts -> clean readings and hourly means, both replaced.

    Fails when no raw file exists.  Repeated landings are kept by default;
    ``dedup`` collapses them to one reading per sensor, period label and time,
    and ``labels`` keeps only the given period labels (for example ``("1hour",)``
    so that daily fallback values never enter hourly means).  Row counts are
    observed while writing, so counting costs no extra pass.
    """
    use_utc(spark)
    scan = scan_raw_json(spark, raw_folder)
    corrupt = Observation("corrupt")
    scan.objects = scan.objects.observe(corrupt, F.coalesce(F.sum("corrupt"), F.lit(0)).alias("n"))
    readings, raw_obs = _counted(scan.readings(), "raw")
    if labels is not None:
        readings = readings.where(F.col("period_label").isin(*labels))
    if dedup:
        readings = cleaning.dedup_clean_readings(readings).withColumn("parameter", F.lit("pm25"))
    clean = cleaning.clean_readings(readings)
    clean, clean_obs = _counted(clean, "clean")
    clean_path = _path(out_folder, "pm25_clean")
    write_table(clean, clean_path, sort_within=("sensor_id", "datetime"))
    hourly, hourly_obs = _counted(aggregates.hourly_mean(spark.read.parquet(clean_path)), "hourly")
    hourly_path = _path(out_folder, "pm25_hourly")
    write_table(hourly, hourly_path, sort_within=("sensor_id", "datetime"))
    return EtlResult(clean_path, hourly_path, scan.listed.count(), raw_obs.get["n"], clean_obs.get["n"],
                     hourly_obs.get["n"], corrupt.get["n"])


def scan_job(spark: SparkSession, raw_folder: str, out_folder: str, names: DataFrame | None = None) -> tuple[str, int]:
    """Write the records and corrupt lines or documents of each raw file; returns the table's path and the corrupt total."""
    path = _path(out_folder, "reports", "raw_files")
    write_table(scan_raw_json(spark, raw_folder, names=names).file_counts(), path)
    return path, spark.read.parquet(path).agg(F.sum("corrupt")).first()[0]


@dataclass
class EdaResult:
    daily_trend_path: str
    weekday_stats_path: str
    weekly_trend_path: str


def eda_job(spark: SparkSession, clean_path: str, out_folder: str,
            iso_based_year: bool = False) -> EdaResult:
    """Clean readings -> daily trend, weekday statistics and weekly trend tables."""
    use_utc(spark)
    clean = spark.read.parquet(clean_path)
    paths = EdaResult(_path(out_folder, "eda", "daily_trend"), _path(out_folder, "eda", "weekday_stats"),
                      _path(out_folder, "eda", "weekly_trend"))
    write_table(aggregates.daily_trend(clean), paths.daily_trend_path, sort_within=("date",))
    write_table(aggregates.weekday_stats(clean), paths.weekday_stats_path,
                sort_within=("day_of_week",))
    write_table(aggregates.weekly_trend(clean, iso_based_year), paths.weekly_trend_path,
                sort_within=("year", "week_of_year"))
    return paths


def features_job(spark: SparkSession, hourly_path: str, out_folder: str) -> str:
    """Hourly means -> the 30-column feature table, replaced."""
    use_utc(spark)
    path = _path(out_folder, "features")
    table = features.feature_table(spark.read.parquet(hourly_path)).select(*FEATURE_TABLE_COLUMNS)
    write_table(table, path, sort_within=("sensor_id", "datetime"))
    return path


@dataclass
class TrainResult:
    metrics_path: str
    models_folder: str
    cutoff: features.Cutoff
    split_summary_path: str
    importance_path: str
    best_model_path: str


def train_job(spark: SparkSession, features_path: str, out_folder: str) -> TrainResult:
    """Split chronologically, fit ridge and forest, evaluate, save models and metrics.

    Fails before fitting when the table is empty or the train side would be.
    """
    use_utc(spark)
    checkpoint_root(spark)
    table = spark.read.parquet(features_path)
    cutoff = features.checked_cutoff(table)
    split = features.spread_for_fitting(features.time_split(table, cutoff), cutoff.n).checkpoint(eager=True)
    train, test = models.fit_rows(split), models.test_rows(split)
    ridge = models.fit_ridge(train)
    forest = models.fit_forest(train)
    models_folder = _path(out_folder, "models")
    models.save_model(ridge, models_folder, models.LINEAR)
    models.save_model(forest, models_folder, models.FOREST)
    comparison = models.model_comparison(models.predict(ridge, test), models.predict(forest, test))
    metrics_path = _path(out_folder, "model_metrics")
    write_table(comparison.coalesce(1), metrics_path)
    result = TrainResult(metrics_path, models_folder, cutoff, _path(out_folder, "reports", "split_summary"),
                         _path(out_folder, "reports", "feature_importance"),
                         _path(out_folder, "reports", "best_model"))
    write_table(features.split_summary(split, cutoff).coalesce(1), result.split_summary_path)
    write_table(models.feature_importance(spark, forest).coalesce(1), result.importance_path)
    write_table(models.best_model(spark.read.parquet(metrics_path)), result.best_model_path)
    return result


def score_job(spark: SparkSession, features_path: str, models_folder: str, out_folder: str,
              model_type: str = "lr") -> str:
    """Score every feature row with the saved model of ``model_type``.

    The type is checked before anything runs; each model writes to its own path.
    """
    kind = models.model_kind(model_type)
    use_utc(spark)
    model = models.load_model(models_folder, kind)
    path = _path(out_folder, "predictions" if kind == models.LINEAR else "predictions_rf")
    write_table(models.scored_table(model, spark.read.parquet(features_path)), path)
    return path


def forecast_job(spark: SparkSession, hourly_path: str, models_folder: str, out_folder: str,
                 model_type: str = "lr") -> str:
    """Predict the 24 hours after each sensor's latest hourly mean with a saved model; replaces the forecast."""
    kind = models.model_kind(model_type)
    use_utc(spark)
    model = models.load_model(models_folder, kind)
    path = _path(out_folder, "forecast" if kind == models.LINEAR else "forecast_rf")
    write_table(forecast.forecast_hours(model, spark.read.parquet(hourly_path)), path)
    return path


def backtest_job(spark: SparkSession, features_path: str, out_folder: str) -> str:
    """Test the linear model on every month, fitted on the hours before it; replaces the report."""
    use_utc(spark)
    path = _path(out_folder, "reports", "monthly_backtest")
    write_table(backtest.monthly_backtest(spark.read.parquet(features_path)), path)
    return path


STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("n", T.LongType())])


def full_run(spark: SparkSession, raw_folder: str, out_folder: str, model_type: str = "lr") -> DataFrame:
    """Raw JSON -> clean, hourly, trends, features, models, predictions.

    Returns the stage counts (raw_files, raw, clean, hourly, features, train, test).
    """
    etl = etl_job(spark, raw_folder, out_folder)
    eda_job(spark, etl.clean_path, out_folder)
    features_path = features_job(spark, etl.hourly_path, out_folder)
    trained = train_job(spark, features_path, out_folder)
    score_job(spark, features_path, trained.models_folder, out_folder, model_type)
    cut = trained.cutoff
    rows = [("raw_files", etl.raw_files), ("raw", etl.raw), ("clean", etl.clean), ("hourly", etl.hourly),
            ("features", cut.n), ("train", cut.train_rows), ("test", cut.test_rows)]
    return spark.createDataFrame(rows, STAGE_SCHEMA)


@dataclass
class BackfillResult:
    status: DataFrame
    envelopes: DataFrame
    envelopes_folder: str
    summary_path: str


def backfill_job(spark: SparkSession, requests: DataFrame, out_folder: str, run_time,
                 catalogue: DataFrame | None = None, transport=None,
                 page_size: int = paged.PAGE_SIZE) -> BackfillResult:
    """Fetch every request page by page, land its envelope and write the run summary.

    Serve from a ``catalogue`` DataFrame or through a ``transport`` function
    (see ``hazeline.sources.paged``).  The per-request status is checkpointed
    so the returned table never triggers a second fetch.
    """
    if (catalogue is None) == (transport is None):
        raise ValueError("backfill_job needs exactly one of catalogue or transport")
    use_utc(spark)
    checkpoint_root(spark)
    fetched = (paged.fetch_from_catalogue(requests, catalogue, page_size) if catalogue is not None
               else paged.fetch_with_transport(requests, transport, page_size))
    status = fetched.status.checkpoint(eager=True)
    folder = _path(out_folder, "raw")
    envelopes = paged.sink_envelopes(paged.Fetched(status, fetched.records), requests, folder, run_time)
    summary_path = _path(out_folder, "ingest_summary")
    write_table(paged.ingest_summary(status).coalesce(1), summary_path)
    return BackfillResult(status, envelopes, folder, summary_path)


def refresh_hourly_job(spark: SparkSession, raw_folder: str, table_path: str) -> int:
    """Merge the readings of newly landed raw files into a mergeable hourly table.

    The table (partitioned by date, with each hour's sum and count) is
    created on the first run; later runs touch only the dates the new files
    cover, so the table always equals a recompute over every folder merged so
    far.  Files are known by their landed names: those merged before are not
    opened, so a run can be repeated after any failure.  Returns the number of
    clean readings merged.
    """
    use_utc(spark)
    checkpoint_root(spark)
    log = merge.MergeLog(spark, table_path)
    log.finish()
    new = log.new_files(list_raw_files(spark, raw_folder)).checkpoint(eager=True)
    # As many names as Spark lists for the read itself.
    paths = [row.path for row in new.select("path").collect()]
    if not paths:
        return 0
    return log.merge(cleaning.clean_readings(scan_files(spark, new, paths).readings()), new)
