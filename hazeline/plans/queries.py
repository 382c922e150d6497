"""Reports over one folder of landed raw tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the raw
Parquet tables (``readings``, ``envelopes``, ``poll_pages``,
``fetch_requests``, ``poll_cursors``), and returns a DataFrame.  They are
thin compositions of the operators; the jobs that write tables live in
``hazeline.plans.jobs``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.names import file_interval, file_polled, file_sensor_id, file_stamp
from hazeline.functions.time import utc_literal
from hazeline.operators import aggregates, cleaning, features, merge, models, normalize, polling
from hazeline.plans import jobs
from hazeline.plans.stages import Stages, materialize
from hazeline.session import use_utc, work_dir
from hazeline.sources import landed
from hazeline.sources.tables import read_table, stream_source, write_and_read, write_table
from hazeline.streaming import landing, live
from hazeline.streaming import readings as streams

#: The clock at which the saved poll state is resumed.
RESUME_CLOCK = datetime(2024, 12, 21, tzinfo=timezone.utc)
#: Readings landed before this instant form the initial hourly table.
MERGE_SPLIT = datetime(2024, 7, 1, tzinfo=timezone.utc)

#: The daily mean written as SQL over the ``pm25_clean`` view.
DAILY_MEAN_SQL = """
SELECT to_date(datetime) AS date, avg(pm25) AS pm25_avg, count(pm25) AS n
FROM pm25_clean
GROUP BY to_date(datetime)
"""


# ---- raw shapes ----------------------------------------------------------------------------

def normalize_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows of every flat record, with the sensor id taken from the file name when missing."""
    return normalize.normalize_flat(Stages(spark, folder).readings)


def normalize_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows of every element of backfill envelopes and polled pages, with the document's sensor id."""
    s = Stages(spark, folder)
    return normalize.normalize_envelopes_and_pages(s.envelopes, s.pages)


def explode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of envelope and page results with its position and the four fields the jobs read."""
    s = Stages(spark, folder)
    return (normalize.explode_results(s.envelopes.select("file_name", "results"))
            .unionByName(normalize.explode_results(s.pages.select("file_name", "results"))))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All three raw shapes as reading rows, every repeat kept."""
    return Stages(spark, folder).union


def file_name_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields encoded in every distinct landed file name."""
    s = Stages(spark, folder)
    names = (s.readings.select(F.col("source_file").alias("file_name"))
             .unionByName(s.envelopes.select("file_name"))
             .unionByName(s.pages.select("file_name"))
             .distinct())
    return names.select("file_name", file_sensor_id("file_name").alias("sensor_id"),
                        file_interval("file_name").alias("interval"),
                        file_stamp("file_name").alias("stamp"),
                        file_polled("file_name").alias("polled"))


# ---- cleaning and aggregates ---------------------------------------------------------------

def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid PM2.5 readings of all raw shapes, repeats kept."""
    return Stages(spark, folder).clean


def dedup_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings with repeated landings collapsed per sensor, period label and time."""
    return cleaning.dedup_clean_readings(Stages(spark, folder).union)


def select_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings matching each fetch request's sensor, interval, parameter and bounds."""
    s = Stages(spark, folder)
    return cleaning.select_range(s.table("fetch_requests"), s.union)


def hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM2.5 per sensor and clock hour with hour, weekday and month."""
    return Stages(spark, folder).hourly


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM2.5 per sensor, hour of day, weekday and month across all dates."""
    return aggregates.seasonal_profile(Stages(spark, folder).clean)


def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of clean PM2.5 per UTC day, pooled over sensors."""
    return aggregates.daily_mean(Stages(spark, folder).clean)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means with their trailing seven-row average."""
    return aggregates.daily_trend(Stages(spark, folder).clean)


def weekday_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, approximate median, min and max per weekday."""
    return aggregates.weekday_stats(Stages(spark, folder).clean)


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per calendar year and ISO week."""
    return aggregates.weekly_trend(Stages(spark, folder).clean)


def weekly_trend_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per ISO week-based year and ISO week."""
    return aggregates.weekly_trend(Stages(spark, folder).clean, iso_based_year=True)


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Span, observed hours, coverage and longest gap of each sensor's hourly series."""
    return aggregates.sensor_coverage(Stages(spark, folder).hourly)


def air_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily air quality index of each sensor."""
    return aggregates.air_quality_index(Stages(spark, folder).hourly)


def gap_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch requests for all missing hours, written as a request table and read back."""
    return write_and_read(aggregates.gap_requests(Stages(spark, folder).hourly), work_dir(spark, "gap_requests"))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings that cleaning drops to a quarantine table; returns their counts per sensor and reason."""
    union = Stages(spark, folder).union
    write_table(cleaning.rejected_readings(union), work_dir(spark, "quarantine"))
    return cleaning.rejection_counts(union)


def corrupt_report(spark: SparkSession, folder: str) -> DataFrame:
    """JSON objects and corrupt lines or documents of every landed file."""
    return landed.corrupt_report(read_table(spark, folder, "landed_files"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every clean reading's time."""
    return aggregates.calendar_table(Stages(spark, folder).clean)


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mean through SQL text over the ``pm25_clean`` temp view."""
    Stages(spark, folder).clean.createOrReplaceTempView("pm25_clean")
    return spark.sql(DAILY_MEAN_SQL)


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings written as a replaced Parquet dataset and read back."""
    target = work_dir(spark, "pm25_clean")
    return write_and_read(Stages(spark, folder).clean, target)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts from raw files to the chronological split.

    The raw layers are read once: raw and clean rows are counted with
    ``observe`` while the hourly table is written to the shared folder, and
    the later stages are counted from that table.
    """
    s = Stages(spark, folder)
    names = (s.readings.select(F.col("source_file").alias("f"))
             .unionByName(s.envelopes.select(F.col("file_name").alias("f")))
             .unionByName(s.pages.select(F.col("file_name").alias("f"))))
    raw_files = names.agg(F.count_distinct("f").alias("n")).select(F.lit("raw_files").alias("stage"), "n")
    raw_seen, clean_seen = Observation("raw"), Observation("clean")
    union = s.union.observe(raw_seen, F.count(F.lit(1)).alias("n"))
    clean = cleaning.clean_readings(union).observe(clean_seen, F.count(F.lit(1)).alias("n"))
    hourly = write_and_read(aggregates.hourly_mean(clean), work_dir(spark, "stage_hourly"))
    feats = materialize(features.feature_table(hourly))
    cut = features.split_cutoff(feats).agg(
        F.coalesce(F.sum("train_rows"), F.lit(0)).alias("train"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).alias("test"))
    split_rows = cut.select(F.expr("stack(2, 'train', train, 'test', test) AS (stage, n)"))
    observed = spark.createDataFrame(
        [("raw", raw_seen.get["n"]), ("clean", clean_seen.get["n"])], "stage string, n long")
    counted = [
        raw_files, observed,
        hourly.agg(F.count(F.lit(1)).alias("n")).select(F.lit("hourly").alias("stage"), "n"),
        feats.agg(F.count(F.lit(1)).alias("n")).select(F.lit("features").alias("stage"), "n"),
        split_rows,
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out.select("stage", F.col("n").cast("long").alias("n"))


# ---- features and split ----------------------------------------------------------------------

def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly row with its sensor's previous 24 hourly means."""
    return features.lag_features(Stages(spark, folder).hourly)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Lag rows whose label and all 24 lags are present."""
    return features.drop_incomplete(features.lag_features(Stages(spark, folder).hourly))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 30-column training table."""
    return Stages(spark, folder).features


def ordered_preview(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The first k feature rows by (sensor_id, datetime): a top-k, not a full sort."""
    return Stages(spark, folder).features.orderBy("sensor_id", "datetime").limit(k)


def split_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The chronological cutoff and the sizes of both sides; fails when a side would be empty."""
    s = Stages(spark, folder)
    s.cutoff  # fails on an empty table or an empty train side
    return features.split_cutoff(s.materialized_features)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row labelled train or test by one global cutoff."""
    return Stages(spark, folder).split.select("sensor_id", "datetime", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, share and time range of each side of the split."""
    s = Stages(spark, folder)
    return features.split_summary(s.split, s.cutoff)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row with its 27 model inputs packed in order."""
    return models.assemble_features(Stages(spark, folder).features)


# ---- models ----------------------------------------------------------------------------------

class _Fitted:
    """Both models fitted once on the train side of one folder's features."""

    def __init__(self, spark: SparkSession, folder: str, with_forest: bool = True):
        self.stages = Stages(spark, folder)
        split = self.stages.split
        self.train = models.fit_rows(split)
        self.test = models.test_rows(split)
        self.ridge = models.fit_ridge(self.train)
        self.forest = models.fit_forest(self.train) if with_forest else None

    def linear_test(self) -> DataFrame:
        return models.predict(self.ridge, self.test)

    def forest_test(self) -> DataFrame:
        return models.predict(self.forest, self.test)

    def comparison(self) -> DataFrame:
        return models.model_comparison(self.linear_test(), self.forest_test())


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and 27 coefficients of the ridge model fitted on the train side."""
    fitted = _Fitted(spark, folder, with_forest=False)
    return models.ridge_coefficients(spark, fitted.ridge)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and R-squared of the ridge model on the test side."""
    return models.regression_metrics(_Fitted(spark, folder, with_forest=False).linear_test())


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest predictions for the finite rows of the test side."""
    return _Fitted(spark, folder).forest_test()


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side metrics of both models, as the saved metrics table."""
    return _Fitted(spark, folder).comparison()


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model with the lowest test RMSE; ties go to the forest."""
    return models.best_model(_Fitted(spark, folder).comparison())


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important forest features."""
    return models.feature_importance(spark, _Fitted(spark, folder).forest)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Both models saved (overwriting), loaded back, and scored on every feature row."""
    fitted = _Fitted(spark, folder)
    target = work_dir(spark, "models")
    out = None
    for kind, model in ((models.LINEAR, fitted.ridge), (models.FOREST, fitted.forest)):
        models.save_model(model, target, kind)
        loaded = models.load_model(target, kind)
        scored = (models.predict(loaded, fitted.stages.materialized_features)
                  .select(F.lit(kind).alias("model"), "sensor_id", "datetime", "prediction"))
        out = scored if out is None else out.unionByName(scored)
    return out


def _predict_saved(spark: SparkSession, folder: str, model_type: str) -> DataFrame:
    """Fit the model of ``model_type``, save it, load it by type and score every feature row."""
    kind = models.model_kind(model_type)
    fitted = _Fitted(spark, folder, with_forest=(kind == models.FOREST))
    target = work_dir(spark, "models")
    models.save_model(fitted.ridge if kind == models.LINEAR else fitted.forest, target, kind)
    loaded = models.load_model(target, model_type)
    return models.scored_table(loaded, fitted.stages.materialized_features)


def predict_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row scored by the saved ridge model: actual and predicted PM2.5."""
    return _predict_saved(spark, folder, "lr")


def predict_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row scored by the saved random forest: actual and predicted PM2.5."""
    return _predict_saved(spark, folder, "rf")


def prediction_preview(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first k linear predictions by (sensor_id, datetime): a top-k, not a full sort."""
    return predict_linear(spark, folder).orderBy("sensor_id", "datetime").limit(k)


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the linear model by sensor and hour of day, apart for fitted and held-out hours."""
    fitted = _Fitted(spark, folder, with_forest=False)
    scored = models.predict(fitted.ridge, fitted.train.unionByName(fitted.test))
    return models.forecast_errors(features.time_split(scored, fitted.stages.cutoff))


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast job: the saved linear model predicts the 24 hours after each sensor's latest hourly mean."""
    out = work_dir(spark, "run")
    hourly_path = f"{out}/pm25_hourly"
    write_table(Stages(spark, folder).hourly, hourly_path)
    table = spark.read.parquet(jobs.features_job(spark, hourly_path, out))
    train = models.fit_rows(features.time_split(table, features.checked_cutoff(table)))
    models.save_model(models.fit_ridge(train), f"{out}/models", models.LINEAR)
    return spark.read.parquet(jobs.forecast_job(spark, hourly_path, f"{out}/models", out))


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the linear model on each month, fitted on all hours before it, beside a naive forecast."""
    out = work_dir(spark, "run")
    write_table(Stages(spark, folder).features, f"{out}/features")
    return spark.read.parquet(jobs.backtest_job(spark, f"{out}/features", out))


# ---- poll state -----------------------------------------------------------------------------

def latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest parsable period end in each polled page."""
    return polling.latest_reading(Stages(spark, folder).pages)


def advance_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's cursor after replaying its polled pages in clock order."""
    return polling.advance_cursors(Stages(spark, folder).pages)


def poll_state_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's last saved cursor with the next batch number and clock."""
    return polling.poll_state_resume(Stages(spark, folder).table("poll_cursors"))


def poll_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's next poll window at the resume clock."""
    return polling.poll_windows(Stages(spark, folder).table("poll_cursors"), RESUME_CLOCK)


def utc_iso_text(spark: SparkSession, folder: str) -> DataFrame:
    """Poll window bounds as whole-second UTC request text, and parsed back."""
    return polling.window_text(poll_windows(spark, folder))


# ---- incremental hourly table ---------------------------------------------------------------

def hourly_refresh_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly table built from early landings, then merged with later ones."""
    use_utc(spark)
    readings = read_table(spark, folder, "readings")
    split_at = utc_literal(MERGE_SPLIT)
    early = cleaning.clean_readings(normalize.normalize_flat(readings.where(F.col("landed_at") < split_at)))
    late = cleaning.clean_readings(normalize.normalize_flat(readings.where(~(F.col("landed_at") < split_at))))
    path = work_dir(spark, "pm25_hourly")
    merge.write_hourly(early, path)
    merge.merge_hourly(late, path)
    return merge.read_hourly(path, spark)


# ---- jobs over stages computed from the raw tables -----------------------------------------

def eda_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Trend job on the clean table written from the raw tables; returns the daily trend."""
    out = work_dir(spark, "run")
    clean_path = f"{out}/pm25_clean"
    write_and_read(Stages(spark, folder).clean, clean_path)
    paths = jobs.eda_job(spark, clean_path, out)
    return spark.read.parquet(paths.daily_trend_path)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features job on the hourly table written from the raw tables."""
    out = work_dir(spark, "run")
    hourly_path = f"{out}/pm25_hourly"
    write_and_read(Stages(spark, folder).hourly, hourly_path)
    return spark.read.parquet(jobs.features_job(spark, hourly_path, out))


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Training job on the feature table written from the raw tables; returns the metrics."""
    out = work_dir(spark, "run")
    features_path = f"{out}/features"
    write_and_read(Stages(spark, folder).features, features_path)
    return spark.read.parquet(jobs.train_job(spark, features_path, out).metrics_path)


def score_features(spark: SparkSession, folder: str, model_type: str = "lr") -> DataFrame:
    """Scoring job: the model of ``model_type`` is fitted and saved, then loaded and applied."""
    kind = models.model_kind(model_type)
    fitted = _Fitted(spark, folder, with_forest=(kind == models.FOREST))
    out = work_dir(spark, "run")
    features_path = f"{out}/features"
    write_and_read(fitted.stages.materialized_features, features_path)
    models.save_model(fitted.ridge if kind == models.LINEAR else fitted.forest, f"{out}/models", kind)
    return spark.read.parquet(jobs.score_job(spark, features_path, f"{out}/models", out, model_type))


# ---- streaming ------------------------------------------------------------------------------

def stream_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the landed readings as a stream into a table; returns the table."""
    out = work_dir(spark, "stream_clean")
    paths = streams.StreamPaths(stream_source(folder, "readings"), f"{out}/table", f"{out}/checkpoint")
    streams.run_to_end(streams.start_clean_readings(spark, paths, read_table(spark, folder, "readings").schema))
    return spark.read.parquet(paths.table)


def stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means emitted by the stream once final; run, then restarted with no new data."""
    out = work_dir(spark, "stream_hourly")
    paths = streams.StreamPaths(stream_source(folder, "readings"), f"{out}/table", f"{out}/checkpoint")
    schema = read_table(spark, folder, "readings").schema
    for _ in range(2):
        streams.run_to_end(streams.start_hourly(spark, paths, schema))
    return spark.read.parquet(paths.table)


def live_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table kept by a stream that also takes in late readings; run, then restarted with no new data."""
    out = work_dir(spark, "live_hourly")
    paths = streams.StreamPaths(stream_source(folder, "readings"), out, f"{out}/checkpoint")
    schema = read_table(spark, folder, "readings").schema
    for _ in range(2):
        streams.run_to_end(live.start_live_hourly(spark, paths, schema))
    return live.read_live_hourly(spark, out)


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the polled pages from a stream as JSON documents; returns the landing log."""
    out = work_dir(spark, "landing")
    schema = read_table(spark, folder, "poll_pages").schema
    for _ in range(2):
        streams.run_to_end(landing.start_landing(spark, stream_source(folder, "poll_pages"), schema, f"{out}/raw", f"{out}/log",
                                         f"{out}/checkpoint"))
    return landing.read_landing_log(spark, f"{out}/log")
