"""hazeline: PM2.5 sensor time series on Spark.

Raw measurements arrive as flat records, backfill envelopes or polled API
pages.  The package turns them into clean readings, hourly means, trend
reports, lag features, chronological train/test splits, fitted regression
models and predictions, in batch or as Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scans
and plans the shuffles.  Sub-packages:

``functions``  column expressions (time parsing, calendar parts, file names)
``sources``    raw tables, JSON documents, Parquet tables, the paged fetcher
``operators``  normalization, cleaning, aggregates, lags, split, models, poll state
``plans``      the jobs (ETL, trends, features, training, scoring, full run)
``streaming``  streaming cleaning, hourly means, landing and polling
"""

__version__ = "0.1.0"
