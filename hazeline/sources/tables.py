"""Columnar tables: reading the landed raw tables and writing job outputs.

The raw layers also exist as Parquet tables with the declared schemas of
``hazeline.schemas``: ``readings`` (flat records with their source file),
``envelopes`` (backfill documents), ``poll_pages`` (polled API pages),
``fetch_requests`` and ``poll_cursors``.  Outputs are unpartitioned Parquet
datasets replaced as a whole on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(folder: str, name: str) -> str:
    """Where a file stream finds the files of a table, be it one file or a folder of them.

    The braces make the path a pattern: Spark takes a single file as the source
    of a stream only if a pattern names it.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; later selects prune its columns."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, sort_within=None) -> None:
    """Replace the dataset at ``path`` with ``df``.

    The overwrite commits through Spark's output committer, so a task retried
    after an executor loss never leaves partial or doubled files.  An optional
    ``sortWithinPartitions`` keeps files sorted on their keys, which tightens
    Parquet min/max statistics for later filters, without a global sort.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str, sort_within=None) -> DataFrame:
    """Write ``df`` as a replaced Parquet dataset and scan it back."""
    write_table(df, path, sort_within)
    return df.sparkSession.read.parquet(path)
