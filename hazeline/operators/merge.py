"""Incremental upkeep of the hourly table.

The hourly table is stored partitioned by UTC date with the running sum and
count of each hour next to its mean.  A merge aggregates only the newly
landed readings, reads only the date partitions they touch (partition
pruning), combines sums and counts key by key, and overwrites just those
partitions (dynamic partition overwrite).  Because sums and counts add up,
the merged table equals a full recompute, whatever order data lands in.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.time import calendar_parts

HOURLY_COLUMNS = ("sensor_id", "datetime", "hour", "day_of_week", "month", "pm25", "n")


def hourly_partials(clean: DataFrame) -> DataFrame:
    """Sum and count of clean values per sensor and clock hour, with its date."""
    return (clean
            .groupBy("sensor_id", F.date_trunc("hour", "datetime").alias("datetime"))
            .agg(F.sum("pm25").alias("pm25_sum"), F.count("pm25").alias("n"))
            .withColumn("date", F.to_date("datetime")))


def _finish(partials: DataFrame) -> DataFrame:
    return partials.select(
        "sensor_id", "datetime", *calendar_parts("datetime"),
        (F.col("pm25_sum") / F.col("n")).alias("pm25"), "n", "pm25_sum", "date")


def replace_dates(rows: DataFrame, path: str) -> None:
    """Overwrite the dates that ``rows`` hold; repeating it changes nothing.

    Rebalancing keeps a date in few files, but splits a large one over tasks.
    """
    (rows.hint("rebalance", F.col("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def write_hourly(clean: DataFrame, path: str) -> None:
    """Build the hourly table from scratch, replacing whatever was at ``path``."""
    (_finish(hourly_partials(clean)).hint("rebalance", F.col("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path))


def merged_dates(new: DataFrame, path: str) -> DataFrame:
    """All rows of the dates that new partial sums touch, old and new readings combined."""
    spark = new.sparkSession
    # The calendar bounds the list, and as a plain filter it prunes the scan at any size of landing.
    touched = [r.date for r in new.select("date").distinct().collect()]
    if not _exists(spark, path):
        return _finish(new)
    old = spark.read.parquet(path).where(F.col("date").isin(touched)).select("sensor_id", "datetime", "pm25_sum", "n", "date")
    both = old.unionByName(new)
    return _finish(both.groupBy("sensor_id", "datetime", "date").agg(F.sum("pm25_sum").alias("pm25_sum"), F.sum("n").alias("n")))


def merge_hourly(new_clean: DataFrame, path: str) -> None:
    """Merge newly landed clean readings into the hourly table at ``path``."""
    new = hourly_partials(new_clean).checkpoint(eager=True)
    # Writing to the path being read needs the merged rows materialized first.
    replace_dates(merged_dates(new, path).checkpoint(eager=True), path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


class MergeLog:
    """What was merged into an hourly table, kept in a folder beside it.

    A merge first saves the new rows of its dates, then the names of its files,
    then replaces the dates, then marks itself applied.  A merge that stopped
    before its names were saved never happened; one that stopped later is
    applied again from its saved rows.  So no file counts twice or gets lost.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark, self.table, self.folder = spark, table_path, f"{table_path.rstrip('/')}_merges"

    def _saved(self, part: str) -> DataFrame | None:
        path = f"{self.folder}/{part}"
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def new_files(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` whose ``file_name`` no merge has taken in."""
        known = self._saved("files")
        return files if known is None else files.join(known.select("file_name").distinct(), "file_name", "left_anti")

    def finish(self) -> None:
        """Apply merges that were saved but not completed."""
        begun, applied = self._saved("files"), self._saved("applied")
        if begun is None:
            return
        open_ones = begun.select("merge").distinct()
        if applied is not None:
            open_ones = open_ones.join(applied.select("merge"), "merge", "left_anti")
        for row in open_ones.collect():
            self._apply(row.merge)

    def merge(self, new_clean: DataFrame, files: DataFrame) -> int:
        """Merge the readings of ``files`` into the table; returns their number."""
        new = hourly_partials(new_clean).checkpoint(eager=True)
        merge = f"m{uuid.uuid4().hex}"
        merged_dates(new, self.table).write.parquet(f"{self.folder}/rows/merge={merge}")
        files.select("file_name").distinct().write.parquet(f"{self.folder}/files/merge={merge}")
        self._apply(merge)
        return new.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def _apply(self, merge: str) -> None:
        replace_dates(self.spark.read.parquet(f"{self.folder}/rows/merge={merge}"), self.table)
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/applied/merge={merge}")


def read_hourly(path: str, spark) -> DataFrame:
    return spark.read.parquet(path).select(*HOURLY_COLUMNS)

