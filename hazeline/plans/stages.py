"""Lazily composed stages over the landed raw tables of one data folder.

``Stages(spark, folder)`` reads ``readings``, ``envelopes`` and ``poll_pages``
from ``folder`` and exposes each processing stage as a DataFrame built on the
previous one.  Nothing runs until an action; Catalyst then prunes every scan
to the columns the stage uses.  Stages that feed several actions (model
fitting and evaluation) are materialized once with a reliable checkpoint in
the cluster's shared checkpoint folder, which also cuts their lineage so a
lost executor recomputes from the checkpoint instead of from the raw scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import aggregates, cleaning, features, normalize
from hazeline.session import checkpoint_root, use_utc
from hazeline.sources.tables import read_table


class Stages:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def envelopes(self) -> DataFrame:
        return self.table("envelopes")

    @property
    def pages(self) -> DataFrame:
        return self.table("poll_pages")

    @property
    def union(self) -> DataFrame:
        return normalize.union_sources(self.readings, self.envelopes, self.pages)

    @property
    def clean(self) -> DataFrame:
        return cleaning.clean_readings(self.union)

    @property
    def hourly(self) -> DataFrame:
        return aggregates.hourly_mean(self.clean)

    @property
    def features(self) -> DataFrame:
        return features.feature_table(self.hourly)

    @cached_property
    def materialized_features(self) -> DataFrame:
        """The feature table, computed once and checkpointed.

        The hourly means are kept first: they tell how many rows there will
        be, and with that into how many parts to deal them.
        """
        hourly = materialize(self.hourly)
        return materialize(features.spread_for_fitting(features.feature_table(hourly), hourly.count()))

    @cached_property
    def cutoff(self) -> features.Cutoff:
        return features.checked_cutoff(self.materialized_features)

    @property
    def split(self) -> DataFrame:
        return features.time_split(self.materialized_features, self.cutoff)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
