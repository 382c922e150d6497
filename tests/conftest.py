"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("hazeline-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="hazeline-test-")
