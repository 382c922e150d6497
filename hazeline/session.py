"""Session settings and shared work folders.

The caller owns the SparkSession.  Jobs only pin the session time zone to
UTC, because every calendar part (hour, weekday, ISO week) is defined in UTC,
and take scratch and output folders below the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without either gets a fresh local folder; a
    cluster session without a shared folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hazeline-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    The folder is not created here; Spark writers create it on first write.
    """
    return f"{checkpoint_root(spark)}/hazeline/{name}-{uuid.uuid4().hex[:12]}"
