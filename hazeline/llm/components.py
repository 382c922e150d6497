"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked node can reach: ``id, component``.

    ``links`` has long columns ``a`` and ``b``.  Nodes without a link do not
    appear.  Each round hangs every node's larger neighbours, then its smaller
    ones, below the smallest node in sight, until nothing moves.  The rounds grow
    with the logarithm of the longest chain, and each is written to the shared
    checkpoint folder, so lineage stays short.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(100):
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.countDistinct("a")).first()
        # Every node hangs below one other, and nothing moved.
        if mark == before or mark[0] == 0:
            break
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select("b", "least").where("b <> least")
        edges = down.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))).distinct()
    else:
        raise RuntimeError("the links are not connected after 100 rounds")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(roots.withColumn("component", F.col("id")))
