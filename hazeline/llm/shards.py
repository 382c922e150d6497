"""Contiguous shards of equal byte size.

Rows are put in order by ranges, one range per partition.  Every partition sums
the sizes before each of its rows; the totals of the partitions then give the
sums before each partition.  Both together place a row in the whole order, and
equal cuts of that order are the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.session import work_dir

PLACE = "part int, size long, bytes_before long, rows_before long"


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def sums_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and rows before each row of a sorted partition; the size is the last column."""
    part = TaskContext.get().partitionId()
    size = rows = 0
    for batch in batches:
        sizes = batch.column(batch.num_columns - 1).to_numpy()
        ends = np.cumsum(sizes) + size
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:-1], pa.array(np.full(len(sizes), part, np.int32)), pa.array(sizes),
            pa.array(ends - sizes), pa.array(np.arange(rows, rows + len(sizes))),
        ], names=[*batch.schema.names[:-1], "part", "size", "bytes_before", "rows_before"])
        size, rows = int(ends[-1]) if len(ends) else size, rows + len(sizes)


def balanced_shards(rows: DataFrame, size: Column, shards: int = 8, order_by: str = "doc_id") -> DataFrame:
    """Cut rows, ordered by one column, into ``shards`` runs of nearly equal size.

    ``size`` gives the bytes of a row, at least 1.  A row goes to the shard in
    which its middle byte falls, so a shard is off its share by less than its
    largest rows.  Returns all columns of ``rows`` and ``size``, ``shard`` (from
    0) and ``slot``, the row's place in its shard, without gaps; columns of
    these names in ``rows`` are replaced.

    Nulls come first in the order.  Rows equal in ``order_by`` are ordered by a
    hash of all their columns, so many of them do not gather in one task.  A row
    larger than a share leaves other shards small or empty.  An empty table
    gives an empty result.
    """
    spark = rows.sparkSession
    folder = work_dir(spark, "shards")
    rows = rows.withColumn("size", size).drop("shard", "slot")
    row = rows.select(F.struct(*rows.drop("size").columns).alias("row"), F.col("size").cast("long"))
    # The row number tells copies apart.
    order = [F.col("row").getField(order_by), F.xxhash64("row"), F.monotonically_increasing_id()]
    keyed = row.select(*[x.alias(f"key{k}") for k, x in enumerate(order)], "row", "size")
    keys = ["key0", "key1", "key2"]
    sums = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("row", "size").mapInArrow(sums_before, f"row {row.schema['row'].dataType.simpleString()}, {PLACE}")
    sums.write.parquet(f"{folder}/sums")
    sums = spark.read.schema(sums.schema).parquet(f"{folder}/sums")

    # One row per partition, so the running total is small.
    totals = sums.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    placed = sums.join(F.broadcast(before), "part").select(
        "row", "size", (F.col("rows") + F.col("rows_before")).alias("place"),
        F.expr(f"int((2 * (bytes + bytes_before) + size) * {int(shards)} div (2 * total))").alias("shard"),
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("row.*", "size", "shard", (F.col("place") - F.col("first")).alias("slot"))
