"""Near-duplicate vectors by an exact range join in metric space.

On the unit sphere, a cosine of at least ``COSINE`` is a distance of at most
``RADIUS``.  Pivots cut the vectors of a label into cells, each vector living with
its nearest pivot.  By the triangle inequality, a neighbour of ``x`` can live with
pivot ``p`` only if ``p`` is at most two radii farther from ``x`` than the pivot of
``x``; only to such cells is ``x`` copied.  Cells are then joined alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.components import connected_components
from hazeline.llm.vectors import is_finite, matrix
from hazeline.session import work_dir

COSINE = 0.98
#: Slightly above the distance that belongs to the cosine, against rounding.
RADIUS = float(np.sqrt(2 - 2 * COSINE)) + 1e-9
#: Vectors for each pivot, and pivots at most.
CELL, PIVOTS = 4000, 4096
#: Vectors that a task compares with as many others.
CHUNK = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def assign_cells(pivots: dict[tuple[int, int], np.ndarray]):
    """One row for each cell that a vector must be in; ``home`` marks its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy()
            length = batch.column(2).value_lengths().to_numpy()
            rows, cells, home = [], [], []
            for key in set(zip(label.tolist(), length.tolist(), strict=True)):
                own = np.flatnonzero((label == key[0]) & (length == key[1]))
                centres = pivots.get(key)
                if centres is None:
                    rows.append(own)
                    cells.append(np.zeros(len(own), np.int64))
                    home.append(np.ones(len(own), bool))
                    continue
                for start in range(0, len(own), 1024):
                    part = own[start : start + 1024]
                    away = np.sqrt(np.maximum(0, 2 - 2 * unit(matrix(batch.column(2).take(pa.array(part)))) @ centres.T))
                    nearest = away.argmin(axis=1)
                    near = away <= away.min(axis=1, keepdims=True) + 2 * RADIUS
                    # A pair across two cells is looked for in the one with the smaller number.
                    near &= np.arange(len(centres))[None, :] <= nearest[:, None]
                    row, cell = np.nonzero(near)
                    rows.append(part[row])
                    cells.append(cell)
                    home.append(cell == nearest[row])
            picked = pa.array(np.concatenate(rows)) if rows else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(picked) for k in range(4)), pa.array(np.concatenate(cells) if rows else [], pa.int64()), pa.array(np.concatenate(home) if rows else [], pa.bool_())], names=["id", "label", "vector", "copies", "cell", "home"])

    return run


def join_chunks(table: pa.Table) -> pa.Table:
    """Links within a cell: for each vector, the number of others and the smallest id of its group here."""
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    home = table.column("home").combine_chunks().to_numpy(zero_copy_only=False)
    chunk = table.column("chunk").to_numpy()
    first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
    points = unit(matrix(table.column("vector")))
    links = np.zeros(len(ids), np.int64)
    rank = np.argsort(np.argsort(ids))
    group = rank.copy()
    pairs = []
    left = np.flatnonzero(chunk == first)
    right = np.flatnonzero(chunk == second)
    for start in range(0, len(left), 512):
        part = left[start : start + 512]
        near = points[part] @ points[right].T >= COSINE
        near &= home[part][:, None] | home[right][None, :]
        near &= (part[:, None] < right[None, :]) if first == second else True
        a, b = np.nonzero(near)
        a, b = part[a], right[b]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        # Keep only links that still connect something.
        while len(a) and (group[a] != group[b]).any():
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, a, low)
            np.minimum.at(group, b, low)
        pairs.append((a, b))
    moved = True
    while moved:
        before = group.copy()
        for a, b in pairs:
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, a, low)
            np.minimum.at(group, b, low)
        moved = (group != before).any()
    hit = links > 0
    return pa.table({"id": pa.array(ids[hit]), "links": pa.array(links[hit]), "root": pa.array(np.sort(ids)[group[hit]])})


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.98: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks it.  Vectors that are null,
    empty, all zero or hold null or non-finite components, and those without a
    label, link with nothing.  Vectors of different lengths never link.  Labels
    are whole numbers, ids unique.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "metric-join")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.transform(vector_column, lambda x: x.cast("double")).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & is_finite(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))
    # Equal vectors are joined as one that counts as many.
    usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "label", "vector", "copies").write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("id long, label long, vector array<double>, copies long").parquet(f"{folder}/distinct")
    count = distinct.count()
    share = min(1 / CELL, PIVOTS / max(1, count))
    chosen = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("label", "vector").limit(2 * PIVOTS).toArrow()
    pivots: dict[tuple[int, int], list] = {}
    for label, vector in zip(chosen.column(0).to_pylist(), chosen.column(1).to_pylist(), strict=True):
        pivots.setdefault((label, len(vector)), []).append(vector)
    centres = {key: unit(np.array(v)) for key, v in pivots.items() if len(v) > 1}
    placed = distinct.mapInArrow(assign_cells(centres), "id long, label long, vector array<double>, copies long, cell long, home boolean").withColumn("length", F.size("vector"))
    placed.write.parquet(f"{folder}/cells")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/cells")
    # A large cell is compared chunk by chunk, so no task holds more than two chunks.
    sizes = placed.groupBy("label", "length", "cell").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    dealt = placed.join(sizes, ["label", "length", "cell"]).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    dealt = dealt.withColumn("first", F.least("chunk", "other")).withColumn("second", F.greatest("chunk", "other"))
    dealt.groupBy("label", "length", "cell", "first", "second").applyInArrow(join_chunks, "id long, links long, root long").write.parquet(f"{folder}/links")
    found = spark.read.schema("id long, links long, root long").parquet(f"{folder}/links")
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(reached, "id", "left")
    groups = groups.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")).where("n_links > 0")
    linked = usable.join(groups, ["label", "vector"]).select("id", "n_links", "component_id")
    joined = rows.select("id").join(linked, "id", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
