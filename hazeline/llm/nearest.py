"""Exact top-k search by inner product with KD-trees.

Vectors are dealt into shards and each shard builds a KD-tree: median splits of
the widest dimension, with a tight box around every node.  A query visits nodes
from the best bound down, the bound being the largest inner product that any
point of the box could reach, and stops when no box can beat its k-th score.
That score starts from what a sample of the vectors already reaches, so every
shard prunes from the first node on.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.vectors import is_finite, matrix

#: Vectors of a shard, queries of a block, vectors of a leaf.
SHARD, QUERIES, LEAF = 40_000, 20_000, 256
#: Vectors that give every query its first bound.
SAMPLE = 2000
#: Below this, sums of products are exact in doubles.
EXACT = float(1 << 53)


class KdTree:
    """Median splits with tight boxes over the rows of a matrix."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        todo = [(np.arange(len(points)), -1)]
        while todo:
            rows, parent = todo.pop()
            own = points[rows]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            node = len(self.rows)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            widest = int(np.argmax(high[-1] - low[-1]))
            if len(rows) <= leaf or high[-1][widest] == low[-1][widest]:
                self.rows.append(rows)
                self.children.append(None)
                continue
            self.rows.append(None)
            self.children.append(None)
            half = len(rows) // 2
            order = np.argpartition(own[:, widest], half)
            todo += [(rows[order[:half]], node), (rows[order[half:]], node)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product of each query with any point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(tree: KdTree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray, least: float, k: int, slack: float) -> list[tuple[float, int]]:
    """The k best ``(score, -id)`` of a shard that reach ``least``; ties go to smaller ids."""
    best: list[tuple[float, int]] = []
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        if -bound + slack < least:
            break
        if (rows := tree.rows[node]) is None:
            for child in tree.children[node]:
                heapq.heappush(waiting, (-bounds[child], child))
            continue
        scores = points[rows] @ query
        for hit in np.flatnonzero(scores >= least):
            found = (scores[hit].item(), -int(ids[rows[hit]]))
            if found[1] == -own:
                continue
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
        if len(best) == k:
            least = max(least, best[0][0])
    return best


def search_shard(k: int):
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("asked").combine_chunks().to_numpy(zero_copy_only=False)
        ids, vectors = table.column("id").to_numpy(), matrix(table.column("vector"))
        points, queries = vectors[~asked], vectors[asked]
        point_ids, query_ids = ids[~asked], ids[asked]
        found: tuple[list, list, list] = ([], [], [])
        if len(points) and len(queries):
            least = table.column("least").to_numpy()[asked]
            tree = KdTree(points)
            reach = float(np.abs(points).max()) * float(np.abs(queries).max()) * points.shape[1]
            exact = reach < EXACT
            slack = 0.0 if exact else reach * 1e-12
            if not exact:  # Rare: whole numbers keep large sums exact.
                points, queries = points.astype(np.int64), queries.astype(np.int64)
            for start in range(0, len(queries), 512):
                bounds = tree.bounds(queries[start : start + 512].astype(np.float64))
                for row in range(start, min(start + 512, len(queries))):
                    own = int(query_ids[row])
                    for score, other in search(tree, points, point_ids, queries[row], own, bounds[row - start], least[row], k, slack):
                        for column, value in zip(found, (own, -other, int(score)), strict=True):
                            column.append(value)
        return pa.table({n: pa.array(v, pa.int64()) for n, v in zip(("query_id", "vec_id", "score"), found, strict=True)})

    return run


def first_bounds(ids: np.ndarray, sample: np.ndarray, k: int):
    """Give each query the k-th score that it reaches in the sample."""

    def run(batches):
        for batch in batches:
            least = np.full(len(batch), -np.inf)
            lengths = batch.column(1).value_lengths().to_numpy()
            fitting = np.flatnonzero(lengths == sample.shape[1]) if len(sample) > k else []
            if len(fitting):
                queries = matrix(batch.column(1).take(pa.array(fitting)))
                scores = queries @ sample.T
                scores[batch.column(0).to_numpy()[fitting][:, None] == ids[None, :]] = -np.inf
                reach = np.abs(queries).max() * np.abs(sample).max() * sample.shape[1]
                least[fitting] = np.partition(scores, -k, axis=1)[:, -k] - (0 if reach < EXACT else reach * 1e-12)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least)], names=["id", "vector", "least"])

    return run


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The k best other vectors of every query: ``query_id, rank, vec_id, score``.

    Components are scaled and rounded down to whole numbers; the score is their
    inner product.  Ties go to the smaller id.  Rows whose vector is null, empty
    or holds null or non-finite components take no part, and vectors are only
    compared with those of their own length.  Ids are unique.
    """
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(is_finite(F.col(vector_column)) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asked"))
    count, asked, length = rows.agg(F.count("*"), F.count_if("asked"), F.mode(F.size("vector"))).first()
    shards, blocks = -(-count // SHARD) or 1, -(-(asked or 0) // QUERIES) or 1
    sample = rows.where(F.size("vector") == (length or 0)).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    known = first_bounds(sample.column("id").to_numpy(), matrix(sample.column("vector")), k)
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asked").select("id", "vector").mapInArrow(known, "id long, vector array<double>, least double")
    queries = queries.select("id", "vector", "least", F.lit(True).alias("asked"), deal(blocks, 1).alias("block")).withColumn("shard", every(shards))
    points = rows.select("id", "vector", F.lit(0.0).alias("least"), F.lit(False).alias("asked"), deal(shards, 2).alias("shard")).withColumn("block", every(blocks))
    found = queries.unionByName(points).withColumn("length", F.size("vector")).groupBy("shard", "block", "length").applyInArrow(search_shard(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
