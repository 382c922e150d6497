"""Balanced shards against running sums in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from hazeline.llm.shards import balanced_shards, text_size


def dealt(rows, shards):
    """Shard and slot of rows given as (key, size) in order."""
    total, before, found, slots = sum(s for _, s in rows), 0, [], [0] * shards
    for key, size in rows:
        shard = (2 * before + size) * shards // (2 * total)
        found.append((key, size, shard, slots[shard]))
        slots[shard] += 1
        before += size
    return found


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_equal_running_sums(spark, shards):
    dice = random.Random(shards)
    rows = [(k, None if k % 7 == 0 else "é" * dice.choice([0, 1, 5, 400])) for k in range(500)]
    dice.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = [(r.doc_id, r.size, r.shard, r.slot) for r in balanced_shards(table, text_size(), shards).orderBy("doc_id").collect()]
    assert found == dealt([(k, len((t or "").encode()) + 1) for k, t in sorted(rows)], shards)
    share = sum(f[1] for f in found) / shards
    assert all(abs(sum(f[1] for f in found if f[2] == k) - share) <= 801 for k in range(shards))


def test_copies_nulls_and_clashing_columns(spark):
    rows = [(7, "same", 1, 2, 3)] * 300 + [(None, None, None, None, None)] * 100
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int, part int, first int").repartition(6)
    found = balanced_shards(table, text_size(), 4)
    assert found.columns == ["doc_id", "text", "part", "first", "size", "shard", "slot"]
    kept = found.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert sum(r.n for r in kept) == 400 and all(r.n == r.slots == r.last + 1 for r in kept)
    assert max(r.n for r in found.groupBy("shard").agg(F.sum("size").alias("n")).collect()) <= 400 + 5
    assert {r.shard for r in found.where("doc_id is null").collect()} == {0}
    assert balanced_shards(table.limit(0), text_size()).count() == 0
