"""Packing documents into training sequences of one length.

Pieces are packed by best fit, the longest first, in every partition alone.
Sequences that are nearly full are done.  The others become items themselves:
they are gathered into ever fewer partitions and packed again, until one
partition is left or a round no longer saves a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.encoding import text_encoder
from hazeline.session import work_dir

LENGTH = 4096
#: A sequence with at most this many free tokens is done.
NEARLY_FULL = 8
#: Items that one task packs at a time.
ITEMS = 50_000
TEXTS_AT_ONCE = 400

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = f"size int, pieces array<struct<{', '.join(x.replace(' ', ': ', 1) for x in PIECE.split(', '))}>>"


def cut_pieces(tokenizer: str, end_id: int, length: int):
    """Encode whole texts and cut those above ``length`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                ids, offsets = encoder.encode(batch.column(1)[k : k + TEXTS_AT_ONCE].to_pylist())
                ids = np.insert(ids, offsets[1:], np.uint32(end_id)).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                count = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = piece * length
                size = np.minimum(length, sizes[row] - start)
                at = 4 * (offsets[row] + start)
                raw = memoryview(ids.tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + k)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                    pa.array([zlib.crc32(raw[a : a + 4 * n]) for a, n in zip(at, size, strict=True)], pa.int64()),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """Bin of each item, the longest items placed first, each where it leaves the least room."""
    bins = np.empty(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0  # Bit r is set if some bin has exactly r tokens left.
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen = length, count
            count += 1
        bins[item] = chosen
        left -= size
        if left:
            room[left].append(chosen)
            open_rooms |= 1 << left
    return bins


def pack_partition(length: int):
    """Merge items of ``size, pieces`` into fuller ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            items = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held.clear()
            size = items.column(0).to_numpy()
            bins = best_fit(size, length)
            order = np.argsort(bins, kind="stable")
            heads = np.flatnonzero(np.concatenate(([True], np.diff(bins[order]) > 0)))
            lists = items.column(1).take(pa.array(order))
            counts = np.add.reduceat(lists.value_lengths().to_numpy(), heads)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(size[order], heads).astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), lists.flatten())], names=["size", "pieces"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 4 * ITEMS:
                yield from packed()
        if sum(map(len, held)):
            yield from packed()

    return run


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put all documents into sequences of at most ``length`` token ids.

    Each document ends with ``end_id``; null texts count as empty.  Documents
    above ``length`` are cut into pieces of that length and a rest.  Returns one
    row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "packing")
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs.mapInArrow(cut_pieces(tokenizer, end_id, length), PIECE).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(PIECE).parquet(f"{folder}/pieces")
    done = F.col("size") >= length - NEARLY_FULL
    items = pieces.select(F.col("length").cast("int").alias("size"), F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("pieces"))
    full = [items.where(done)]
    items = items.where(~done)
    count = items.count()
    turn = 0
    while True:
        tasks = -(-count // ITEMS) or 1
        items.repartition(tasks, F.xxhash64("pieces")).mapInArrow(pack_partition(length), BINS).write.parquet(f"{folder}/{turn}")
        packed = spark.read.schema(BINS).parquet(f"{folder}/{turn}")
        items = packed.where(~done)
        left = items.count()
        if tasks == 1 or left == 0 or left >= 0.98 * count:
            full.append(packed)
            break
        full.append(packed.where(done))
        count, turn = left, turn + 1
    sequences = full[0]
    for part in full[1:]:
        sequences = sequences.unionByName(part)
    placed = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), F.expr("""
        aggregate(pieces, struct(0L AS place, cast(array() AS array<long>) AS places),
                  (s, p) -> struct(s.place + p.length AS place, array_append(s.places, s.place) AS places)).places""").alias("offsets"), "pieces")
    each = placed.select("sequence_id", F.explode(F.arrays_zip("pieces", "offsets")).alias("x"))
    return each.select("x.pieces.*", "sequence_id", F.col("x.offsets").alias("offset"))
