"""Removal of passages that appeared before, found by sorting suffixes.

A passage is any string of ``WINDOW`` bytes.  Each byte of a document goes if
some passage that covers it also starts earlier: in a document with a smaller
id, or earlier in the same document.

Sorting every suffix of a corpus in one place cannot scale, so the text is
first cut into shards that cannot share a passage.  Each passage belongs to the
smallest of the hashes of its ``ANCHOR``-byte substrings.  Neighbouring passages
mostly have the same one and travel together as one fragment of the text:

1. Fragments that are equal byte for byte are counted once, first inside each
   batch of documents and then across the corpus.  All but the first are
   repeats as a whole.  This is what absorbs large groups of copies.
2. Anchors that only one fragment has cannot belong to a repeated passage.
3. An anchor with more text than a shard should hold, such as a phrase common to
   many documents, is split by the longest context there is: each of its
   passages is compared alone, by hashes that Spark groups.
4. The other fragments go to shards by anchor.  Each shard sorts its suffixes
   (see ``suffixes``) and marks every passage that is not the first of its kind.
   Shards are sorted in memory, which the third step bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import BYTE_CODES, MIX_A, MIX_B, flat_text, mix, row_blocks, signed
from hazeline.llm.suffixes import suffix_order
from hazeline.session import work_dir

WINDOW = 100
ANCHOR = 32
BLOCK_BYTES = 1 << 19
SHARD_BYTES = 3 << 20
#: Texts whose fragments are held at a time.
AT_ONCE = 2000
#: Text of one anchor that may go to a shard.
ANCHOR_BYTES = 1 << 20
POSITION = np.uint64((1 << 21) - 1)

FRAGMENTS = "anchor long, content long, doc_id long, start long, passages int, repeated boolean"
SPANS = "doc_id long, start long, length long"
PASSAGES = "doc_id long, start long, low long, high long"


def fragments_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first byte and number of passages of every fragment in a block of texts."""
    n = len(data)
    if n < WINDOW:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    hashes = BYTE_CODES[data]
    for step in (1, 2, 4, 8, 16):
        hashes = hashes[:-step] * MIX_A + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
    wide = mix(hashes[:-32] * MIX_B + hashes[32:])
    hashes = mix(hashes)
    # Position in the low bits: the leftmost of equal hashes is the smallest.
    least = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    span = WINDOW - ANCHOR + 1
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    place = (least & POSITION).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)
    long_enough = np.flatnonzero(np.diff(bounds) >= WINDOW)
    np.add.at(inside, bounds[long_enough], 1)
    np.add.at(inside, bounds[long_enough + 1] - WINDOW + 1, -1)
    inside = np.cumsum(inside)[: len(place)] > 0
    fresh = np.ones(len(place) + 1, bool)
    fresh[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(fresh)
    starts, ends = edges[:-1], edges[1:]
    keep = inside[starts]
    starts, passages = starts[keep], (ends - starts)[keep]
    rest = passages + (WINDOW - 1 - 64)
    content = mix(mix(wide[starts] + passages.astype(np.uint64)) * MIX_A + mix(wide[starts + rest // 2]) * MIX_B + wide[starts + rest])
    return hashes[place[starts]], content, starts, passages


def fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of whole texts; among texts held together, equal ones after the first are already marked as repeats."""
    names = [field.split()[0] for field in FRAGMENTS.split(", ")]
    for batch in (b.slice(k, AT_ONCE) for b in batches for k in range(0, len(b), AT_ONCE)):
        batch = batch.take(pc.sort_indices(batch.column(0)))
        ids = batch.column(0).to_numpy()
        data, offsets = flat_text(batch.column(1))
        found = []
        for row, end in row_blocks(offsets, BLOCK_BYTES):
            if end - row > 1 or offsets[end] - offsets[row] <= 2 * BLOCK_BYTES:
                pieces = [(offsets[row], offsets[end], offsets[row : end + 1] - offsets[row])]
            else:  # One long text: slices that overlap by all but one byte of a passage.
                pieces = [(at, stop := min(at + BLOCK_BYTES + WINDOW - 1, offsets[end]), np.array([0, stop - at])) for at in range(offsets[row], offsets[end] - WINDOW + 1, BLOCK_BYTES)]
            for at, stop, bounds in pieces:
                anchor, content, starts, passages = fragments_of(data[at:stop], bounds)
                found.append((anchor, content, starts + at, passages))
        anchor, content, at, passages = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 4
        if not len(anchor):
            continue
        at = at.astype(np.int64)
        row = np.searchsorted(offsets, at, side="right") - 1
        both = anchor ^ (content * MIX_B)
        order = np.argsort(both, kind="stable")
        repeated = np.zeros(len(order), bool)
        repeated[order[1:]] = both[order[1:]] == both[order[:-1]]
        doc, start, passages = ids[row], at - offsets[row], passages.astype(np.int64)
        rest = ~repeated
        spans = merged(doc[repeated], start[repeated], passages[repeated])
        k = len(spans[0])
        # Known repeats need no comparison; their document spreads them over the tasks.
        yield pa.RecordBatch.from_arrays([
            signed(np.concatenate((anchor[rest], mix(spans[0].astype(np.uint64))))),
            signed(np.concatenate((content[rest], np.zeros(k, np.uint64)))),
            pa.array(np.concatenate((doc[rest], spans[0]))), pa.array(np.concatenate((start[rest], spans[1]))),
            pa.array(np.concatenate((passages[rest], spans[2])).astype(np.int32)), pa.array(np.arange(rest.sum() + k) >= rest.sum()),
        ], names=names)


def merged(doc: np.ndarray, start: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join runs of passages that follow each other without a gap; input is in document order."""
    if not len(doc):
        return doc, start, passages
    fresh = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + passages[:-1])))
    first = np.flatnonzero(fresh)
    return doc[first], start[first], np.add.reduceat(passages, first)


def compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From fragments sorted by anchor, content and place, keep repeats and those whose anchor has other content too."""
    held = None
    last_first = None  # Anchor of the first fragment before the held one, if it has the same anchor.
    names = None
    for batch in batches:
        names = batch.schema.names
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        known = batch.column(5).to_numpy(zero_copy_only=False)
        fresh = np.ones(len(anchor), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]) | known[1:] | known[:-1]
        firsts = np.flatnonzero(fresh & ~known)
        if not len(firsts):
            held = None
            yield batch
            continue
        same = anchor[firsts][1:] == anchor[firsts][:-1]
        shared = np.zeros(len(firsts), bool)
        shared[1:] |= same
        shared[:-1] |= same
        shared[0] |= last_first is not None and last_first == anchor[firsts[0]]
        repeated = known | ~fresh
        keep = repeated.copy()
        keep[firsts] = shared
        # The last first fragment waits: the next batch may hold its equal or its neighbour.
        wait = firsts[-1]
        last_first = anchor[firsts[-2]] if len(firsts) > 1 else last_first
        keep[wait] = False
        held = batch.slice(wait, 1)
        out = batch.set_column(5, "repeated", pa.array(repeated)).filter(pa.array(keep))
        if len(out):
            yield out
    if held is not None and last_first is not None and last_first == held.column(0)[0].as_py():
        yield held.rename_columns(names)


def cut_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed fragment of a document."""
    for batch in batches:
        data, offsets = flat_text(batch.column(1))
        lists = batch.column(2)
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        flat = lists.flatten()
        anchor, start, passages = (flat.field(k) for k in range(3))
        row = np.repeat(np.arange(len(batch)), counts)
        begin = offsets[row] + start.to_numpy()
        end = begin + passages.to_numpy() + (WINDOW - 1)
        raw = memoryview(data)
        for k in range(0, len(row), 20_000):
            part = slice(k, k + 20_000)
            yield pa.RecordBatch.from_arrays([anchor[part], batch.column(0).take(pa.array(row[part])), start[part], pa.array([bytes(raw[a:b]) for a, b in zip(begin[part], end[part], strict=True)], pa.binary())], names=["anchor", "doc_id", "start", "bytes"])


def single_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage of the fragments, with 128 bits of hash over all its bytes."""
    for batch in batches:
        for k in range(0, len(batch), 2_000):
            part = batch.slice(k, 2_000)
            data, offsets = flat_bytes(part.column(3))
            count = np.diff(offsets) - (WINDOW - 1)
            row = np.repeat(np.arange(len(part)), count)
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[row] + inside
            low, high = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64)
            for step in range(WINDOW):
                code = BYTE_CODES[data[at + step]]
                low = (low ^ code) * MIX_A
                low ^= low >> np.uint64(31)
                high = (high + code) * MIX_B
                high ^= high >> np.uint64(29)
            yield pa.RecordBatch.from_arrays([part.column(1).take(pa.array(row)), pa.array(part.column(2).to_numpy()[row] + inside), signed(mix(low)), signed(mix(high))], names=["doc_id", "start", "low", "high"])


def repeated_in_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort all suffixes of one shard, whose fragments come in document order, and list the passages seen before."""
    docs, starts, texts, lengths = [], [], [], []
    for batch in batches:
        data, offsets = flat_bytes(batch.column(3))
        size = np.diff(offsets)
        text = np.zeros(len(data) + len(size), np.int16)
        text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data.astype(np.int16) + 1
        docs.append(batch.column(1).to_numpy())
        starts.append(batch.column(2).to_numpy())
        texts.append(text)
        lengths.append(size + 1)
    if not texts:
        return
    text, doc, start = np.concatenate(texts), np.concatenate(docs), np.concatenate(starts)
    begins = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
    seen = np.zeros(len(text), bool)
    first = None
    for at, shares in suffix_order(text, WINDOW):
        group = np.cumsum(shares < WINDOW)
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        least = np.minimum.reduceat(at, heads)
        if first is not None and shares[0] >= WINDOW:
            # The group began in an earlier block: only the smaller of both firsts stays.
            seen[max(first, least[0])] = True
            least[0] = min(first, least[0])
        sizes = np.diff(np.append(heads, len(at)))
        seen[at[at != np.repeat(least, sizes)]] = True
        first = least[-1]
    found = np.flatnonzero(seen)
    row = np.searchsorted(begins, found, side="right") - 1
    d, s, n = merged(doc[row], start[row] + found - begins[row], np.ones(len(found), np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(s), pa.array(n + (WINDOW - 1))], names=["doc_id", "start", "length"])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())  # The cast of a slice may begin at another offset.
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Byte ranges of each document that earlier passages cover: ``doc_id, start, length``, possibly overlapping."""
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    folder = work_dir(spark, "repeats")
    (
        docs.mapInArrow(fragment_rows, FRAGMENTS)
        .repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
        .mapInArrow(compare_sorted, FRAGMENTS)
        .write.parquet(f"{folder}/compared")
    )
    compared = spark.read.schema(FRAGMENTS).parquet(f"{folder}/compared")
    whole = compared.filter("repeated").select("doc_id", "start", (F.col("passages") + (WINDOW - 1)).cast("long").alias("length"))
    open_ones = compared.filter("not repeated")
    by_anchor = open_ones.groupBy("anchor").agg(F.sum(F.col("passages") + WINDOW).alias("size"))
    large = by_anchor.where(F.col("size") > ANCHOR_BYTES).select("anchor")
    large.write.parquet(f"{folder}/large")
    large = spark.read.schema("anchor long").parquet(f"{folder}/large")
    size = open_ones.agg(F.sum(F.col("passages") + WINDOW)).first()[0] or 0

    def with_bytes(fragments: DataFrame) -> DataFrame:
        per_doc = fragments.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "passages")).alias("fragments"))
        return docs.join(per_doc, "doc_id").select("doc_id", "text", "fragments").mapInArrow(cut_fragments, "anchor long, doc_id long, start long, bytes binary")

    found = whole
    if not large.isEmpty():
        with_bytes(open_ones.join(F.broadcast(large), "anchor", "left_semi")).mapInArrow(single_passages, PASSAGES).write.parquet(f"{folder}/passages")
        passages = spark.read.schema(PASSAGES).parquet(f"{folder}/passages")
        place = F.struct("doc_id", "start")
        firsts = passages.groupBy("low", "high").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        found = found.unionByName(passages.join(firsts, ["low", "high"]).where(place != F.col("first")).select("doc_id", "start", F.lit(WINDOW).cast("long").alias("length")))
        open_ones = open_ones.join(F.broadcast(large), "anchor", "left_anti")
    (
        with_bytes(open_ones)
        .repartition(max(1, -(-size // SHARD_BYTES)), "anchor").sortWithinPartitions("doc_id", "start")
        .mapInArrow(repeated_in_shard, SPANS)
        .write.parquet(f"{folder}/sorted")
    )
    return found.unionByName(spark.read.schema(SPANS).parquet(f"{folder}/sorted"))


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed ranges out of each text."""
    for batch in (b.slice(k, AT_ONCE) for b in batches for k in range(0, len(b), AT_ONCE)):
        data, offsets = flat_text(batch.column(1))
        raw = data.tobytes()
        removed, spans, kept = [], [], []
        for row, ranges in enumerate(batch.column(2)):
            at, end = offsets[row], offsets[row + 1]
            parts, runs, gone, stop = [], 0, 0, -1
            for r in sorted((x["start"], x["start"] + x["length"]) for x in ranges.as_py() or ()):
                if r[0] > stop:
                    parts.append(raw[at + max(stop, 0) : at + r[0]])
                    runs += 1
                    gone += r[1] - r[0]
                    stop = r[1]
                elif r[1] > stop:
                    gone += r[1] - stop
                    stop = r[1]
            parts.append(raw[at + max(stop, 0) : end])
            removed.append(gone)
            spans.append(runs)
            kept.append(b"".join(parts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def listed_repeats(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, text, ranges``: every text with the ranges that earlier passages cover."""
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ranges = repeated_spans(documents, id_column, text_column).groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("ranges"))
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take every byte out of each text that an earlier passage covers.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the size of the text
    in UTF-8, the bytes and separate ranges taken out, and the bytes left.  They
    are bytes because a range may begin inside a character.  Null and empty
    texts have no bytes; ids are unique and not null.
    """
    return listed_repeats(documents, id_column, text_column).mapInArrow(cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def digest(kept: DataFrame) -> DataFrame:
    """Replace the bytes left of each document by their SHA-256."""
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the listed ranges, and without the rest of characters that a cut has split."""
    for batch in cut_texts(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x.as_py().decode("utf-8", "ignore") for x in batch.column("kept")], pa.string())], names=["doc_id", "text"])


def repeat_free_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text`` without repeated passages; a character that a cut splits goes as a whole.

    Cutting and decoding are one step, so a task needs one Python worker, not two.
    """
    return listed_repeats(documents, id_column, text_column).mapInArrow(whole_characters, "doc_id long, text string")
