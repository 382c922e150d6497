"""Exact Jaccard self-join of documents on word n-grams, by vertical partitions.

The global order of n-grams is cut into fragments.  Each fragment is searched for
shared n-grams on its own; later each fragment counts its part of a pair's overlap
on its own, and the parts are summed per pair.

The search has two steps.  First the n-grams are ordered by hash, with those that
a large share of the documents holds last.  Two sets that reach the threshold share
several among the first ones of each, so a set that shares fewer drops out.  Then
all n-grams of the remaining sets are ordered by the number of their holders.  Two
sets that link also share one of the rarest quarter of each, so a phrase in many
documents brings no pairs of documents that have little else in common.

Equal sets are joined as one.  In a large group of near copies not all pairs are
made: every member is first held against one leader, and only members that this
does not connect are held against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import mix
from hazeline.llm.components import connected_components
from hazeline.llm.shingles import shingle_sets
from hazeline.session import work_dir

PERCENT = 75
#: N-grams held by at least this share of the documents come last in the order.
COMMON = 0.0005
#: N-grams that one task searches at a time.
FRAGMENT_SIZE = 500_000
#: Texts whose sets are held at a time.
AT_ONCE = 2000
#: Parts in which the overlap of a pair is counted.
PARTS = 4
#: Rows of numbers that every task may get a copy of.
LOOKUP_ROWS = 500_000
#: Bits of the smallest outline of a set; each n-gram flips one.
OUTLINE = 256
#: N-grams by which two sets agree where their pair is made.
MEETING = 16

#: One more n-gram is searched for each so many of a set, and one more must be shared.
MORE = 20

PACKED = "fragment long, grams binary, times binary, nodes binary, sizes binary, spares binary"
SETS = "doc_id long, n long, low long, high long, outline array<long>"


def outlines(sets: list[np.ndarray]) -> pa.Array:
    """Parity of the n-grams that fall on each bit; the bits double with the size of a set.

    Two sets differ in at least as many n-grams as their outlines differ in bits.
    """
    rows = []
    for s in sets:
        bits = OUTLINE << max(0, (len(s) - 1) // OUTLINE).bit_length()
        parity = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        rows.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit hash of each document's set, and the n-grams common in the batch (without a document)."""
    for batch in filter(len, batches):
        sets = shingle_sets(batch.column(1))
        size = np.array([len(s) for s in sets], np.int64)
        low = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
        high = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
        outline = pa.concat_arrays([outlines(sets[k : k + AT_ONCE]) for k in range(0, len(sets), AT_ONCE)])
        every = np.concatenate(sets)
        del sets
        every.sort()
        heads = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, np.int64)
        counts = np.diff(np.append(heads, len(every)))
        often = counts >= max(4, COMMON / 2 * len(batch))
        k = int(often.sum())
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([batch.column(0), pa.nulls(k, pa.int64())]), pa.array(np.concatenate((size, counts[often]))),
            pa.array(np.concatenate((low, every[heads[often]])).view(np.int64)), pa.array(np.concatenate((high, np.zeros(k, np.uint64))).view(np.int64)),
            pa.concat_arrays([outline, pa.nulls(k, pa.list_(pa.int64()))]),
        ], names=["doc_id", "n", "low", "high", "outline"])


def pack_ngrams(common: np.ndarray, fragments: int, whole: bool):
    """Rows of packed n-grams, one for each batch and fragment that has some; each distinct set comes once.

    Two sets that link share n-grams among the first ``n - need + 1`` of each.
    Each of ``spare`` more n-grams adds one to the number that they share there.
    With ``whole``, a set sends all but its common n-grams, and ``spare`` tells
    how many of those sent can still be left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, AT_ONCE) for b in batches for k in range(0, len(b), AT_ONCE)):
            grams, about, seen = [], [], set()
            for s in shingle_sets(batch.column(1)):
                node, n = int(s.sum(dtype=np.uint64)), len(s)
                if not n or node in seen:
                    continue
                seen.add(node)
                need, late = -(-PERCENT * n // 100), 0
                if len(common):
                    place = np.minimum(np.searchsorted(common, s), len(common) - 1)
                    last = common[place] == s
                    late = int(last.sum())
                    s = np.concatenate((s[~last], s[last]))
                spare = max(0, need - 1 - late) if whole else n // MORE
                grams.append(s[: n - need + 1 + spare])
                about.append((node, n, spare))
            if not grams:
                continue
            flat = np.concatenate(grams)
            owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
            nodes, sizes, spares = (np.array(x, kind) for x, kind in zip(zip(*about, strict=True), (np.uint64, np.int32, np.int32), strict=True))
            fragment = (flat >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
            order = np.argsort(fragment, kind="stable")
            filled, starts = np.unique(fragment[order], return_index=True)
            rows = []
            for part in np.split(order, starts[1:]):
                held, times = np.unique(owner[part], return_counts=True)
                rows.append([x.tobytes() for x in (flat[part], times.astype(np.int32), nodes[held], sizes[held], spares[held])])
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int64)), *(pa.array(c, pa.binary()) for c in zip(*rows, strict=True))], names=["fragment", "grams", "times", "nodes", "sizes", "spares"])

    return run


def shared_ngrams(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """The n-grams of a fragment that sets of matching sizes share, in order: n-gram, set, its size and what it can spare."""
    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for k in range(len(batch)):
            grams, times, *about = (np.frombuffer(batch.column(c)[k].as_py(), kind) for c, kind in enumerate((np.uint64, np.int32, np.uint64, np.int32, np.int32), 1))
            parts.append((grams, *(np.repeat(x, times) for x in about)))
    if not parts:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    grams, nodes, sizes, spares = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    # Most n-grams have one holder; they go before the costly sort.
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    grams, nodes, sizes, spares = grams[order], nodes[order], sizes[order].astype(np.int64), spares[order].astype(np.int64)
    order = np.lexsort((nodes, sizes, grams))
    grams, nodes, sizes, spares = grams[order], nodes[order], sizes[order], spares[order]
    # Batches may repeat a set.
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1])
    grams, nodes, sizes, spares = grams[fresh], nodes[fresh], sizes[fresh], spares[fresh]
    pair = (grams[1:] == grams[:-1]) & (100 * sizes[:-1] >= PERCENT * sizes[1:])
    keep = np.zeros(len(grams), bool)
    keep[1:] |= pair
    keep[:-1] |= pair
    return grams[keep], nodes[keep], sizes[keep], spares[keep]


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams of a fragment each set shares."""
    _, nodes, _, _ = shared_ngrams(batches)
    nodes, counts = np.unique(nodes, return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(counts.astype(np.int64))], names=["low", "shared"])


def shared_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The holders of each shared n-gram; one n-gram stands for all ``alike`` that have the same holders."""
    grams, nodes, _, spares = shared_ngrams(batches)
    if not len(grams):
        return
    heads = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    holders = np.diff(np.append(heads, len(grams)))
    _, first, alike = np.unique(np.add.reduceat(mix(nodes), heads), return_index=True, return_counts=True)
    stands_for = np.zeros(len(heads), np.int64)
    stands_for[first] = alike
    alike = np.repeat(stands_for, holders)
    keep = alike > 0
    columns = (grams.view(np.int64), nodes.view(np.int64), np.repeat(holders, holders), alike, spares)
    yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], names=["gram", "low", "holders", "alike", "spare"])


def split_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set in parts of the global order."""
    for batch in (b.slice(k, AT_ONCE) for b in batches for k in range(0, len(b), AT_ONCE)):
        sets = shingle_sets(batch.column(1))
        cuts = [np.searchsorted(s, np.arange(1, PARTS, dtype=np.uint64) << np.uint64(62)) for s in sets]
        parts = [p for s, c in zip(sets, cuts, strict=True) for p in np.split(s, c)]
        offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(np.repeat(np.arange(len(sets)), PARTS))), pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(sets))),
            pa.array(np.repeat([len(s) for s in sets], PARTS).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))),
        ], names=["id", "part", "n", "grams"])


def may_link(n: str, outline: str, other_n: str, other_outline: str) -> Column:
    """False for sets that differ too much in size, or whose outlines differ in too many bits, to reach the threshold."""
    sizes = 100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n)
    xor = lambda x, y: x.bitwiseXOR(y)

    def halved(outline: Column, other: Column) -> Column:
        # Folding an outline gives that of half the bits; sets of matching sizes are one fold apart at most.
        half = (F.size(outline) / 2).cast("int")
        return F.when(F.size(outline) > F.size(other), F.zip_with(F.slice(outline, 1, half), F.slice(outline, half + 1, half), xor)).otherwise(outline)

    first, second = F.col(outline), F.col(other_outline)
    differ = F.aggregate(F.zip_with(halved(first, second), halved(second, first), xor), F.lit(0), lambda total, x: total + F.bit_count(x))
    return sizes & ((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(n) + F.col(other_n)))


def lookup(table: DataFrame) -> DataFrame:
    """Send a table to every task if it is small enough; else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= LOOKUP_ROWS else table


def pairs_apart(placed: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that share an n-gram, may link and are not connected yet, from ``gram, id, n, component, outline, meeting``.

    Near copies share many n-grams.  ``meeting`` holds the smallest ones of a set,
    and a pair is made only at the smallest that both have there.  Sets without one
    in common there may come up at several n-grams.
    """
    other = placed.select(*(F.col(c).alias(f"{c}_b") for c in placed.columns))
    first = F.array_min(F.array_intersect("meeting", "meeting_b"))
    # All conditions are part of the join, so pairs that cannot link are never made.
    near = (
        (F.col("gram") == F.col("gram_b")) & (F.col("id") < F.col("id_b")) & (F.col("component") != F.col("component_b"))
        & may_link("n", "outline", "n_b", "outline_b") & (F.coalesce(first, "gram") == F.col("gram"))
    )
    return placed.join(other, near).select(F.col("id").alias("a"), F.col("id_b").alias("b"))


def links_among(pairs: DataFrame, sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a, b`` whose overlap, summed over all parts, reaches the threshold.

    Only pairs whose outlines do not already rule that out have their n-grams
    compared.
    """
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs")
    for side in ("a", "b"):
        pairs = sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("outline").alias(f"outline_{side}")).join(lookup(pairs), side)
    pairs.where(may_link("n_a", "outline_a", "n_b", "outline_b")).select("a", "b").write.parquet(f"{folder}/near")
    near = spark.read.schema("a long, b long").parquet(f"{folder}/near")
    wanted = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    parts = docs.join(lookup(wanted), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(split_sets, "id long, part int, n long, grams array<long>")
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.schema(parts.schema).parquet(f"{folder}/parts")
    left = parts.select(F.col("id").alias("a"), "part", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = parts.select(F.col("id").alias("b"), "part", F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    overlap = (
        near.join(left, "a").join(right, ["b", "part"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
        .groupBy("a", "b").agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"), F.sum("shared").alias("shared"))
    )
    links = overlap.where(100 * F.col("shared") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")
    links.write.parquet(f"{folder}/links")
    return spark.read.schema("a long, b long").parquet(f"{folder}/links")


def near_duplicate_classes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose word 5-gram sets have a Jaccard similarity of 0.75 or more.

    Returns one row per document: ``doc_id, n_shingles, component_id``, the last
    being the smallest id that links reach.  A text of fewer than five words is
    one n-gram; a text without words, or null, has none and links with nothing.
    Ids are unique and not null.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    folder = work_dir(spark, "ngram-join")

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    described = saved(docs.mapInArrow(describe_sets, SETS), "sets")
    sets = described.where("doc_id is not null")
    count, total = sets.agg(F.count("*"), F.sum("n")).first()
    # At most 2 / COMMON times the mean set size, whatever the number of documents.
    common = described.where("doc_id is null").groupBy("low").agg(F.sum("n").alias("n")).where(F.col("n") >= max(8, COMMON / 2 * count))
    common = np.sort(np.array([r.low for r in common.select("low").toLocalIterator()], np.int64).view(np.uint64))
    classes = sets.where("n > 0").groupBy("low", "high", "n").agg(F.min("doc_id").alias("id"))

    def fragments_of(rows: DataFrame, ngrams: int, whole: bool) -> DataFrame:
        fragments = max(1, ngrams // FRAGMENT_SIZE)
        return rows.mapInArrow(pack_ngrams(common, fragments, whole), PACKED).repartition(fragments, "fragment")

    # Sets that share too few n-grams to link with any other drop out here.
    shared = fragments_of(docs, total or 0, whole=False).mapInArrow(count_shared, "low long, shared long").groupBy("low").agg(F.sum("shared").alias("shared"))
    enough = F.col("shared") > F.floor(F.ceil(F.col("n") * PERCENT / 100) / MORE)
    chosen = saved(classes.join(shared, "low").where(enough).select("id", "low", "n"), "chosen")
    # All n-grams of the others are ordered by the number of their holders; each set keeps its rarest.
    texts = docs.join(lookup(chosen.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi").select("doc_id", "text")
    spread = fragments_of(texts, chosen.agg(F.sum("n")).first()[0] or 0, whole=True).mapInArrow(shared_holders, "gram long, low long, holders long, alike long, spare long")
    passed = F.sum("alike").over(Window.partitionBy("low").orderBy(F.desc("holders"), "gram").rowsBetween(Window.unboundedPreceding, 0))
    holders = saved(spread.withColumn("passed", passed).where("passed > spare").join(chosen, "low").select("gram", "id", "n", "holders"), "holders")
    leaders = holders.groupBy("gram").agg(F.min(F.struct("id", "n")).alias("leader"))
    fits = lambda m, n: 100 * F.least(m, n) >= PERCENT * F.greatest(m, n)
    led = holders.join(leaders, "gram").where((F.col("id") > F.col("leader.id")) & fits(F.col("n"), F.col("leader.n")))
    # A set is held against the leader that it shares most n-grams with, and against that of its most common n-gram:
    # in a large group of near copies, nearly all members have the latter in common.
    shares = led.groupBy("id", F.col("leader.id").alias("leader")).agg(F.count("*").alias("grams"), F.max("holders").alias("holders"))
    best = lambda measure: F.max_by("leader", F.struct(measure, -F.col("leader")))
    stars = shares.groupBy("id").agg(F.array_distinct(F.array(best("grams"), best("holders"))).alias("leaders")).select(F.explode("leaders").alias("a"), F.col("id").alias("b"))
    found = links_among(stars, sets, docs, f"{folder}/stars")
    known = connected_components(found)

    placed = holders.join(known, "id", "left").select("gram", "id", "n", F.coalesce("component", "id").alias("component"))
    # Only n-grams whose holders are not yet all connected.
    apart = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    placed = saved(placed.join(apart, "gram", "left_semi"), "apart")
    meeting = placed.groupBy("id").agg(F.slice(F.array_sort(F.collect_list("gram")), 1, MEETING).alias("meeting"))
    placed = saved(sets.select(F.col("doc_id").alias("id"), "outline").join(lookup(placed), "id").join(meeting, "id"), "outlined")
    rest = pairs_apart(placed).distinct().join(spark.read.parquet(f"{folder}/stars/pairs"), ["a", "b"], "left_anti")
    more = links_among(rest, sets, docs, f"{folder}/rest")
    reached = connected_components(found.unionByName(more)) if more.take(1) else known

    first = classes.join(reached, "id", "left").select("low", "high", "n", F.coalesce("component", "id").alias("component_id"))
    return sets.join(first, ["low", "high", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
