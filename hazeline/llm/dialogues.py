"""Repair of conversations with blank, repeated, cut-off, missing or mislabelled turns.

A repaired conversation has an optional system turn, then user and assistant in
turn.  Every turn can be kept, given another role or deleted, and empty turns can
be inserted.  The edits span a lattice: a node is a number of turns dealt with and
the role written last, an arc is an edit with a whole-number cost.  The cheapest
repair is a shortest path, found by an auction: a path grows along the arc that is
cheapest at current prices, and where that arc costs more than its node's price,
the price rises and the path shrinks by a node.  Once prices have settled, the
arcs that exactly account for them are those of shortest paths, and the path with
the least letters is traced along them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.session import work_dir

WHITE = " \t\n\x0b\f\r"
#: Place of turns without a number: before all others.
UNPLACED = -(1 << 63)

# A turn's code is the number of its role's initial in "sua" (3: another), plus 4 times its fault.
CUT_OFF, BLANK, REPEATED = 1, 2, 3
#: Roles that may follow: nothing yet, system, user, assistant (0 to 3), by initial.
FOLLOW = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
#: Role that an edit writes after each of them.
WRITTEN = (2, 2, 3, 2)
DELETE, INSERT, RELABEL, UNFINISHED = 3, 2, 2, 1
#: Turns between the nodes from which auctions start.
STRIDE = 8
#: Conversations up to this length are remembered, as many are alike.
SHORT = 40

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def edits(code: int | None, last: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn, or at the end, after a role: letter, cost, turns dealt with, role then written last."""
    found = [("I", INSERT, 0, WRITTEN[last])]
    if code is not None:
        found.append(("D", DELETE, 1, last))
        initial, fault = code % 4, code // 4
        if fault < BLANK:
            if initial in FOLLOW[last]:
                found.append(("K", UNFINISHED * fault, 1, FOLLOW[last][initial]))
            found.append(("R", RELABEL + UNFINISHED * fault, 1, WRITTEN[last]))
    return sorted(found)


EDITS = [[edits(code, last) for last in range(4)] for code in [*range(16), None]]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones, that with the least letters."""
    end = len(codes)
    rows = [EDITS[code] for code in codes] + [EDITS[-1]]
    price = [0] * (4 * end + 4)
    settled = bytearray(4 * end + 4)
    settled[4 * end] = settled[4 * end + 3] = 1  # Nothing written, or an assistant last.

    def auction(node: int) -> None:
        path = [node]
        while not settled[node := path[-1]]:
            turn, last = divmod(node, 4)
            offer, best = min((cost + price[4 * (turn + step) + role], 4 * (turn + step) + role) for _, cost, step, role in rows[turn][last])
            if price[node] < offer:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            settled[node] = 1

    # Starting near the end keeps paths short: they stop where prices have settled.
    for turn in range(end, -1, -STRIDE):
        for last in range(4):
            auction(4 * turn + last)
    auction(0)
    node, letters = 0, []
    while node not in (4 * end, 4 * end + 3):
        turn, last = divmod(node, 4)
        for letter, cost, step, role in rows[turn][last]:
            after = 4 * (turn + step) + role
            auction(after)
            if price[node] == cost + price[after]:
                letters.append(letter)
                node = after
                break
    return price[0], "".join(letters)


def diagnose(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """Blank, repeated and cut-off turns, neighbours whose roles may not follow each other, and the cheapest repair."""
    code = np.frombuffer(codes, np.uint8)
    faults = np.bincount(code // 4, minlength=4)
    pairs = code[:-1] % 4 * 4 + code[1:] % 4
    legal = np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
    return int(faults[BLANK]), int(faults[REPEATED]), int(faults[CUT_OFF]), int((~legal).sum()), *cheapest_edits(codes)


diagnose_short = lru_cache(maxsize=100_000)(diagnose)


def runs(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last row of each run of equal ids."""
    cuts = np.flatnonzero(np.diff(ids)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True) if len(ids) else ()


def plan_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan of each conversation from its sorted turns; one byte is held per turn."""
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
    done: list[tuple] = []
    current, codes, low, high, places = None, bytearray(), None, None, 0

    def finish() -> None:
        if current is not None:
            found = (diagnose_short if len(codes) <= SHORT else diagnose)(bytes(codes))
            done.append((current, high - low + 1 - places if places else 0, *found))

    def table() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), schema.types, strict=True)], schema=schema)
        done.clear()
        return batch

    for batch in batches:
        ids, at, code, count, seen = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        # Of equal turns at one place only the first can be new.
        every = np.repeat(code, count)
        first = np.zeros(len(every), bool)
        ends = np.cumsum(count)
        first[ends - count] = ~seen
        every = np.where(first | (every // 4 == BLANK), every, every % 4 + 4 * REPEATED).astype(np.uint8)
        for a, b in runs(ids):
            if ids[a] != current:
                finish()
                current, codes, low, high, places = int(ids[a]), bytearray(), None, None, 0
            codes += every[ends[a] - count[a] : ends[b - 1]].tobytes()
            placed = at[a:b][at[a:b] != UNPLACED]
            if len(placed):
                places += int((np.diff(placed) > 0).sum()) + (placed[0] != high)
                low, high = int(placed[0]) if low is None else low, int(placed[-1])
        if done:
            yield table()
    finish()
    if done:
        yield table()


def repair_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply plans to turns; the plan of a conversation comes before its turns."""
    conversation, audit, at, place, before = None, "", 0, 0, ""
    out: list[tuple] = []

    def write(edit: str, role: str | None = None, text: str = "") -> None:
        nonlocal place, before
        role = role if edit == "K" else "assistant" if before == "u" else "user"
        out.append((conversation, place, edit, role, text))
        place, before = place + 1, role[:1]

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            write("I")
            at += 1

    for batch in batches:
        for number, plan, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if plan is not None:
                insert()
                conversation, audit, at, place, before = number, plan, 0, 0, ""
                continue
            insert()
            if audit[at] != "D":
                write(audit[at], role, text)
            at += 1
        yield repaired_batch(out)
        out.clear()
    insert()
    yield repaired_batch(out)


def repaired_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types.values(), strict=True)], names=list(types))


def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of ``role:text`` lines of each conversation in sorted order."""
    current, digest = None, None
    ids: list[int] = []
    found: list[str] = []
    for batch in batches:
        lines = pc.binary_join_element_wise(batch.column("role"), batch.column("text"), ":").to_pylist()
        for a, b in runs(numbers := batch.column("conv_id").to_numpy()):
            lead = "\n"
            if numbers[a] != current:
                if digest:
                    ids.append(current)
                    found.append(digest.hexdigest())
                current, digest, lead = int(numbers[a]), hashlib.sha256(), ""
            digest.update((lead + "\n".join(lines[a:b])).encode())
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(found, pa.string())})
        ids, found = [], []
    if digest:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current]), "repaired_sha256": [digest.hexdigest()]})


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them inside a conversation."""
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(UNPLACED)).alias("at"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("mark", F.unhex(F.md5("text")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation: ``conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns without a conversation are left out, null roles and texts count as
    empty.  Turns without a number come first; those that share one are ordered
    by role and a hash of the text.  A turn has one fault at most: blank, else
    repeated (role and text appeared before), else cut off (no end mark).
    ``audit`` has a letter per edit: Keep, Relabel, Delete, Insert.
    """
    visible = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(visible == "", BLANK).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT_OFF)
    # Copies are counted first, and only hashes of texts move.
    counted = ordered_turns(turns).withColumn("code", code + 4 * fault).groupBy("conv_id", "at", "role", "mark", "code").count()
    first = counted.groupBy("conv_id", "role", "mark").agg(F.min("at").alias("first"))
    seen = counted.join(first, ["conv_id", "role", "mark"])
    return (
        seen.repartition("conv_id").sortWithinPartitions("conv_id", "at", "role", "mark")
        .select("conv_id", "at", "code", "count", (F.col("at") > F.col("first")).alias("seen")).mapInArrow(plan_conversations, PLAN)
    )


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``conv_id, place, edit, role, text``.

    Turns of a conversation are streamed in order through one task, which holds
    only its plan.
    """
    none = F.lit(None)
    heads = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(UNPLACED).alias("at"), none.cast("binary").alias("mark"), "audit", none.cast("string").alias("role"), none.cast("string").alias("text"))
    rows = ordered_turns(turns).select("conv_id", F.lit(1).alias("kind"), "at", "mark", none.cast("string").alias("audit"), "role", "text")
    return (
        heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "at", "role", "mark")
        .select("conv_id", "audit", "role", "text").mapInArrow(repair_turns, "conv_id long, place long, edit string, role string, text string")
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Plan and digest of the repaired turns for each ``conv_id`` of ``conversations``.

    ``repaired_sha256`` covers the repaired ``role:text`` lines.  A conversation
    without turns has no faults, no edits and the hash of nothing.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "dialogues")
    repair_plans(turns).write.parquet(f"{folder}/plans")
    plans = spark.read.schema(PLAN).parquet(f"{folder}/plans")
    hashes = repaired_turns(turns, plans).mapInArrow(hash_conversations, "conv_id long, repaired_sha256 string")
    found = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(plans, "conv_id", "left").join(hashes, "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
