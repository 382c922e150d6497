"""Conversation repair against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from hazeline.llm.dialogues import repair_plans, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def best_repair(turns):
    """Cheapest edits of (role, text, fault) turns and the repaired lines, least letters first."""
    queue = [(0, "", 0, "", ())]
    seen = set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-2:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] and role[0] in "sua":
                    heapq.heappush(queue, (cost + cut, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + cut, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def expected(rows):
    """All report columns of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", hashlib.md5((x or "").encode()).digest(), x or "") for _, t, r, x in rows), key=lambda r: r[:4])
    places = {r[1] for r in rows if r[0]}
    turns, known = [], set()
    for _, _, role, _, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in known else "truncated" if visible[-1] not in ".!?" else ""
        known.add((role, text))
        turns.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = best_repair(turns)
    count = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    return (max(places) - min(places) + 1 - len(places) if places else 0, *count, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


@pytest.mark.parametrize("seed", range(3))
def test_repair_equals_search(spark, seed):
    dice = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "é!", "ok. \t"] + [f"Answer {k}." for k in range(20)]
    rows = []
    for conversation in range(120):
        for turn in range(dice.choice([1, 2, 5, 9, 30])):
            regular = dice.random() < 0.6
            role = ("assistant" if turn % 2 else "user") if regular else dice.choice(roles)
            rows += [(conversation, dice.choice([turn, turn, turn, turn // 2, None]), role, dice.choice(texts))] * dice.choice([1, 1, 1, 1, 2])
    table = spark.createDataFrame(dice.sample(rows, len(rows)), TURNS).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in repair_report(table, table).collect()}
    assert found == {k: expected(list(g)) for k, g in groupby(rows, lambda r: r[0])}


def test_one_long_conversation_and_missing_ones(spark):
    # One made-up conversation of 30,001 turns holds nearly all rows.
    rows = [(1, k, "assistant" if k % 2 else "user", f"Turn {k}.") for k in range(30_001)] + [(2, 5, "system", "Be kind."), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (None, "z")], "conv_id long, audit string")
    found = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert found[1].audit == "K" * 30_001 + "I" and found[1].cost == 2 and found[1].gaps == 0
    assert found[2].audit == "D" and found[2].cost == 3
    assert found[3].audit == "" and found[3].repaired_sha256 == hashlib.sha256().hexdigest() and len(found) == 3
    kept = repaired_turns(table, repair_plans(table))
    assert kept.where("conv_id = 1").count() == 30_002 and kept.where("edit = 'I'").collect()[0].role == "assistant"
    assert repair_report(table.limit(0), ids.limit(0)).count() == 0
