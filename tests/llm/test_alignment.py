"""Token alignment against whole texts encoded at once and counted in plain Python."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from hazeline.llm import alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, tokens):
    """Tokens with the byte at which each ends."""
    end, found = 0, []
    for number in ids:
        end += len(tokens[number])
        found.append((number, end))
    return found


def groups_of(text, files):
    """Groups of token ids of one text, by the library calls on the whole text."""
    tool = alignment.aligner(*files)
    if not text:
        return []
    a, b = tool.a.encode(" " + text, add_special_tokens=False).ids, tool.b.encode(text)
    if not b"".join(tool.bytes_a[x] for x in a) == (" " + text).encode() == b"".join(tool.bytes_b[x] for x in b):
        return []
    a, b = spans(a, tool.bytes_a), spans(b, tool.bytes_b)
    found, start = [], 0
    for cut in sorted({e for _, e in a} & {e for _, e in b}):
        found.append(([x for x, e in a if start < e <= cut], [x for x, e in b if start < e <= cut]))
        start = cut
    return found


def expected(rows, files):
    groups = {number: groups_of(text, files) for number, text in rows}
    links = {n: Counter((x, y) for a, b in g for x in a for y in b) for n, g in groups.items()}
    count = Counter(pair for held in links.values() for pair in held)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    report = {}
    for number, found in groups.items():
        held = links[number]
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        report[number] = (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(held.values()),
            sum(n for pair, n in held.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in held.items()),
            hashlib.sha256(line.encode()).hexdigest() if found else "",
        )
    return report, {pair: (n, sum(held[pair] for held in links.values())) for pair, n in count.items()}


@pytest.mark.parametrize("places", [alignment.PLACES, 500])
def test_alignment_equals_whole_texts(spark, files, monkeypatch, places):
    monkeypatch.setattr(alignment, "PLACES", places)
    dice = random.Random(places)
    parts = [" ", " ", " ", "  ", "\n", "\n\n", "\t", "the", "Hello", "naïve", "12345", "'s", ".", ",", "=====", "<|endoftext|>", "<s>", "\0", "\x1c", "　", "▁", "漢字", "🙂", "é", "\r\n"]
    rows = [(0, None), (1, ""), (2, " "), (3, "  "), (4, "\n"), (5, "the " * 3000), (6, "x" * 5000), (7, " the"), (8, "the ")]
    rows += [(k, "".join(dice.choices(parts, [9] * 20 + [1] * 5, k=dice.randint(1, 40)))) for k in range(9, 1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    report, pairs = expected(rows, files)
    found = {r[0]: tuple(r[1:]) for r in alignment.align_documents(table, *files).collect()}
    assert found == report
    _, postings = alignment.pair_index(table, *files)
    assert {(r.a, r.b): (r.documents, r.links) for r in alignment.pair_table(postings).collect()} == pairs


def test_empty_repeated_and_clashing(spark, files):
    rows = [(1, "a b", 5, 6), (1, "a b", 5, 6), (None, "a", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, a int, block int")
    found = alignment.align_documents(table, *files).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in found) == [(0, 3), (1, 5), (1, 5)]
    assert alignment.align_documents(table.limit(0), *files).count() == 0
