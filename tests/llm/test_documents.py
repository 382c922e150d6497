"""Operators on documents against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hazeline.llm import encoding, mixing, ngram_join, packing, repeats, token_files, toxicity
from hazeline.llm.suffixes import shared_prefix, suffix_order


def texts(seed: int, count: int = 120) -> list[tuple]:
    """Made-up documents: copies, edited copies, periodic texts, empty and null ones."""
    dice = random.Random(seed)
    words = [f"w{k}" for k in range(60)]
    base = [[dice.choice(words) for _ in range(dice.randint(1, 90))] for _ in range(9)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "A b"), (4, "a  B"), (5, "ab" * 200), (6, "é" * 150)]
    for number in range(7, count):
        copy = list(dice.choice(base))
        for _ in range(dice.randint(0, max(1, len(copy) // 15))):
            copy[dice.randrange(len(copy))] = dice.choice(words)
        rows.append((number, " ".join(copy)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def library_ids(path: str, text: str | None, end_id: int) -> list[int]:
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("depth", [5, 100])
def test_suffix_order_equals_sorting(depth):
    dice = random.Random(depth)
    for _ in range(60):
        symbols = [x for _ in range(dice.randint(1, 5)) for x in [*(dice.randint(1, dice.choice([1, 2, 9])) for _ in range(dice.randint(0, 30))), 0]]
        text = np.array(symbols, np.int16)
        ends = np.flatnonzero(text == 0)
        end = lambda i: int(ends[np.searchsorted(ends, i)])
        key = lambda i: [(int(x), 0) for x in text[i : end(i)]] + [(0, end(i))]
        expected = sorted(range(len(text)), key=key)
        found = list(suffix_order(text, depth))
        assert np.concatenate([f[0] for f in found]).tolist() == expected
        shares = [0, *shared_prefix(text, np.array(expected[:-1]), np.array(expected[1:]), depth).tolist()] if len(text) > 1 else [0]
        assert np.concatenate([f[1] for f in found]).tolist() == shares


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 600, 0])
def test_repeats_equal_brute_force(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)
    rows = texts(1)
    seen, expected = set(), {}
    for number, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - repeats.WINDOW + 1):
            if (passage := data[at : at + repeats.WINDOW]) in seen:
                gone[at : at + repeats.WINDOW] = b"\1" * repeats.WINDOW
            seen.add(passage)
        kept = bytes(b for b, x in zip(data, gone) if not x)
        expected[number] = (len(data), sum(gone), len(re.findall(rb"\x01+", gone)), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.digest(repeats.remove_repeats(frame(spark, rows))).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values())


def test_ngram_classes_equal_brute_force(spark):
    rows = texts(2)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    sets = {n: {tuple(w)} if 0 < len(w) < 5 else {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for n, t in rows for w in [split(t)]}
    group = {n: n for n in sets}
    for _ in range(len(group)):
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_classes(frame(spark, rows)).collect()}
    assert found == {n: (len(sets[n]), group[n]) for n in sets}


def test_a_phrase_of_many_documents_links_only_those_alike(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT_SIZE", 2000)
    # Made-up documents: two thirds of each is one phrase, and every fourth repeats the one before but for its last word.
    phrase = " ".join(f"p{k}" for k in range(60))
    own = lambda n: " ".join(f"d{n}x{k}" for k in range(30))
    rows = [(n, f"{phrase} {own(n - 1)} changed" if n % 4 == 3 else f"{phrase} {own(n)} kept") for n in range(200)]
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_classes(frame(spark, rows)).collect()}
    assert found == {n: n - 1 if n % 4 == 3 else n for n in range(200)}


def test_sets_that_share_many_ngrams_are_paired_once(spark):
    rows = [(gram, number, 40, number, [0] * 4, list(range(16))) for gram in range(30) for number in range(5)]
    # Two sets whose smallest n-grams differ still meet.
    rows += [(99, number, 40, number, [0] * 4, [100 * number]) for number in (7, 8)]
    placed = spark.createDataFrame(rows, "gram long, id long, n long, component long, outline array<long>, meeting array<long>")
    found = sorted((r.a, r.b) for r in ngram_join.pairs_apart(placed).collect())
    assert found == [(a, b) for a in range(5) for b in range(a + 1, 5)] + [(7, 8)]


def test_empty_tables_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n long, id long, component string")
    assert ngram_join.near_duplicate_classes(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, text string")
    assert toxicity.toxicity(empty, labels).count() == 0
    some = spark.createDataFrame([(1, "a b", 5, 6, "x"), (2, None, None, None, None)], empty.schema)
    assert [r.grade for r in toxicity.toxicity(some, labels).collect()] == [0, 0]
    assert ngram_join.near_duplicate_classes(some).count() == 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_whole_texts(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    dice = random.Random(4)
    parts = [" ", " ", "\n", "\t", "the", "Cat", "é", "12", "'s", ".", ",", "<|endoftext|>", "\0", "\x1c", "　", "Σ", "İ", "é"]
    odd = [None, "", *("".join(dice.choice(parts) for _ in range(dice.randint(0, 30))) for _ in range(800))]
    ids, offsets = encoding.TextEncoder(path).encode(odd)
    whole = Tokenizer.from_file(path)
    for k, text in enumerate(odd):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    data = token_files.pack(ids, width)
    assert len(data) == -(-1000 * width // 8)
    assert (token_files.unpack(data, width, 1000) == ids).all()


def test_token_files_hold_documents_in_order(spark):
    rows = texts(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = sorted(token_files.token_table(frame(spark, rows), path).collect())
    assert [r.doc_id for r in found] == [n for n, _ in rows]
    place = 0
    for r in found:
        assert r.start == place
        place += r.n_tokens
    assert found[0].n_tokens == 1
    for (_, text), r in list(zip(rows, found, strict=True))[:20]:
        ids = library_ids(path, text, 0)
        assert (r.n_tokens, r.ids_crc32) == (len(ids), checksum(ids))


def first_fit(sizes: list[int], length: int) -> int:
    """Sequences that first fit needs, longest first, over all pieces at once."""
    room = []
    for size in sorted(sizes, reverse=True):
        place = next((k for k, free in enumerate(room) if free >= size), None)
        if place is None:
            room.append(length - size)
        else:
            room[place] -= size
    return len(room)


def test_packing_merges_what_several_tasks_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS", 15)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = texts(7)
    found = packing.pack_documents(frame(spark, rows), path, length=256).collect()
    pieces, sequences = {}, {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == {n for n, _ in rows}
    for number, text in rows[:20]:
        ids = library_ids(path, text, 1)
        expected = [(k, 256 * k, len(part), checksum(part)) for k in range(-(-len(ids) // 256)) for part in [ids[256 * k : 256 * (k + 1)]]]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[number]) == expected
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 256
    assert len(sequences) <= 1.05 * first_fit([r.length for r in found], 256)


def test_packing_is_gapless_and_tight(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(frame(spark, texts(6)), path, length=256).collect()
    by_sequence = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        place = 0
        for offset, length in sorted(pieces):
            assert offset == place
            place += length
        assert place <= 256
    assert len(by_sequence) <= first_fit([r.length for r in found], 256)


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark):
    dice = random.Random(7)
    # Made-up insults.
    make = lambda bad: " ".join(dice.choice(["tree", "house", "river", "cloud"]) for _ in range(40)) + (" " + " ".join(dice.choice(["blorkhead", "snivelwort"]) for _ in range(dice.randint(1, 9))) if bad else "")
    rows = [(n, make(n % 5 == 0)) for n in range(600)]
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity(frame(spark, rows), labels).collect()}
    assert all(found[n].toxic == (n % 5 == 0) for n in range(300, 600))
    assert len({found[n].grade for n in range(0, 600, 5)}) > 1
    assert all((r.expected_severity >= 0.5) or not r.toxic for r in found.values())


def test_mixing_meets_its_targets(spark):
    rows = [(n, "word " * 20, "big" if n % 3 else "small", None if n % 2 else "en") for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.sample_to_targets(docs, evenness=0.0).groupBy("source").count().collect()
    sizes = {r["source"]: r["count"] for r in kept}
    assert abs(sizes["big"] - sizes["small"]) < 0.1 * sizes["small"]


def test_mixing_takes_given_weights(spark):
    rows = [(n, "word " * 20, ("web", "book", None)[n % 3], "de" if n % 5 == 0 else "en", n) for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _cell long")
    kept = mixing.sample_to_targets(docs, targets={"source": {"web": 3, None: 1}, "lang": {"en": 1, "de": 1}}, token_budget=20_000).collect()
    assert all(r._cell == r.doc_id for r in kept)
    share = lambda test: sum(map(test, kept)) / len(kept)
    assert share(lambda r: r.source == "book") == 0
    assert abs(share(lambda r: r.source == "web") - 0.75) < 0.05
    assert abs(share(lambda r: r.lang == "de") - 0.5) < 0.05
    for wrong in ({"colour": {"red": 1}}, {"lang": {"en": 0}}, {"lang": {"fr": 1}}):
        with pytest.raises(ValueError):
            mixing.sample_to_targets(docs, targets=wrong)


def test_mixing_keeps_the_corpus_when_a_combination_is_rare(spark):
    # Made-up documents: one of them is rare in both language and topic.
    rows = [(n, ("!! " if n <= 50 else "") + "word " * 20, "a", "de" if n % 50 == 0 else "en") for n in range(1, 6001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.sample_to_targets(docs).collect()
    assert len(kept) > 0.9 * len(rows)
    short = {(r.lang, r.topic): r.shortfall for r in kept}
    assert short["de", "promotion"] > short["de", "prose"] > 0.01 > short["en", "prose"]
    for budget in (20_000, 80_000):
        assert abs(sum(r.n_tokens for r in mixing.sample_to_targets(docs, token_budget=budget).collect()) - budget) < 0.05 * budget


def test_a_common_phrase_does_not_fill_one_shard(spark, monkeypatch):
    dice = random.Random(9)
    fill = lambda: " ".join(str(dice.random()) for _ in range(9))
    rows = [(n, f"{fill()} a phrase that stands in each of the documents, word for word {fill()}") for n in range(300)]
    sort = repeats.repeated_in_shard

    def bounded(batches):
        held = list(batches)
        assert sum(len(x.as_py()) for b in held for x in b.column(3)) <= 20_000
        yield from sort(iter(held))

    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 5_000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(repeats, "repeated_in_shard", bounded)
    assert {r.n_removed for r in repeats.remove_repeats(frame(spark, rows)).collect()} == {0}


def test_every_fragment_of_a_large_batch_gives_its_passages():
    dice = random.Random(4)
    data = [dice.randbytes(repeats.WINDOW + k % 3) for k in range(2500)] * 2
    rows = range(len(data))
    batch = pa.RecordBatch.from_arrays([pa.array([7] * len(data)), pa.array(rows), pa.array(rows), pa.array(data, pa.binary())], names=["anchor", "doc_id", "start", "bytes"])
    found = pa.Table.from_batches(repeats.single_passages(iter([batch]))).to_pylist()
    assert [(r["doc_id"], r["start"]) for r in found] == [(n, n + k) for n in rows for k in range(len(data[n]) - repeats.WINDOW + 1)]
    hashes = [(r["low"], r["high"]) for r in found]
    half = len(hashes) // 2
    assert hashes[:half] == hashes[half:] and len(set(hashes)) == half


def test_a_phrase_of_thousands_of_documents_is_cut_from_all_but_the_first(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 5_000)
    phrase = " ".join(f"p{k}" for k in range(40))
    rows = [(n, f"document {n} {phrase} ends at {n}") for n in range(9000)]
    found = {r.doc_id: r.text for r in repeats.repeat_free_text(frame(spark, rows)).collect()}
    assert found[0] == rows[0][1] and len(found) == len(rows)
    assert all(phrase not in text and text.startswith("document ") for n, text in found.items() if n)


def test_texts_are_cut_and_decoded_by_one_python_worker(spark):
    phrase = " ".join(f"p{k}" for k in range(40))
    found = repeats.repeat_free_text(frame(spark, [(1, f"é{phrase}"), (2, f"ĩ{phrase} end"), (3, None)]))
    # Both first letters end in the same byte, so the cut splits the second one.
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"é{phrase}", 2: " end", 3: ""}
    assert found._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1


def test_encoding_stays_right_when_words_are_forgotten(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    dice = random.Random(6)
    blocks = [[" ".join(dice.choice(["the", "cat", f"x{dice.randrange(10**6)}"]) for _ in range(50)) for _ in range(20)] for _ in range(15)]
    plain, forgetful = encoding.TextEncoder(path), encoding.TextEncoder(path)
    expected = [plain.encode(block) for block in blocks]
    monkeypatch.setattr(encoding, "REMEMBERED", 300)
    for block, (ids, offsets) in zip(blocks, expected):
        found = forgetful.encode(block)
        assert (found[0] == ids).all() and (found[1] == offsets).all()
    assert len(forgetful.pieces) < len(plain.pieces) / 3 and " the" in forgetful.pieces
