"""Alignment of the tokens that two tokenizers make of the same texts.

Where tokens of both vocabularies end at one byte, a text falls into groups.  All
tokens of one vocabulary in a group are linked to all of the other.  An inverted
index keeps, for each pair of token ids, a compressed bitmap of the documents that
hold it linked.  How often a document does so is kept as bits too: plane ``k`` marks
the documents whose number of links has bit ``k`` set, and the planes together, by
OR, are the bitmap.  Counts of set bits give documents and links of a pair, and the
bitmaps lead back from the counts to the documents.

Documents are numbered in blocks.  Bitmaps of two blocks have no document in
common, so counts of set bits add up over blocks, and a very common pair has one row
per block rather than one in all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.encoding import Pieces
from hazeline.session import work_dir

#: Documents in a block, so that byte of the bitmap (11 bits) and plane (5 bits) fit into 16 bits.
BLOCK = 1 << 14
#: Marked places of a block that a task holds before it starts the next one.
PLACES = 3_000_000
TEXTS_AT_ONCE = 400
#: Pieces of text that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: With blanks and line ends only: white space and the word after it.
PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
RARE_SPACE = re.compile(r"[^\S \n]")
#: Safe in every text: before white space that follows a visible character.
CUT = re.compile(r"(?<=\S)(?=[ \n])")

DOCUMENT = "doc_id long, block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "a int, b int, documents long, links long, places binary, bits binary"


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def per_row(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, rows given by where they end."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(sums[ends])


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Aligns texts piece by piece; a piece that comes again is looked up.

    Neither vocabulary merges from a visible character into white space, so both
    have a token end before each piece.
    """

    def __init__(self, byte_level: str, sentence_piece: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=sentence_piece)
        letters = byte_letters()
        size = self.a.get_vocab_size()
        self.bytes_a = [bytes(letters[x] for x in self.a.id_to_token(k)) if k not in self.a.get_added_tokens_decoder() else b"" for k in range(size)]
        names = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the vocabulary has tokens that go on after white space")
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
        self.blank = self.b.piece_to_id("▁")
        self.length_a, self.length_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids as text after each sign that can stand before them.
        self.text = [sign + str(k) for sign in ";,|" for k in range(max(size, len(names)))]
        self.reset()

    def reset(self) -> None:
        self.pieces = Pieces()
        self.groups: list[str] = []
        self.numbers = np.zeros((5, 0), np.int64)  # Tokens of both kinds, groups, links; 1 if the bytes differ.
        self.pairs = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def learn(self, new: list[str]) -> None:
        """Align new pieces, all of them as one long text."""
        ids_a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        # The vocabulary adds a blank of its own: in place of the first one, or one too many.
        ids_b = self.b.encode([p.removeprefix(" ") for p in new], num_threads=1)
        ids_b = [[self.blank] if p == " " else x if p[0] == " " else x[1:] for p, x in zip(new, ids_b, strict=True)]
        good = np.array([
            b"".join(map(self.bytes_a.__getitem__, x)) == (data := p.encode()) == b"".join(map(self.bytes_b.__getitem__, y))
            for p, x, y in zip(new, ids_a, ids_b, strict=True)
        ])
        ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, good, strict=True)] for ids in (ids_a, ids_b))
        count_a, count_b = (np.fromiter(map(len, ids), np.int64, len(new)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        size_a, size_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b

        links = size_b[group_a]
        pairs = np.repeat(a, links) * len(self.bytes_b) + b[gather(first_b[group_a], links)]
        bound_a, bound_b = np.concatenate(([0], np.cumsum(count_a))), np.concatenate(([0], np.cumsum(count_b)))
        n_links = per_row(links, bound_a)
        self.numbers = np.hstack((self.numbers, np.array([count_a, count_b, per_row(last_a, bound_a), n_links, ~good])))
        self.pairs = np.concatenate((self.pairs, pairs))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(n_links)))

        # Tokens of each group, those of the first vocabulary before those of the second.
        table = len(self.text) // 3
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + first_b[group_a]] = a + table
        shown[np.arange(len(b)) + (first_a + size_a)[group_b]] = b + table
        shown[first_a + first_b] -= table
        shown[first_a + first_b + size_a] += table
        texts = list(map(self.text.__getitem__, shown.tolist()))
        cuts = (bound_a + bound_b).tolist()
        self.groups += ["".join(texts[x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Numbers and hash of the groups of each text, and each link as text and pair."""
        if len(self.pieces) > REMEMBERED:
            self.reset()
        found: list[int] = []
        ends = [0]
        for text in texts:
            if text:
                text = " " + text
                found.extend(map(self.pieces.__getitem__, CUT.split(text) if RARE_SPACE.search(text) else PIECE.findall(text)))
            ends.append(len(found))
        if self.pieces.new:
            self.learn(self.pieces.new)
            self.pieces.new = []
        piece, ends = np.array(found, np.int64), np.array(ends)
        numbers = np.array([per_row(row[piece], ends) for row in self.numbers])
        aligned = (numbers[4] == 0) & (numbers[0] > 0)
        numbers[:, ~aligned] = 0
        group = self.groups.__getitem__
        hashes = [hashlib.sha256("".join(map(group, found[x:y]))[1:].encode()).hexdigest() if ok else "" for x, y, ok in zip(ends[:-1], ends[1:], aligned, strict=True)]
        row = np.repeat(np.arange(len(texts)), np.diff(ends))
        piece, row = piece[aligned[row]], row[aligned[row]]
        links = self.numbers[3][piece]
        return numbers[:4], hashes, np.repeat(row, links), self.pairs[gather(self.starts[piece], links)]


@lru_cache(maxsize=1)
def aligner(byte_level: str, sentence_piece: str) -> Aligner:
    """One for each worker process, so that its tasks share what it has learnt."""
    return Aligner(byte_level, sentence_piece)


def merged(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of bitmaps in order; those for the same place are joined by OR."""
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[heads], np.bitwise_or.reduceat(bits, heads) if len(heads) else bits


def bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap planes of links given as pair and document: keys of pair, byte and plane, and the bytes."""
    links, count = np.unique(pairs * BLOCK + places, return_counts=True)
    keys, bits = [], []
    for plane in range(int(count.max(initial=0)).bit_length()):
        marked = links[count >> plane & 1 == 1]
        keys.append((marked >> 3 << 5) + plane)
        bits.append(np.left_shift(1, marked & 7).astype(np.uint8))
    return merged(np.concatenate(keys), np.concatenate(bits)) if keys else (links, links.astype(np.uint8))


def posting_rows(keys: np.ndarray, bits: np.ndarray, size_b: int) -> dict[str, pa.Array]:
    """One row for each pair of a block."""
    pair, code = np.divmod(keys, 1 << 16)
    heads = np.flatnonzero(np.diff(pair, prepend=-1))
    whole, present = merged(keys >> 5, bits)
    owner = whole >> 11
    documents = np.add.reduceat(np.bitwise_count(present).astype(np.int64), np.flatnonzero(np.diff(owner, prepend=-1)))
    links = np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << (code & 31), heads)
    ends = np.append(heads, len(keys)).astype(np.int32)
    binary = lambda data, width: pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(ends * np.int32(width)), pa.py_buffer(data)])
    return {
        "a": pa.array((pair[heads] // size_b).astype(np.int32)), "b": pa.array((pair[heads] % size_b).astype(np.int32)),
        "documents": pa.array(documents), "links": pa.array(links), "places": binary(code.astype("<u2"), 2), "bits": binary(bits, 1),
    }


def index_documents(byte_level: str, sentence_piece: str, schema: pa.Schema):
    """Align documents; rows of documents and of pairs share one table."""

    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(byte_level, sentence_piece)
        block, place, held = TaskContext.get().partitionId() << 32, 0, []

        def postings() -> Iterator[pa.RecordBatch]:
            nonlocal block, place
            keys, bits = merged(*(np.concatenate(x) for x in zip(*held, strict=True)))
            if len(keys):
                found = posting_rows(keys, bits, len(tokens.bytes_b))
                yield rows(found | {"block": pa.array(np.full(len(found["a"]), block))})
            held.clear()
            block, place = block + 1, 0

        for batch in batches:
            for k in range(0, len(batch), TEXTS_AT_ONCE):
                ids = batch.column(0)[k : k + TEXTS_AT_ONCE]
                numbers, hashes, row, pairs = tokens.align(batch.column(1)[k : k + TEXTS_AT_ONCE].to_pylist())
                yield rows({
                    "doc_id": ids, "block": pa.array(np.full(len(ids), block)), "place": pa.array(np.arange(place, place + len(ids), dtype=np.int32)),
                    **{name: pa.array(x) for name, x in zip(("n_a", "n_b", "n_groups", "n_links"), numbers, strict=True)}, "groups_sha256": pa.array(hashes),
                })
                held.append(bitmaps(pairs, place + row))
                place += len(ids)
                if place > BLOCK - TEXTS_AT_ONCE or sum(len(x[0]) for x in held) > PLACES:
                    yield from postings()
        if held:
            yield from postings()

    return run


def score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of pairs up for each document on their bitmaps.  Columns: block, places, bits, count, best."""
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        block, count, best = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 3, 4))
        code = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").astype(np.int64)
        bits = b"".join(data := batch.column(2).to_pylist())
        owner = np.repeat(np.arange(len(block)), np.fromiter(map(len, data), np.int64, len(data)))
        at, bit = np.divmod(np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")), 8)
        place, links, owner = (code[at] >> 5 << 3) + bit, 1 << (code[at] & 31), owner[at]
        numbers, inner = np.unique(block, return_inverse=True)
        sums = np.zeros((2, len(numbers) * BLOCK), np.int64)
        at = inner[owner] * BLOCK + place
        np.add.at(sums[0], at, links * count[owner])
        np.add.at(sums[1], at, links * best[owner])
        for k, number in enumerate(numbers.tolist()):
            part = sums[:, k * BLOCK : (k + 1) * BLOCK]
            blocks[number] = blocks[number] + part if number in blocks else part.copy()
    for number, (total, best) in blocks.items():
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"block": np.full(len(places), number), "place": places.astype(np.int32), "count_sum": total[places], "n_best": best[places]})


def pair_index(documents: DataFrame, byte_level: str, sentence_piece: str, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align all texts and write the index: a table of documents and one of pairs with their bitmaps, by block.

    ``byte_level`` is a byte-level vocabulary of the tokenizers library,
    ``sentence_piece`` a model that puts a blank before each text; the first
    encodes a blank and the text.  Special tokens inside texts are plain text.
    Texts that are null or empty, or whose tokens do not give back their bytes,
    have no tokens.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "alignment")
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    layout = f"{DOCUMENT}, {POSTING}"
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in layout.split(", "))])
    docs.mapInArrow(index_documents(byte_level, sentence_piece, schema), layout).write.parquet(f"{folder}/index")
    index = spark.read.schema(layout).parquet(f"{folder}/index")
    columns = lambda names: [c.split()[0] for c in names.split(", ")]
    return index.where("place is not null").select(columns(DOCUMENT)), index.where("a is not null").select("block", *columns(POSTING))


def pair_table(postings: DataFrame) -> DataFrame:
    """Documents and links of each pair of ids, and whether no other ``b`` shares more documents with its ``a``."""
    pairs = postings.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # One row per id of the vocabulary.
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(F.broadcast(most), "a").select("a", "b", "documents", "links", (F.col("documents") == F.col("most")).alias("best"))


def align_documents(documents: DataFrame, byte_level: str, sentence_piece: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two vocabularies line up in each document.

    Returns one row per document: ``doc_id``; tokens ``n_a`` and ``n_b``; groups and
    links; ``n_best``, links to the partner that shares most documents with the
    first id, ties included; ``count_sum``, the documents of every link's pair
    added up; ``groups_sha256``, over groups written as ``a1,a2|b1;a3|b2``.
    Documents without tokens have zeros and an empty hash.  See ``pair_index``.
    """
    docs, postings = pair_index(documents, byte_level, sentence_piece, id_column, text_column)
    counts = pair_table(postings).select("a", "b", F.col("documents").alias("count"), "best")
    scored = postings.select("a", "b", "block", "places", "bits").join(counts, ["a", "b"]).select("block", "places", "bits", "count", "best")
    scores = scored.repartition("block").mapInArrow(score_documents, "block long, place int, count_sum long, n_best long")
    return docs.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")), "groups_sha256",
    )
