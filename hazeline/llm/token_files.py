"""Token ids in files of fixed-width bits.

A file holds the ids of whole documents, one after another, each id in as many
bits as the vocabulary needs.  ``BLOCK`` ids form a block that starts on a byte,
so block ``k`` lies at a known offset and any document can be read alone.  The
footer lists the documents and where their ids end.

    "TOKBITS1" | width (1 byte) | blocks | document ids | ends | number of documents (8 bytes)
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.encoding import text_encoder
from hazeline.session import work_dir
from hazeline.sources.documents import shared_uri

MAGIC = b"TOKBITS1"
HEAD = len(MAGIC) + 1
#: Ids in a block; a multiple of 8, so that every width ends on a byte.
BLOCK = 1 << 16
TEXTS_AT_ONCE = 400


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as big-endian numbers of ``width`` bits without gaps."""
    if width in (8, 16, 32):
        return ids.astype(f">u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width :]
    return np.packbits(bits).tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f">u{width // 8}", count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width).reshape(count, width)
    full = np.zeros((count, 32), np.uint8)
    full[:, 32 - width :] = bits
    return np.packbits(full).view(">u4").astype(np.uint32)


def write_files(folder: str, tokenizer: str, end_id: int):
    """Encode sorted documents and write one file for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        encoder = text_encoder(tokenizer)
        width = max(1, int(encoder.tokenizer.get_vocab_size() - 1).bit_length())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.tokens"
        docs, lengths, held, first = [], [], np.zeros(0, np.uint32), None
        with store.open_output_stream(path) as out:
            out.write(MAGIC + bytes([width]))
            for batch in batches:
                first = batch.column(0)[0].as_py() if first is None and len(batch) else first
                for k in range(0, len(batch), TEXTS_AT_ONCE):
                    ids, offsets = encoder.encode(batch.column(1)[k : k + TEXTS_AT_ONCE].to_pylist())
                    ids = np.insert(ids, offsets[1:], np.uint32(end_id))
                    docs.append(batch.column(0)[k : k + TEXTS_AT_ONCE].to_numpy())
                    lengths.append(np.diff(offsets) + 1)
                    held = np.concatenate((held, ids))
                    full = len(held) // BLOCK * BLOCK
                    out.write(pack(held[:full], width))
                    held = held[full:]
            out.write(pack(held, width))
            ends = np.cumsum(np.concatenate(lengths)) if lengths else np.zeros(0, np.int64)
            for part in (np.concatenate(docs) if docs else ends, ends, np.array([len(ends)])):
                out.write(part.astype("<i8").tobytes())
        if first is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [first], "ids": [int(ends[-1])]})

    return run


class TokenFile:
    """One file of packed ids, open for reading."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        file.seek(0)
        head = file.read(HEAD)
        if head[:-1] != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.width = head[-1]
        file.seek(size - 8)
        count = int(np.frombuffer(file.read(8), "<i8")[0])
        file.seek(size - 8 - 16 * count)
        self.doc_ids, self.ends = np.frombuffer(file.read(16 * count), "<i8").reshape(2, count)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file."""
        first = start // BLOCK
        self.file.seek(HEAD + first * BLOCK * self.width // 8)
        count = stop - first * BLOCK
        return unpack(self.file.read(-(-count * self.width // 8)), self.width, count)[start - first * BLOCK :]

    def document(self, k: int) -> np.ndarray:
        return self.read(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def read_files(folder: str):
    """Length and checksum of every document in the listed files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(path) as file:
                    tokens = TokenFile(file)
                    starts = np.concatenate(([0], tokens.ends))
                    row = 0
                    while row < len(tokens.ends):
                        end = max(row + 1, int(np.searchsorted(tokens.ends, starts[row] + 16 * BLOCK)))
                        raw = memoryview(tokens.read(int(starts[row]), int(starts[end])).astype("<u4").tobytes())
                        cuts = 4 * (starts[row : end + 1] - starts[row])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(tokens.doc_ids[row:end]), pa.array(before + starts[row:end]), pa.array(np.diff(starts[row : end + 1])),
                            pa.array([zlib.crc32(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
                        ], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        row = end

    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ids of all texts in ascending order of document id.

    Each text is followed by ``end_id``; a null text counts as empty.  Returns
    one row per file: ``path, first_id, ids``, its first document and number of
    ids.  A task that runs twice leaves a second file that no row names.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    files = (
        docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write_files(shared_uri(spark, folder), tokenizer, end_id), "path string, first_id long, ids long")
    )
    files.write.parquet(f"{folder}/files")
    return spark.read.schema(files.schema).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read every document back: ``doc_id, start, n_tokens, ids_crc32``, ``start`` counting the ids of all documents before it."""
    # One row per file, so the running total is small.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.select("path", before.alias("before")).repartition(files.count() or 1, "path")
    return listed.mapInArrow(read_files(shared_uri(files.sparkSession, folder)), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write documents as packed token files in the shared folder and describe what the files hold."""
    folder = work_dir(documents.sparkSession, "tokens")
    return read_token_files(write_token_files(documents, folder, tokenizer), folder)
