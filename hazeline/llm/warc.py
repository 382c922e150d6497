"""Web archives: writing captures, reading them back and one ordered index.

Pages go to gzip-compressed WARC files, one member per record.  A payload that
an earlier page already has becomes a revisit record without its bytes.  Each
file is then read back from its first byte to its last and leaves an index run,
sorted by URL key and time.  A loser tree merges the runs into capture histories
in global order: at most ``FAN_IN`` runs at once, more of them in several rounds,
and the last round in one task per key range.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.session import work_dir
from hazeline.sources.documents import shared_uri

FAN_IN = 64
#: Captures in one index run, and in one block of a run.
RUN, BLOCK = 200_000, 4096
#: Keys that decide the ranges of the last round.
SPLIT_SAMPLE = 20_000
READ_BYTES = 1 << 20
#: First half of a record's UUID; the page id is the other half.
RECORDS = 0x6F1D3C0A5B7E4A21

CAPTURE = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.int64()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
CAPTURE_DDL = "url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long, length long"

ADDRESS = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.IGNORECASE)


def url_key(url: str) -> str:
    """Sortable key: host parts from the top domain down, then the path, in lower case."""
    found = ADDRESS.match(url)
    if not found:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", found[1].lower())
    return f"{','.join(reversed(host.split('.')))}{found[2] or ''}){found[3].lower() or '/'}"


def record_name(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=RECORDS << 64 | page_id % (1 << 64))}>"


def page_of(name: str) -> int:
    number = uuid.UUID(name[10:-1]).int % (1 << 64)
    return number - (1 << 64) if number >> 63 else number


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, captured_at: int, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    date = datetime.datetime.fromtimestamp(captured_at, datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_name(page_id)}",
        # Line ends would end the header.
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', '', url)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_name(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        count = 0
        with store.open_output_stream(path) as out:
            for batch in batches:
                for row in range(len(batch)):
                    page_id, url, html, captured_at, refers_to = (c[row].as_py() for c in batch.columns)
                    packer = zlib.compressobj(3, wbits=31)
                    out.write(packer.compress(record(page_id, url or "", (html or "").encode(), captured_at, refers_to)) + packer.flush())
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return run


def members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and bytes of every gzip member, read from front to back."""
    at, data = 0, b""
    while True:
        unpacker, parts, length = zlib.decompressobj(wbits=31), [], 0
        while not unpacker.eof:
            if not data and not (data := file.read(READ_BYTES)):
                if length:
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(unpacker.decompress(data))
            length += len(data) - len(unpacker.unused_data)
            data = unpacker.unused_data
        yield at, length, b"".join(parts)
        at += length


def capture_of(raw: bytes) -> tuple:
    """Index entry of one record; the digest of a response is taken from the payload as it was read."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        size, found = len(payload), digest_of(payload)
        if found != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    date = datetime.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=datetime.UTC)
    refers_to = page_of(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
    return url_key(fields["WARC-Target-URI"]), int(date.timestamp()), page_of(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], refers_to


def write_run(store, root: str, rows: Iterator[tuple]) -> dict:
    """Write sorted captures in blocks; the row that describes the run holds the first key of each block."""
    path, firsts, count = f"{root}/{uuid.uuid4().hex}.run", [], 0
    with store.open_output_stream(path) as out, pa.ipc.new_file(out, CAPTURE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        block: list[tuple] = []
        for row in rows:
            block.append(row)
            count += 1
            if len(block) == BLOCK:
                firsts.append(block[0][0])
                writer.write_batch(as_batch(block))
                block = []
        if block:
            firsts.append(block[0][0])
            writer.write_batch(as_batch(block))
    return {"path": path, "firsts": firsts, "captures": count}


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), CAPTURE, strict=True)], schema=CAPTURE)


RUNS = pa.schema([("path", pa.string()), ("firsts", pa.list_(pa.string())), ("captures", pa.int64())])
RUNS_DDL = "path string, firsts array<string>, captures long"


def index_archives(folder: str):
    """Read whole archives back and leave sorted runs of their captures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path) as file:
                    rows: list[tuple] = []
                    for offset, length, raw in members(file):
                        rows.append((*capture_of(raw), path.rsplit("/", 1)[-1], offset, length))
                        if len(rows) == RUN:
                            yield pa.RecordBatch.from_pylist([write_run(store, root, sorted(rows, key=capture_order))], schema=RUNS)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist([write_run(store, root, sorted(rows, key=capture_order))], schema=RUNS)

    return run


def capture_order(row: tuple) -> tuple:
    return row[:3]


def read_run(store, path: str, firsts: list[str], low: str | None, high: str | None) -> Iterator[tuple]:
    """Captures of a run with ``low <= key < high``; blocks outside are not read."""
    with store.open_input_file(path) as file:
        reader = pa.ipc.open_file(file)
        for k in range(len(firsts)):
            if high is not None and firsts[k] >= high:
                return
            if low is not None and k + 1 < len(firsts) and firsts[k + 1] < low:
                continue
            for row in zip(*(c.to_pylist() for c in reader.get_batch(k).columns), strict=True):
                if (low is None or row[0] >= low) and (high is None or row[0] < high):
                    yield row


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    count = len(runs)
    if not count:
        return
    heads = [next(r, None) for r in runs]
    keys = [None if h is None else capture_order(h) for h in heads]

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    losers = [-1] * count
    winner = 0
    for leaf in range(count):
        winner, node = leaf, (leaf + count) // 2
        while node > 0:
            if losers[node] < 0:
                # The first to arrive waits for its opponent.
                losers[node], winner = winner, -1
                break
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    while keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = None if heads[winner] is None else capture_order(heads[winner])
        node = (winner + count) // 2
        while node > 0:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_groups(folder: str):
    """One longer run from each listed group of runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for group in batch.column(0).to_pylist():
                merged = merge_runs([read_run(store, r["path"], r["firsts"], None, None) for r in group])
                yield pa.RecordBatch.from_pylist([write_run(store, root, merged)], schema=RUNS)

    return run


def merge_ranges(folder: str, runs: list[tuple[str, list[str]]]):
    """All captures of each listed key range in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for low, high in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                rows: list[tuple] = []
                for row in merge_runs([read_run(store, path, firsts, low, high) for path, firsts in runs]):
                    rows.append(row)
                    if len(rows) == BLOCK:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    return run


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same payload, null for that page itself."""
    light = pages.select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    firsts = light.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = light.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    return pages.join(revisits, "page_id", "left")


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, captured_at`` (seconds) as WARC files; returns their paths."""
    rows = with_originals(pages).select("page_id", "url", "html", "captured_at", "refers_to")
    rows.mapInArrow(write_archives(shared_uri(pages.sparkSession, folder)), "path string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("path string").parquet(f"{folder}/archives")


def merged_index(archives: DataFrame, folder: str) -> DataFrame:
    """Read all archives and merge their captures into one order of URL key, time and page id."""
    spark = archives.sparkSession
    uri = shared_uri(spark, folder)

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(RUNS_DDL).parquet(f"{folder}/{name}")

    runs = saved(archives.repartition(archives.count() or 1, "path").mapInArrow(index_archives(uri), RUNS_DDL), "runs-0")
    turn = 0
    while (count := runs.count()) > FAN_IN:
        turn += 1
        groups = runs.groupBy(F.pmod(F.xxhash64("path"), F.lit(-(-count // (FAN_IN // 2)))).alias("g")).agg(F.collect_list(F.struct("path", "firsts")).alias("runs"))
        runs = saved(groups.select("runs").repartition(-(-count // (FAN_IN // 2)), F.xxhash64("runs")).mapInArrow(merge_groups(uri), RUNS_DDL), f"runs-{turn}")
    listed = [(r.path, r.firsts) for r in runs.select("path", "firsts").collect()]
    keys = runs.select(F.explode("firsts").alias("key")).orderBy(F.xxhash64("key")).limit(SPLIT_SAMPLE).distinct()
    cuts = sorted(r.key for r in keys.collect())
    step = max(1, len(cuts) // max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    bounds = [None, *cuts[step::step], None]
    ranges = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))], "number int, low string, high string")
    return ranges.repartitionByRange(len(bounds) - 1, "number").mapInArrow(merge_ranges(uri, listed), CAPTURE_DDL)


def capture_histories(pages: DataFrame) -> DataFrame:
    """Archive pages, read the archives back and return every capture in index order.

    ``pages`` has ``page_id, url, html`` and ``captured_at``, a time in whole
    seconds.  Null texts count as empty.  Page ids are unique and not null.  Of
    equal payloads, the smallest page id is the response and the others revisit
    it.  A task that runs twice leaves files that no later step reads.
    """
    folder = work_dir(pages.sparkSession, "archive")
    return merged_index(write_warc(pages, folder), folder)
