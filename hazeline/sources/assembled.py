"""JSON documents of any length, put together from pieces that several tasks write.

The records of all documents are sorted by ranges, so a long document spans several
tasks.  Each task writes its records, as text, to one file of pieces; then every
document is copied from its pieces, a few megabytes at a time.  No task and no row
ever holds a document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.session import work_dir
from hazeline.sources.documents import shared_uri

#: Between records.  The blank keeps them out of the first column, where documents start.
BETWEEN = b",\n "
COPY_BYTES = 8 << 20
PIECE = "key long, part int, path string, start long, stop long"


def _write_pieces(folder: str):
    """Write sorted records to one file and tell where each document's records lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        part, out, path = TaskContext.get().partitionId(), None, None
        current, start, found = None, 0, []

        def finish() -> None:
            if current is not None:
                found.append((current, part, path, start, out.tell()))

        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}"
                out = store.open_output_stream(path)
            keys, lines = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if keys[a] == current:
                    out.write(BETWEEN)
                else:
                    finish()
                    current, start = int(keys[a]), out.tell()
                out.write(BETWEEN.join(line.encode() for line in lines[a:b]))
        finish()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "part", "path", "start", "stop"), x)) for x in found],
                                             schema=pa.schema([("key", pa.int64()), ("part", pa.int32()), ("path", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    return run


def _assemble(folder: str, pieces_folder: str):
    def write(rows) -> None:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        source, _ = fs.FileSystem.from_uri(pieces_folder)
        store.create_dir(root, recursive=True)
        for row in rows:
            # The move publishes whole documents only, whichever attempt is first.
            hidden = f"{root}/.{uuid.uuid4().hex}.tmp"
            with store.open_output_stream(hidden) as out:
                head = row["head"][:-1]
                out.write((head + (',"results":[' if len(head) > 1 else '"results":[')).encode())
                for number, piece in enumerate(row["pieces"] or []):
                    if number:
                        out.write(BETWEEN)
                    with source.open_input_file(piece["path"]) as file:
                        file.seek(piece["start"])
                        left = piece["stop"] - piece["start"]
                        while left:
                            data = file.read(min(left, COPY_BYTES))
                            out.write(data)
                            left -= len(data)
                out.write(b"]}\n")
            store.move(hidden, f"{root}/{row['file_name']}")

    return write


def write_record_documents(heads: DataFrame, records: DataFrame, folder: str) -> None:
    """Write one JSON document per row of ``heads``, with its records in ascending period end.

    ``heads`` holds ``key, file_name`` and ``head``, a JSON object with the fields
    before the results; ``records`` holds ``key, period_end`` and ``record``.  A
    document without records gets empty results.
    """
    spark = heads.sparkSession
    work = work_dir(spark, "pieces")
    pieces_folder = shared_uri(spark, f"{work}/text")
    # Dealing by ranges reads its input twice; the records are fetched and turned into text once.
    records.select(F.col("key").cast("long").alias("key"), "period_end", F.to_json("record").alias("line")).write.parquet(f"{work}/lines")
    lines = spark.read.schema("key long, period_end timestamp, line string").parquet(f"{work}/lines")
    order = ["key", "period_end", "line"]
    pieces = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "line").mapInArrow(_write_pieces(pieces_folder), PIECE)
    pieces.write.parquet(f"{work}/pieces")
    # A document has at most one piece for each task.
    listed = (spark.read.schema(PIECE).parquet(f"{work}/pieces").groupBy("key")
              .agg(F.array_sort(F.collect_list(F.struct("part", "path", "start", "stop"))).alias("pieces")))
    heads.join(listed, "key", "left").select("file_name", "head", "pieces").foreachPartition(_assemble(shared_uri(spark, folder), pieces_folder))
    made = spark._jvm.org.apache.hadoop.fs.Path(work)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
