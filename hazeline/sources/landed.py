"""Health of landed raw files, judged by their text alone."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def is_json_object(text: str) -> bool:
    """Whether the text is exactly one JSON object, white space around it aside.

    Numbers stay text, so their length does not matter.  Text nested deeper
    than the parser can follow counts as broken.
    """
    try:
        return isinstance(json.loads(text, parse_int=str, parse_float=str, parse_constant=_refuse), dict)
    except (ValueError, RecursionError):
        return False


def count_objects(text: str | None) -> tuple[int, int]:
    """(objects, corrupt lines) of one file; a file without any object is one corrupt document."""
    text = text or ""
    if is_json_object(text):
        return 1, 0
    lines = [line for line in text.split("\n") if line.strip()]
    parsed = sum(map(is_json_object, lines))
    return (parsed, len(lines) - parsed) if parsed else (0, 1)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [count_objects(text.as_py()) for text in batch.column(1)]
        parsed, corrupt = (pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), parsed, corrupt], names=["file_name", "parsed", "corrupt"])


def corrupt_report(files: DataFrame) -> DataFrame:
    """Per landed file (``file_name, content``), the JSON objects read and the corrupt lines or documents.

    Spark's own JSON reader accepts text after an object, so cut-off and
    glued records would pass; each line is therefore parsed strictly.
    """
    return files.select("file_name", "content").mapInArrow(_count_batches, "file_name string, parsed long, corrupt long")
