"""Writing one JSON document per row, under a name taken from the row.

Spark's JSON writer names its part files itself; landed raw documents must
carry their own names (sensor, interval and stamp).  Each task therefore
writes its rows' documents straight to the target folder through Arrow's
filesystem layer (local, HDFS or object stores alike): the JSON text is built
by Spark's ``to_json`` in the JVM and the Python side only streams bytes.
A retried task rewrites the same names with the same bytes, so a lost
executor never leaves a doubled document behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _writer(folder: str):
    def write(rows):
        import uuid

        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for row in rows:
            name, text = row[0], row[1]
            # Each attempt writes its own temporary file, so speculative or
            # retried attempts never interleave; the move publishes whole bytes.
            # Its short name leaves the document the whole length of a file name.
            tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(tmp) as out:
                out.write(text.encode("utf-8"))
            filesystem.move(tmp, f"{root}/{name}")

    return write


def shared_uri(spark: SparkSession, folder: str) -> str:
    """The address of a folder that Arrow opens on every machine.

    A path without a scheme belongs to Spark's default file system, as in every
    Spark reader, and Hadoop's S3 schemes name Arrow's ``s3``.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if not path.toUri().getScheme():
        default = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
        path = path.makeQualified(default, jvm.org.apache.hadoop.fs.Path("/"))
    scheme, _, rest = path.toString().partition(":")
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    return f"{scheme}:{rest if rest.startswith('//') else '//' + rest}"


def write_documents(docs: DataFrame, folder: str, name_col: str = "file_name",
                    text_col: str = "text") -> None:
    """Write each row's ``text`` as ``<folder>/<name>``.

    Rows reach the Python side one small batch at a time (batches are sized
    by bytes), so a task holds about one document in memory however large
    documents get.  ``folder`` is a path or URI as Spark's readers take it
    (see ``shared_uri``).
    """
    (docs.select(F.col(name_col).alias("file_name"), F.col(text_col).alias("text"))
     .foreachPartition(_writer(shared_uri(docs.sparkSession, folder))))


def pretty_json(*cols) -> F.Column:
    """Multi-line JSON text of a struct of the given columns (nulls left out)."""
    return F.to_json(F.struct(*cols), {"pretty": "true"})
