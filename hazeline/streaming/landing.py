"""Landing polled responses as raw JSON documents, from a stream of responses.

Each micro-batch writes its pages (those with results, or all of them with
``save_empty``) as named documents, then overwrites its own entry in a
landing log keyed by batch id.  Documents are named after the response, so a
replayed batch rewrites the same files with the same bytes, and the log
entry of a batch is replaced, never appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.polling import landed_documents
from hazeline.session import use_utc
from hazeline.sources.documents import pretty_json, write_documents


def land_pages(pages: DataFrame, folder: str, save_empty: bool = False) -> DataFrame:
    """Write pages as JSON documents named by file_name; returns their landing rows."""
    keep = pages if save_empty else pages.where(F.size("results") > 0)
    keep = keep.checkpoint(eager=True)
    docs = keep.select("file_name", pretty_json("meta", "results").alias("text"))
    write_documents(docs, folder)
    return landed_documents(keep)


def start_landing(spark: SparkSession, pages_source: str, schema, folder: str, log_path: str,
                  checkpoint: str, *, glob: str = "*.parquet", save_empty: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Land every response of the page stream exactly once."""
    use_utc(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = land_pages(batch, folder, save_empty)
        rows.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    stream = (spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(pages_source))
    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=True)
    return writer.start()


def read_landing_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).drop("batch_id")
