"""Corpus reports over a folder of Parquet tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import alignment, main_text, metric_join, mixing, nearest, ngram_join, packing, repeats, shards, token_files, toxicity, warc


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity grade and expected severity of every document."""
    return toxicity.toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def ngram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document by exact word 5-gram similarity."""
    return ngram_join.near_duplicate_classes(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that appeared before, as sizes and a digest."""
    return repeats.digest(repeats.remove_repeats(documents(spark, folder)))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in files of bit-packed token ids."""
    return token_files.token_table(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 ids."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to target shares of source, language and topic."""
    return mixing.sample_to_targets(documents(spark, folder)).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "shortfall")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    return nearest.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors within their labels."""
    return metric_join.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its web archive holds it.  The table has no fetch times, so page ids stand for seconds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    captures = warc.capture_histories(pages.withColumn("captured_at", F.lit(1_704_067_200) + F.col("page_id") % (1 << 31)))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, *(c for c in captures.columns if c not in first))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(spark.read.parquet(f"{folder}/pages.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of eight shards of equal byte size holds each document, and where.  Shards are runs of document ids, so a new number of shards deals all documents anew."""
    docs = documents(spark, folder)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sized = docs.select("doc_id", shards.text_size().alias("size"), checksum)
    dealt = shards.balanced_shards(sized, F.col("size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in each document."""
    return alignment.align_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
