"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before it kept, as a table with the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import mixing, ngram_join, packing, repeats, toxicity
from hazeline.llm.reports import tokenizer_file
from hazeline.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic language."""
    graded = toxicity.toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(graded.where("toxic").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = ngram_join.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that appeared before out of the texts; a character that a cut splits goes as a whole."""
    cut = repeats.repeat_free_text(docs)
    return docs.drop("text", "n_chars").join(cut, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of source, language and topic."""
    return mixing.sample_to_targets(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
