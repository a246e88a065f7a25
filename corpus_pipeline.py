"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the packed token sequences. Between
stages the documents are written as Parquet and read again, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, packing, quality, simhash, spans
from mercato.llm.jobs import read_table
from mercato.session import shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose model learns from the folder's labels."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.quality_rules(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, of equal rows any one."""
    return simhash.first_of_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; ``n_chars`` follows the text."""
    shortened = spans.remove_repeated_passages(docs)
    return shortened.withColumn("n_chars", F.when(
        F.col("removed_sentences") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents in batches with little padding."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
