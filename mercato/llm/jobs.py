"""One function per corpus job: each applies an operator to the whole tables of a data folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    decontamination, html_text, licences, packing, quality, search, secrets, sharding, simhash, spans, toxicity,
)
from mercato.session import shared_dir

SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, stored as one Parquet file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        toxicity.toxicity(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.quality_rules(docs.select("doc_id", "text"), model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled training shards and list what the shard files hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    path = f"{shared_dir(spark)}/document-shards-{uuid4().hex}"
    sharding.write_shards(sharding.shuffle_into_shards(docs, "doc_id", SHARDS, size), path)
    return spark.read.parquet(path).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and similarity of the passage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token sequences of all documents in batches with little padding."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return spans.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secrets.secret_summary(secrets.scan_secrets(docs, secrets.fit_secret_model(docs)))
