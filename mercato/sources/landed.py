"""Readers of the landed tables.

Every table is one dataset named ``<name>.parquet`` (or ``<name>.json`` for
JSON Lines landings, such as saved API responses) inside a data folder. Reads
always pass the explicit schema, so nested fields are typed, nothing is
inferred from the data, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.sources import schemas


FORMATS = ("parquet", "json")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of a landed table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_landed(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A landed table with its explicit schema; ``fmt`` is ``parquet`` or ``json`` (JSON Lines)."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown landing format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(schemas.LANDED[name])
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(table_path(data_dir, name, fmt))
    return reader.parquet(table_path(data_dir, name, fmt))


def read_stream_landed(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table read as a stream of landed files.

    Takes ``<name>.parquet`` and later ``<name>-*.parquet``, each a single file or a folder of part files. A micro-batch
    takes all files that wait, so that stored tables are updated once for them, or ``files_per_trigger`` at most.
    """
    reader = spark.readStream.schema(schemas.LANDED[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def read_order_pages(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Shop order API pages, one row per page fetch."""
    return read_landed(spark, data_dir, "order_pages", fmt)


def read_export_lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sales export lines as landed: file, line number and cells."""
    return read_landed(spark, data_dir, "export_lines", fmt)


def read_oms_orders(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """OMS order documents, one row per order per landed batch."""
    return read_landed(spark, data_dir, "oms_orders", fmt)


def read_ad_account_insights(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Account-level ad results per day, one row per fetch."""
    return read_landed(spark, data_dir, "ad_account_insights", fmt)


def read_ad_campaign_insights(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Campaign-level ad results per day, one row per fetch."""
    return read_landed(spark, data_dir, "ad_campaign_insights", fmt)


def read_competitor_listings(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Competitor listing snapshots, one row per listed product per fetch."""
    return read_landed(spark, data_dir, "competitor_listings", fmt)


def read_chat_messages(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Chat webhook payloads as received."""
    return read_landed(spark, data_dir, "chat_messages", fmt)


def read_chat_allow_list(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Users allowed to query the assistant."""
    return read_landed(spark, data_dir, "chat_allow_list", fmt)


def read_model_responses(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw language-model replies of the daily run."""
    return read_landed(spark, data_dir, "model_responses", fmt)
