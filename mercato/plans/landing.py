"""Load API responses from the JSON files in which they land, and set broken ones aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.functions.numbers import metric_double
from mercato.plans._common import log
from mercato.sinks import TableStore
from mercato.sources import schemas

REJECTED = "rejected_responses"
_BROKEN = "_broken"


def _orders() -> Column:
    return F.col("data.list")


def _items() -> Column:
    return F.flatten(F.transform("orderSectionList", lambda s: F.coalesce(s["orderSectionItemList"], F.array())))


#: Per source, how many records a response holds and the amount that they come to.
SOURCES = {
    "order_pages": lambda: (F.size(F.coalesce(_orders(), F.array())), F.aggregate(
        F.coalesce(_orders(), F.array()), F.lit(0.0), lambda total, o: total + F.coalesce(o["payment"]["payment_amount"], F.lit(0)))),
    "oms_orders": lambda: (F.size(F.coalesce(_items(), F.array())), F.col("paymentPrice")),
    "ad_account_insights": lambda: (F.size(F.coalesce("actions", F.array())), metric_double(F.col("spend"))),
    "ad_campaign_insights": lambda: (F.size(F.coalesce("actions", F.array())), metric_double(F.col("spend"))),
    "competitor_listings": lambda: (F.lit(1), F.col("price")),
}


def read_responses(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The lines of a JSON Lines file or folder with their file, their text and the response; null where it is broken."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("text"))
    parsed = F.from_json("text", f"{schemas.LANDED[name]}, {_BROKEN} string", {"columnNameOfCorruptRecord": _BROKEN})
    read = lines.withColumn("r", parsed)
    # The beginning of a cut-off response may be readable; it doesn't count.
    return read.withColumn("r", F.when(F.col(f"r.{_BROKEN}").isNull(), F.col("r").dropFields(_BROKEN)))


def _ingest(spark: SparkSession, path: str, name: str, store: TableStore) -> tuple:
    """Store the responses of one source and its rejected lines; returns the row of the report."""
    seen = Observation(name)
    lines = read_responses(spark, path, name)
    good = F.col("r").isNotNull()
    responses = lines.observe(seen, F.count(F.lit(1)).alias("lines"), F.count_if(~good).alias("rejected")).where(good)
    stored = store.overwrite(f"landed/{name}", responses.select("r.*"))
    # Most files have no broken line, and then they are read once.
    rejected = seen.get["rejected"]
    if rejected:
        log.warning("%s: %d of %d lines rejected", name, rejected, seen.get["lines"])
    broken = lines.where(~good) if rejected else lines.limit(0)
    store.overwrite(f"{REJECTED}/{name}", broken.select("file", "text"))
    records, amount = SOURCES[name]()
    totals = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum(records), F.lit(0)), F.coalesce(F.sum(amount), F.lit(0)).cast("double"))
    return name, seen.get["lines"], totals.first()[0], rejected, *totals.first()[1:]


def ingest_api_responses(spark: SparkSession, paths: dict[str, str], store: TableStore) -> DataFrame:
    """Store the landed responses of every source in ``paths`` (source name: JSON Lines file or folder).

    Each source has a table ``landed/<source>``, with all nested fields, and a table ``rejected_responses/<source>`` with
    the file and text of every broken line; both are replaced. Returns per source how many lines were read, loaded and
    rejected, and how many records and what amount the loaded ones hold.
    """
    rows = [_ingest(spark, path, name, store) for name, path in paths.items()]
    return spark.createDataFrame(
        rows, "source string, lines bigint, loaded bigint, rejected bigint, records bigint, amount double")
