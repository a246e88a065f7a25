"""The customer table kept current as order pages land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import customers as cops
from mercato.operators import shop_orders as so
from mercato.operators.common import latest_per_key
from mercato.plans.customers import (
    CUSTOMER_ORDERS, CUSTOMER_ORDERS_SCHEMA, CUSTOMER_SUMMARY, CUSTOMER_SUMMARY_SCHEMA,
)
from mercato.sinks import TableStore
from mercato.sources.landed import read_stream_landed
from mercato.streaming._common import run_available, shuffled, store_of, stream_root, within_range


def stream_customer_summary(spark: SparkSession, data_dir: str, root: str | None = None,
                            store: TableStore | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Keep customer_summary current as order pages land, for customers whose orders are new or changed.

    The table customer_orders (see ``customer_orders_flat``) holds the newest version of every order in the partition of
    its customer. A micro-batch looks up the stored versions of its orders in the range of their numbers. Where it
    brings a newer version, the customers who lose and who gain the order are summed up again from their own orders; a
    customer without any is removed. Orders may arrive in any sequence and at any time. The summary is written before
    the orders, so a micro-batch that runs again after a stop still finds the customers whom orders have left.
    """
    base = stream_root(spark, data_dir, "customer_summary", root)
    st = store or store_of(spark, base)
    newest = [F.desc(column) for column in ("fetched_at", "page_id", "position")]
    version = ["order_no", "fetched_at", "page_id", "position"]
    columns = [column.split()[0] for column in CUSTOMER_ORDERS_SCHEMA.split(", ")]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        incoming = st.materialize(so.by_customer(so.current_orders(batch)).select(*columns))
        orders = st.read(CUSTOMER_ORDERS, CUSTOMER_ORDERS_SCHEMA)
        old = st.materialize(orders.where(within_range(incoming, "order_no")).join(
            shuffled(incoming.select("order_no")), "order_no", "left_semi").select(*columns))
        winners = latest_per_key(old.unionByName(incoming), ["order_no"], newest)
        changed = st.materialize(winners.join(shuffled(old), version, "left_anti"))
        replaced = old.join(shuffled(changed), "order_no", "left_semi")
        moved = changed.unionByName(replaced)
        buckets = [row[0] for row in moved.select("bucket").distinct().collect()]
        if not buckets:
            return
        stored = st.read_partitions(CUSTOMER_ORDERS, CUSTOMER_ORDERS_SCHEMA, "bucket", buckets)
        content = stored.join(shuffled(changed), "order_no", "left_anti").unionByName(changed)
        touched = st.materialize(moved.where(F.col("cust_key").isNotNull()).select("cust_key", "bucket").distinct())
        theirs = content.join(shuffled(touched), ["cust_key", "bucket"], "left_semi")
        rows = cops.customer_summary(theirs).withColumn("bucket", so.customer_bucket(F.col("cust_key")))
        others = st.read_partitions(CUSTOMER_SUMMARY, CUSTOMER_SUMMARY_SCHEMA, "bucket", buckets).join(
            shuffled(touched), "cust_key", "left_anti")
        st.replace_partitions(CUSTOMER_SUMMARY, others.unionByName(rows), "bucket", buckets, ["cust_key"])
        st.replace_partitions(CUSTOMER_ORDERS, content, "bucket", buckets, ["order_no"])

    run_available(read_stream_landed(spark, data_dir, "order_pages", files_per_trigger).writeStream.foreachBatch(apply)
                  .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return st.read(CUSTOMER_SUMMARY, CUSTOMER_SUMMARY_SCHEMA).select(*cops.SUMMARY_COLUMNS)
