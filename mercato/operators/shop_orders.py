"""Shop order pages: current orders, paid orders and customer identity keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import SHOP_UTC_OFFSET_HOURS, local_date_from_epoch
from mercato.functions.text import non_empty
from mercato.operators.common import latest_per_key

OK_CODE = 200


def order_entries(pages: DataFrame) -> DataFrame:
    """Entries of ``data.list`` of successful pages, with their page and 0-based position."""
    ok = pages.where(F.col("code") == OK_CODE)
    exploded = ok.select("page_id", "fetched_at", F.posexplode("data.list").alias("position", "o"))
    return exploded.select(
        F.col("o.order_no").alias("order_no"),
        F.col("o.order_time").alias("order_time"),
        F.col("o.payment.payment_time").alias("payment_time"),
        F.col("o.payment.payment_amount").alias("payment_amount"),
        F.col("o.orderer.name").alias("name"),
        F.col("o.orderer.call").alias("call"),
        F.col("o.orderer.email").alias("email"),
        F.col("o.orderer.member_code").alias("member_code"),
        "page_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
    )


def current_orders(pages: DataFrame) -> DataFrame:
    """Latest fetched version of every order (greatest fetched_at, then page_id)."""
    entries = order_entries(pages).where(F.col("order_no").isNotNull())
    return latest_per_key(
        entries, ["order_no"], [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()]
    )


def paid_orders(current: DataFrame, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> DataFrame:
    """Orders with a payment time and a positive amount, with their local order date."""
    return current.where((F.col("payment_time") > 0) & (F.col("payment_amount") > 0)).withColumn(
        "order_date", local_date_from_epoch(F.col("order_time"), offset_hours)
    )


IDENTITY_FIELDS = ("call", "email", "member_code")


def keyed_orders(paid: DataFrame) -> DataFrame:
    """Paid orders with cust_key: first non-empty trimmed phone, email, member code."""
    trimmed = [non_empty(F.col(f)) for f in IDENTITY_FIELDS]
    source = None
    for f, t in zip(IDENTITY_FIELDS, trimmed):
        source = (F.when if source is None else source.when)(t.isNotNull(), F.lit(f))
    return (
        paid.withColumn("cust_key", F.coalesce(*trimmed))
        .withColumn("key_source", source)
        .where(F.col("cust_key").isNotNull())
    )


# Stored customer data lies in so many partitions, by a hash of the customer key.
CUSTOMER_BUCKETS = 32


def customer_bucket(cust_key: Column) -> Column:
    """The partition that holds a customer's stored rows."""
    return F.pmod(F.xxhash64(cust_key), F.lit(CUSTOMER_BUCKETS)).cast("int")


def by_customer(current: DataFrame) -> DataFrame:
    """All current orders with their local date, customer key and bucket.

    Orders that don't count for a customer, because they are unpaid or name nobody, have a null key and are spread over
    the buckets by their number.
    """
    paid = (F.col("payment_time") > 0) & (F.col("payment_amount") > 0)
    dated = current.withColumn("order_date", local_date_from_epoch(F.col("order_time"))).withColumn(
        "cust_key", F.when(paid, F.coalesce(*[non_empty(F.col(f)) for f in IDENTITY_FIELDS])))
    return dated.withColumn("bucket", customer_bucket(F.coalesce("cust_key", "order_no")))


def orders_for_day(current: DataFrame, start_epoch: int, end_epoch: int) -> DataFrame:
    """Orders placed in [start_epoch, end_epoch) with a positive payment amount."""
    return current.where(
        (F.col("order_time") >= start_epoch) & (F.col("order_time") < end_epoch) & (F.col("payment_amount") > 0)
    )


def daily_order_stats(current: DataFrame, offset_hours: int = SHOP_UTC_OFFSET_HOURS) -> DataFrame:
    """Per local day: real order count, revenue and half-even rounded average order value."""
    real = current.where((F.col("payment_amount") > 0) & (F.col("order_time") > 0))
    return (
        real.groupBy(local_date_from_epoch(F.col("order_time"), offset_hours).alias("date"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("payment_amount").alias("revenue"))
        .withColumn("aov", F.bround(F.try_divide(F.col("revenue"), F.col("order_count")), 0))
    )



def order_stats_of_days(pages: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``daily_order_stats`` of some days, for which only orders with a version on these days are compared and moved."""
    on_days = local_date_from_epoch(F.col("order_time")).isin(list(days))
    entries = order_entries(pages)
    candidates = entries.where(on_days).select("order_no").distinct()
    current = latest_per_key(entries.join(candidates, "order_no", "left_semi"), ["order_no"], [
        F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()])
    return daily_order_stats(current.where(on_days))
