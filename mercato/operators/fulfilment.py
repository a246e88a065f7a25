"""Order-management documents: current orders, flattened lines, shipping backlog, memo report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import iso_date_prefix, local_date_from_epoch
from mercato.functions.labels import WAITING_FOR_SHIPMENT, status_label
from mercato.functions.text import options_text, short_product_name, utrim
from mercato.operators.common import latest_per_key, top_k_per_group
from mercato.operators.sales import item_count, oms_item_lines


def latest_oms_orders(oms: DataFrame) -> DataFrame:
    """Current OMS orders: per orderNo the row with the greatest landed_at, then batch_id."""
    return latest_per_key(oms, ["orderNo"], [F.col("landed_at").desc(), F.col("batch_id").desc()])


def _date_limits(order_date: Column, date_from: dt.date | None, date_to: dt.date | None) -> Column:
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (order_date >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (order_date <= F.lit(date_to))
    return F.coalesce(cond, F.lit(False))


def scan_orders(current: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None,
                statuses: Sequence[str] | None = None) -> DataFrame:
    """One row per current order, optionally limited by inclusive order dates and statuses."""
    out = current.select(
        F.col("orderNo").alias("order_no"),
        iso_date_prefix(F.col("orderDate")).alias("order_date"),
        F.col("sectionStatusCd").alias("status"),
        F.col("saleChannelName").alias("channel"),
        F.col("paymentPrice").alias("payment_price"),
        item_count().cast("int").alias("item_count"),
        "batch_id",
        "landed_at",
    )
    if date_from is not None or date_to is not None:
        out = out.where(_date_limits(F.col("order_date"), date_from, date_to))
    if statuses is not None:
        out = out.where(F.col("status").isin(*statuses))
    return out


def order_lines(current: DataFrame, status_override: str | None = None) -> DataFrame:
    """One row per item of the current orders, with order, recipient, product and status fields."""
    items = oms_item_lines(current)
    status = F.lit(status_override) if status_override is not None else F.col("sectionStatusCd")
    return items.select(
        F.col("orderNo").alias("order_no"),
        "section_index",
        "item_index",
        F.substring("orderDate", 1, 10).alias("order_date"),
        F.col("ordererName").alias("orderer"),
        F.col("receiverName").alias("receiver"),
        F.col("receiverPhone").alias("phone"),
        F.col("receiverAddress").alias("address"),
        F.col("saleChannelName").alias("channel"),
        F.col("item.prodName").alias("product"),
        options_text(F.col("item.optionInfo")).alias("option"),
        F.coalesce("item.qty", F.lit(1)).cast("bigint").alias("qty"),
        F.coalesce("item.itemPrice", F.lit(0)).cast("bigint").alias("price"),
        status.alias("status"),
    )


def _first_delivery_address(d: Column) -> Column:
    joined = F.concat(F.coalesce(d["addr1"], F.lit("")), F.lit(" "), F.coalesce(d["addr2"], F.lit("")))
    return F.when(d.isNotNull(), utrim(joined))


def waiting_lines(current: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Items of current orders waiting for shipment, with the first delivery entry's recipient."""
    waiting = current.where(F.col("sectionStatusCd") == WAITING_FOR_SHIPMENT).withColumn(
        "_order_date", iso_date_prefix(F.col("orderDate"))
    )
    if date_from is not None or date_to is not None:
        waiting = waiting.where(_date_limits(F.col("_order_date"), date_from, date_to))
    items = oms_item_lines(waiting).withColumn("_d", F.get(F.col("orderDeliveryList"), 0))
    return items.select(
        F.col("orderNo").alias("order_no"),
        "section_index",
        "item_index",
        F.col("_order_date").alias("order_date"),
        F.col("saleChannelName").alias("channel"),
        F.col("ordererName").alias("orderer"),
        F.col("_d.receiverName").alias("receiver"),
        F.col("_d.receiverCall").alias("phone"),
        F.col("_d.zipcode").alias("zipcode"),
        _first_delivery_address(F.col("_d")).alias("address"),
        F.col("item.prodName").alias("product"),
        options_text(F.col("item.optionInfo")).alias("option"),
        F.coalesce("item.qty", F.lit(1)).cast("bigint").alias("qty"),
        F.coalesce("item.itemPrice", F.lit(0)).cast("bigint").alias("price"),
    )


def backlog_counts(waiting: DataFrame) -> DataFrame:
    """Distinct waiting orders, waiting lines and waiting units."""
    return waiting.agg(
        F.count_distinct("order_no").alias("waiting_orders"),
        F.count(F.lit(1)).alias("waiting_lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("waiting_qty"),
    )


def backlog_by_product(waiting: DataFrame, k: int = 5) -> DataFrame:
    """The k short product names with most waiting units, ranked."""
    per = waiting.groupBy(short_product_name(F.col("product")).alias("short_name")).agg(F.sum("qty").alias("qty"))
    top = per.orderBy(F.col("qty").desc(), F.col("short_name").asc()).limit(k)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                             [F.col("qty").desc(), F.col("short_name").asc()], None)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "short_name", "qty")


def backlog_by_channel(waiting: DataFrame) -> DataFrame:
    """Waiting orders, lines, units and the oldest order date per channel."""
    return waiting.groupBy("channel").agg(
        F.count_distinct("order_no").alias("waiting_orders"),
        F.count(F.lit(1)).alias("waiting_lines"),
        F.sum("qty").alias("waiting_qty"),
        F.min("order_date").alias("oldest_order_date"),
    )


def _minute_text(c: Column) -> Column:
    return F.replace(F.substring(c, 1, 16), F.lit("T"), F.lit(" "))


def _payment_method() -> Column:
    """First non-empty method of the last payment entry that has one; '' if none."""
    per_entry = F.transform(
        F.col("paymentInfo.paymentList"),
        lambda e: F.filter(
            F.transform(e["data"], lambda d: d["easy"]["bodyData"]["paymentMethod"]),
            lambda m: m.isNotNull() & (m != ""),
        ),
    )
    having = F.filter(per_entry, lambda ms: F.coalesce(F.size(ms), F.lit(0)) > 0)
    last = F.try_element_at(having, F.lit(-1))
    return F.coalesce(F.try_element_at(last, F.lit(1)), F.lit(""))


def memo_report(current: DataFrame) -> DataFrame:
    """One row per current order with a live memo (isDel other than 'Y'; missing is live)."""
    live = F.filter(F.col("orderMemos"), lambda m: F.coalesce(m["isDel"] != "Y", F.lit(True)))
    items = F.flatten(F.transform(
        F.col("orderSectionList"),
        lambda s: F.coalesce(s["orderSectionItemList"], F.array().cast(
            "array<struct<orderSectionItemNo: string, prodName: string, qty: bigint, itemPrice: bigint, "
            "baseItemPrice: bigint, imageUrl: string, optionInfo: array<struct<key: string, value: string>>>>")),
    ))
    d = F.get(F.col("orderDeliveryList"), 0)
    with_live = current.withColumn("_live", live).where(F.coalesce(F.size("_live"), F.lit(0)) > 0)
    return with_live.select(
        F.col("orderNo").alias("order_no"),
        _minute_text(F.col("orderDate")).alias("order_time"),
        status_label(F.col("sectionStatusCd")).alias("status_label"),
        F.col("saleChannelName").alias("channel"),
        F.col("paymentPrice").alias("payment_price"),
        F.col("paymentInfo.totalPrice").alias("total_price"),
        F.col("paymentInfo.totalDeliveryPrice").alias("delivery_price"),
        F.col("paymentInfo.totalDiscountPrice").alias("discount_price"),
        _payment_method().alias("payment_method"),
        d["receiverName"].alias("receiver"),
        _first_delivery_address(d).alias("address"),
        F.coalesce(F.transform(items, lambda i: F.struct(
            i["prodName"].alias("name"),
            options_text(i["optionInfo"], ": ", " / ").alias("option"),
            F.coalesce(i["qty"], F.lit(1)).cast("bigint").alias("qty"),
            F.coalesce(i["itemPrice"], F.lit(0)).cast("bigint").alias("price"),
        )), F.array()).alias("items"),
        F.transform(F.col("_live"), lambda m: F.struct(
            m["memo"].alias("memo"), m["name"].alias("name"), _minute_text(m["wtime"]).alias("wtime"),
            m["isDone"].alias("isDone"),
        )).alias("memos"),
    )


def status_summary(scanned: DataFrame) -> DataFrame:
    """Orders and payment total per status label."""
    return scanned.groupBy(status_label(F.col("status")).alias("status_label")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_price"), F.lit(0)).cast("bigint").alias("payment_total"),
    )


def channel_daily_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and item revenue per order date and channel."""
    return lines.groupBy(iso_date_prefix(F.col("order_date")).alias("order_date"), "channel").agg(
        F.count_distinct("order_no").alias("orders"),
        F.sum("qty").alias("qty"),
        F.sum(F.col("qty") * F.col("price")).alias("revenue"),
    )


def reconcile_orders(shop: DataFrame, oms: DataFrame) -> DataFrame:
    """Orders that one side lacks or whose amounts differ.

    ``shop`` holds current shop orders, ``oms`` the rows of ``scan_orders``. An unpaid order need not reach the
    order-management system, and a paid one only within the dates that its documents cover.
    """
    paid = F.coalesce((F.col("payment_time") > 0) & (F.col("payment_amount") > 0), F.lit(False))
    left = shop.select("order_no", paid.alias("paid"), local_date_from_epoch(F.col("order_time")).alias("shop_date"),
                       F.col("payment_amount").alias("shop_amount"), F.lit(True).alias("in_shop"))
    right = oms.select("order_no", F.col("order_date").alias("oms_date"), F.col("payment_price").alias("oms_amount"),
                       F.lit(True).alias("in_oms"))
    covered = oms.agg(F.struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))).scalar()
    issue = F.when(F.col("in_shop").isNull(), "missing_in_shop").when(
        F.col("in_oms").isNull(),
        F.when(F.col("paid") & F.col("shop_date").between(covered["first"], covered["last"]), "missing_in_oms"),
    ).when(~F.col("shop_amount").eqNullSafe(F.col("oms_amount")), "amount_differs")
    return left.join(right, "order_no", "full_outer").withColumn("issue", issue).where("issue is not null").select(
        "order_no", "issue", F.coalesce("shop_date", "oms_date").alias("order_date"), "shop_amount", "oms_amount")
