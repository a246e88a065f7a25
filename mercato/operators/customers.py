"""Customer value: summary per customer key, tiers, KPIs, history, ranking and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.labels import (
    TOP_CUSTOMER_AMOUNT,
    amount_tier,
    amount_tier_labels,
    count_tier,
    count_tier_labels,
)
from mercato.functions.text import format_phone, non_empty, won_text
from mercato.operators.common import global_rank

SUMMARY_COLUMNS = [
    "cust_key", "name", "phone", "email", "member_code", "total_amount", "order_count",
    "first_order", "last_order", "amount_tier", "count_tier",
]


def _latest_non_empty(field: str) -> Column:
    """The trimmed field of the latest order (order_time, then order_no) where it is non-empty."""
    t = non_empty(F.col(field))
    return F.coalesce(F.max_by(t, F.when(t.isNotNull(), F.struct("order_time", "order_no"))), F.lit(""))


def customer_summary(keyed: DataFrame) -> DataFrame:
    """One row per cust_key with lifetime amount, order count, dates, contact fields and tiers.

    A single hash aggregation with map-side partial aggregation, so a very
    frequent key (a shared placeholder phone) is combined before the shuffle.
    """
    agg = keyed.groupBy("cust_key").agg(
        _latest_non_empty("name").alias("name"),
        _latest_non_empty("call").alias("phone"),
        _latest_non_empty("email").alias("email"),
        _latest_non_empty("member_code").alias("member_code"),
        F.sum("payment_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return agg.withColumn("amount_tier", amount_tier(F.col("total_amount"))).withColumn(
        "count_tier", count_tier(F.col("order_count"))
    ).select(*SUMMARY_COLUMNS)


def order_history(keyed: DataFrame) -> DataFrame:
    """Per cust_key the list of its paid orders, newest first (order_time, then order_no)."""
    items = F.sort_array(
        F.collect_list(F.struct("order_time", "order_no", "order_date", F.col("payment_amount").alias("amount"))),
        asc=False,
    )
    return keyed.groupBy("cust_key").agg(items.alias("_items")).select(
        "cust_key",
        F.transform("_items", lambda o: F.struct(o["order_no"].alias("order_no"), o["order_date"].alias("order_date"),
                                                  o["amount"].alias("amount"))).alias("orders"),
    )


def tier_table(spark: SparkSession) -> DataFrame:
    """The ten tiers: kind, 1-based order and label."""
    rows = [("amount", i + 1, t) for i, t in enumerate(amount_tier_labels())]
    rows += [("count", i + 1, t) for i, t in enumerate(count_tier_labels())]
    return spark.createDataFrame(rows, "tier_kind string, tier_order int, tier string")


def tier_distribution(summary: DataFrame) -> DataFrame:
    """Customers and percentage per spend and frequency tier; empty tiers give 0."""
    counts = summary.select(
        F.explode(F.array(
            F.struct(F.lit("amount").alias("tier_kind"), F.col("amount_tier").alias("tier")),
            F.struct(F.lit("count").alias("tier_kind"), F.col("count_tier").alias("tier")),
        )).alias("t")
    ).groupBy("t.tier_kind", "t.tier").agg(F.count(F.lit(1)).alias("customers"))
    tiers = tier_table(summary.sparkSession)
    out = tiers.join(counts, ["tier_kind", "tier"], "left").withColumn(
        "customers", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    )
    total = F.sum("customers").over(Window.partitionBy("tier_kind"))
    return out.withColumn(
        "pct", F.when(total > 0, F.lit(100.0) * F.col("customers") / total).otherwise(F.lit(0.0))
    ).select("tier_kind", "tier_order", "tier", "customers", "pct")


def customer_kpis(summary: DataFrame, top_amount: int = TOP_CUSTOMER_AMOUNT) -> DataFrame:
    """Customers, revenue, floored revenue per customer, repeat buyers and top customers."""
    agg = summary.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_if(F.col("order_count") >= 2).alias("repeat_buyers"),
        F.count_if(F.col("total_amount") >= top_amount).alias("top_customers"),
    )
    return agg.select(
        "customers",
        "revenue",
        F.when(F.col("customers") > 0, F.floor(F.col("revenue") / F.col("customers"))).otherwise(F.lit(0))
        .cast("bigint").alias("avg_per_customer"),
        "repeat_buyers",
        "top_customers",
    )


def rank_customers(summary: DataFrame, sort_col: str = "total_amount", descending: bool = True) -> DataFrame:
    """All customers numbered 1..n by ``sort_col``, the key breaking ties."""
    primary = F.col(sort_col).desc_nulls_last() if descending else F.col(sort_col).asc_nulls_last()
    ranked = global_rank(summary, [primary, F.col("cust_key").asc()])
    return ranked.select("rank", "cust_key", "name", "total_amount", "order_count", "amount_tier", "count_tier")


def search_customers(summary: DataFrame, tier_kind: str | None = None, tier: str | None = None,
                     q: str = "") -> DataFrame:
    """Customers in a tier (when given) whose name, phone or e-mail contains ``q`` (case-insensitive)."""
    out = summary
    if tier_kind is not None and tier is not None:
        out = out.where(F.col("amount_tier" if tier_kind == "amount" else "count_tier") == tier)
    if q:
        needle = F.lower(F.lit(q))
        out = out.where(
            F.coalesce(
                F.lower(F.col("name")).contains(needle)
                | F.col("phone").contains(needle)
                | F.lower(F.col("email")).contains(needle),
                F.lit(False),
            )
        )
    return out.select(
        "cust_key", "name", "phone", "email", "total_amount", "order_count", "first_order", "last_order",
        "amount_tier", "count_tier",
    )


def paid_order_counts(current: DataFrame) -> DataFrame:
    """Orders with a payment time against all orders."""
    return current.agg(
        F.count_if(F.col("payment_time") > 0).alias("paid_orders"), F.count(F.lit(1)).alias("all_orders")
    )


def date_text(c: str) -> Column:
    """A date column as 'YYYY-MM-DD', or '' when null."""
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(""))


def list_view(summary: DataFrame) -> DataFrame:
    """The customer list as the dashboard shows it: ranked by amount, phone and money formatted for reading."""
    ranked = global_rank(summary, [F.col("total_amount").desc(), F.col("cust_key").asc()])
    return ranked.select(
        "rank", "cust_key", "name", format_phone(F.col("phone")).alias("phone"), "email",
        "total_amount", won_text(F.col("total_amount")).alias("amount_text"), "order_count",
        date_text("first_order").alias("first_order"), date_text("last_order").alias("last_order"),
        "amount_tier", "count_tier",
    )


def cohort_retention(keyed: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, their orders and revenue, and their share.

    Orders are first added up per customer and month, so a customer has at most one row per month afterwards.
    """
    monthly = keyed.where(F.col("order_date").isNotNull()).groupBy(
        "cust_key", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("payment_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("cust_key"))
    cohorts = monthly.withColumn("first", first).groupBy(
        "first", F.months_between("month", "first").cast("int").alias("month_no")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # Everybody ordered in the month that named the cohort.
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort"), "month_no", "cohort_size", "customers", "orders", "revenue",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))
