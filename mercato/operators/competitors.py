"""Competitor listings: daily best-seller and new-arrival tops, snapshots and debuts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Listing sort codes, the product type each is stored as, and how many leading positions are kept.
LISTS = (("POPULAR", "best_seller", 5), ("NEW", "new_product", 3))

PRODUCT_COLUMNS = ["date", "product_type", "rank", "name", "price", "sale_rate", "review_count", "review_score"]


def competitor_products(listings: DataFrame) -> DataFrame:
    """Per snapshot date and list, the leading positions of the latest fetch, ranked 1..k."""
    codes = F.create_map(*[F.lit(x) for code, ptype, _ in LISTS for x in (code, ptype)])
    sizes = F.create_map(*[F.lit(x) for code, _, k in LISTS for x in (code, k)])
    rows = listings.where(F.col("sort_code").isin(*[c for c, _, _ in LISTS]))
    # The latest fetch per date and list: a partially aggregated max joined back on (date, list, fetch time).
    last = rows.groupBy("snapshot_date", "sort_code").agg(F.max("fetched_at").alias("fetched_at"))
    latest = rows.join(last, ["snapshot_date", "sort_code", "fetched_at"], "left_semi")
    w = Window.partitionBy("snapshot_date", "sort_code").orderBy("position", "listing_id")
    deepest = max(k for _, _, k in LISTS)
    ranked = latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= deepest).where(
        F.col("rank") <= F.element_at(sizes, F.col("sort_code")))
    price = (
        F.when(F.col("normalPrice") > 0, F.col("normalPrice"))
        .when(F.col("price") > 0, F.col("price"))
        .otherwise(F.lit(0))
    )
    return ranked.select(
        F.col("snapshot_date").alias("date"),
        F.element_at(codes, F.col("sort_code")).alias("product_type"),
        F.col("rank").cast("int").alias("rank"),
        F.col("goodsName").alias("name"),
        price.cast("bigint").alias("price"),
        F.coalesce("saleRate", F.lit(0)).cast("int").alias("sale_rate"),
        F.coalesce("reviewCount", F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce("reviewScore", F.lit(0.0)).cast("double").alias("review_score"),
    )


def snapshot(products: DataFrame, analysis: DataFrame, date: dt.date | None = None) -> DataFrame:
    """One day's products (default: the latest day with products) with that day's analysis."""
    if date is None:
        rows = products.join(products.agg(F.max("date").alias("date")), "date", "left_semi")
    else:
        rows = products.where(F.col("date") == F.lit(date))
    a = analysis.select("date", "competitor_highlight", "strength", "gap", "immediate_action")
    return rows.join(a, "date", "left").select(*PRODUCT_COLUMNS, "competitor_highlight", "strength", "gap",
                                               "immediate_action")


def best_seller_debuts(products: DataFrame) -> DataFrame:
    """Per best-selling product name: first and last day listed, days listed and best rank."""
    best = products.where(F.col("product_type") == "best_seller")
    return best.groupBy("name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.min("rank").alias("best_rank"),
    )
