"""The nightly runs: stored tables brought up to date from all landed data or for single days, with a report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import sources
from mercato.functions.dates import iso_date_prefix
from mercato.operators import ads as aops
from mercato.operators import competitors as cops
from mercato.operators import responses as rops
from mercato.operators import sales as sops
from mercato.operators import shop_orders as so
from mercato.plans import ads, competitors, customers, sales
from mercato.plans._common import log, store_for
from mercato.sinks import TableStore

# Per stored table: the job that writes it, and the columns with its earliest and latest date.
TABLES = {
    sales.PRODUCT_SALES: (sales.rebuild_product_sales, "order_date", "order_date"),
    customers.CUSTOMER_SUMMARY: (customers.build_customer_summary, "first_order", "last_order"),
    ads.DAILY_STATS: (ads.refresh_daily_stats, "date", "date"),
    ads.CAMPAIGNS: (ads.refresh_campaigns, "date", "date"),
    competitors.COMPETITOR_PRODUCTS: (competitors.refresh_competitor_products, "date", "date"),
    competitors.COMPETITOR_ANALYSIS: (competitors.store_competitor_analysis, "date", "date"),
    competitors.BRIEFING_ANALYSIS: (competitors.store_briefing_analysis, "date", "date"),
}


def _content(st: TableStore, name: str, first: str, last: str, status: str) -> DataFrame:
    """One row on what a table holds now; a table never written holds nothing."""
    rows = sales.stored_sales(st) if name == sales.PRODUCT_SALES else st.read(
        name, f"{first} date" if first == last else f"{first} date, {last} date")
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.min(first).alias("first_date"), F.max(last).alias("last_date")
                    ).select(F.lit(name).alias("table_name"), "row_count", "first_date", "last_date",
                             F.lit(status).alias("status"))


def nightly_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write all seven tables and report the rows and dates that each now holds.

    A table whose source can't be read or that can't be written keeps its earlier content and is reported as
    'failed'; the others go on. A second run over the same data changes nothing.
    """
    st = store_for(spark, data_dir, store)
    report = []
    for name, (job, first, last) in TABLES.items():
        try:
            job(spark, data_dir, st)
            status = "ok"
        except (PySparkException, Py4JError):
            log.exception("%s could not be refreshed", name)
            status = "failed"
        report.append((name, first, last, status))
    return reduce(DataFrame.unionByName, [_content(st, *entry) for entry in report])


def _store_stats(spark: SparkSession, data_dir: str, days: Sequence[dt.date], st: TableStore) -> None:
    landed = sources.read_ad_account_insights(spark, data_dir).where(F.col("date_start").isin([f"{day}" for day in days]))
    orders = so.order_stats_of_days(sources.read_order_pages(spark, data_dir), days)
    rows = aops.daily_stats(aops.scan_insights(landed, None), orders)
    st.upsert(ads.DAILY_STATS, rows, ["date"], stamp="created_at", covers=F.col("date").isin(list(days)))


def _store_sales(spark: SparkSession, data_dir: str, days: Sequence[dt.date], st: TableStore) -> None:
    landed = sources.read_oms_orders(spark, data_dir).where(iso_date_prefix(F.col("orderDate")).isin(list(days)))
    months = sorted({f"{day:%Y-%m}" for day in days})
    others = st.read_partitions(sales.OMS_PART, sales.OMS_PART_SCHEMA, "yearmonth", months).where(
        ~F.col("order_date").isin(list(days)))
    st.replace_partitions(sales.OMS_PART, others.unionByName(sops.applied_snapshots(landed)), "yearmonth", months)


def _replace_days(name: str, rows: Callable[[SparkSession, str, list[dt.date]], DataFrame]) -> Callable:
    def store(spark: SparkSession, data_dir: str, days: Sequence[dt.date], st: TableStore) -> None:
        dates = spark.createDataFrame([(day,) for day in days], "date date")
        st.replace_keys(name, rows(spark, data_dir, list(days)), "date", dates)

    return store


def _replies(spark: SparkSession, data_dir: str, days: list[dt.date]) -> DataFrame:
    return rops.parse_responses(sources.read_model_responses(spark, data_dir).where(F.col("run_date").isin(days)))


# Per table with daily rows: the step that stores some days, and what the rows of a day amount to.
DAILY_TABLES = {
    ads.DAILY_STATS: (_store_stats, "shop_revenue"),
    ads.CAMPAIGNS: (_replace_days(ads.CAMPAIGNS, lambda spark, data_dir, days: aops.campaign_performance(aops.scan_insights(
        None, sources.read_ad_campaign_insights(spark, data_dir).where(
            F.col("date_start").isin([f"{day}" for day in days]))))), "spend"),
    sales.PRODUCT_SALES: (_store_sales, "qty * price"),
    competitors.COMPETITOR_PRODUCTS: (_replace_days(
        competitors.COMPETITOR_PRODUCTS, lambda spark, data_dir, days: cops.competitor_products(
            sources.read_competitor_listings(spark, data_dir).where(F.col("snapshot_date").isin(days)))), "null"),
    competitors.COMPETITOR_ANALYSIS: (_replace_days(
        competitors.COMPETITOR_ANALYSIS, lambda *source: rops.competitor_analysis(_replies(*source))), "null"),
    competitors.BRIEFING_ANALYSIS: (_replace_days(
        competitors.BRIEFING_ANALYSIS, lambda *source: rops.briefing_analysis(_replies(*source))), "null"),
}


def store_days(spark: SparkSession, data_dir: str, days: Sequence[dt.date], store: TableStore | None = None) -> DataFrame:
    """The daily run: store the results of one or several days in the six tables with daily rows.

    What an earlier run stored for these days is replaced; other days stay as they are. So repeated runs change nothing
    and days may be stored in any order. A table whose source fails keeps its content and is reported in the log; the
    others go on. Returns per day and table how many rows are stored and what they amount to.
    """
    st = store_for(spark, data_dir, store)
    report = []
    for name, (step, amount) in DAILY_TABLES.items():
        try:
            step(spark, data_dir, days, st)
        except (PySparkException, Py4JError):
            log.exception("%s could not be stored for %s", name, ", ".join(map(str, days)))
        if name == sales.PRODUCT_SALES:
            rows = sales.stored_sales(st).withColumnRenamed("order_date", "date")
        else:
            rows = st.read(name, "date date, shop_revenue bigint, spend double")
        held = rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.expr(f"double({amount})")).alias("amount"))
        missing = None if amount == "null" else 0.0
        report.append(spark.createDataFrame([(day,) for day in days], "day date").join(held, F.col("day") == F.col("date"), "left").select(
            "day", F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("amount", F.lit(missing).cast("double")).alias("amount")))
    return reduce(DataFrame.unionByName, report)


def store_last_week(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """``store_days`` for the seven days up to the last one with advertising results, to make up for missed runs."""
    last = ads.account_insights(spark, data_dir).agg(F.max("date")).first()[0]
    return store_days(spark, data_dir, [last - dt.timedelta(days=back) for back in range(7)] if last else [], store)
