"""Advertising: typed insights, daily stats against real orders, campaigns and report views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ads import cpa, funnel_count, purchase_value, roas, roas_band
from mercato.functions.dates import week_start
from mercato.functions.numbers import metric_double, metric_long
from mercato.functions.text import won
from mercato.operators.common import global_rank, latest_per_key, top_k_per_group

INSIGHT_COLUMNS = [
    "level", "date", "campaign_id", "campaign_name", "spend", "impressions", "clicks", "ctr",
    "purchases", "add_to_cart", "initiate_checkout", "purchase_value", "fetched_at",
]


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        "level",
        F.try_to_date(F.col("date_start"), "yyyy-MM-dd").alias("date"),
        "campaign_id",
        "campaign_name",
        metric_double(F.col("spend")).alias("spend"),
        metric_long(F.col("impressions")).alias("impressions"),
        metric_long(F.col("clicks")).alias("clicks"),
        metric_double(F.col("ctr")).alias("ctr"),
        funnel_count(F.col("actions"), "purchase").alias("purchases"),
        funnel_count(F.col("actions"), "add_to_cart").alias("add_to_cart"),
        funnel_count(F.col("actions"), "initiate_checkout").alias("initiate_checkout"),
        purchase_value(F.col("action_values")).alias("purchase_value"),
        "fetched_at",
    )


def latest_insights(raw: DataFrame) -> DataFrame:
    """Latest fetch per (level, date_start, campaign_id): greatest fetched_at, then fetch_id."""
    return latest_per_key(raw, ["level", "date_start", "campaign_id"],
                          [F.col("fetched_at").desc(), F.col("fetch_id").desc()])


def scan_insights(account: DataFrame | None, campaign: DataFrame | None) -> DataFrame:
    """Account rows (level 'account') and campaign rows (level 'campaign'), latest fetch, typed.

    Either side may be None to scan only the other.
    """
    parts = []
    if account is not None:
        parts.append(account.select(
            F.lit("account").alias("level"), F.lit(None).cast("bigint").alias("campaign_id"),
            F.lit(None).cast("string").alias("campaign_name"), "*",
        ))
    if campaign is not None:
        parts.append(campaign.withColumn("level", F.lit("campaign")))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return _typed(latest_insights(both)).select(*INSIGHT_COLUMNS)



DAILY_STATS_COLUMNS = [
    "date", "spend", "ad_roas", "ad_purchases", "ad_cpa", "clicks", "impressions", "ctr", "add_to_cart",
    "shop_order_count", "shop_revenue", "shop_aov", "shop_roas",
]


def daily_stats(account: DataFrame, order_stats: DataFrame) -> DataFrame:
    """One row per date on either side; a missing side gives zeros, and ``has_ads`` tells whether ads had results."""
    ads = account.select(
        "date", "spend", "purchases", "add_to_cart", "clicks", "impressions", "ctr", "purchase_value",
        F.lit(True).alias("has_ads"),
    )
    shop = order_stats.select("date", "order_count", "revenue", "aov")
    j = ads.join(shop, "date", "full")

    def z(c: str, t: str = "double"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    spend = z("spend")
    return j.select(
        "date",
        spend.alias("spend"),
        roas(z("purchase_value"), spend).alias("ad_roas"),
        z("purchases").alias("ad_purchases"),
        cpa(spend, z("purchases")).alias("ad_cpa"),
        z("clicks", "bigint").alias("clicks"),
        z("impressions", "bigint").alias("impressions"),
        z("ctr").alias("ctr"),
        z("add_to_cart").alias("add_to_cart"),
        z("order_count", "bigint").alias("shop_order_count"),
        z("revenue", "bigint").alias("shop_revenue"),
        z("aov").alias("shop_aov"),
        roas(z("revenue"), spend).alias("shop_roas"),
        F.coalesce("has_ads", F.lit(False)).alias("has_ads"),
    ).where(F.col("date").isNotNull())


CAMPAIGN_COLUMNS = [
    "date", "campaign_id", "campaign_name", "spend", "roas", "purchases", "cpa", "clicks", "impressions", "ctr",
]


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Campaign days with positive spend, with ROAS and CPA."""
    return campaigns.where(F.col("spend") > 0).select(
        "date", "campaign_id", "campaign_name", "spend",
        roas(F.col("purchase_value"), F.col("spend")).alias("roas"),
        "purchases",
        cpa(F.col("spend"), F.col("purchases")).alias("cpa"),
        "clicks", "impressions", "ctr",
    )


def top_campaigns(perf: DataFrame, k: int | None = 3) -> DataFrame:
    """Campaigns per day ranked by spend (ties by campaign_id), cut to the top k when k is given."""
    ranked = top_k_per_group(perf, ["date"], [F.col("spend").desc(), F.col("campaign_id").asc()], k)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "campaign_id", "campaign_name",
                         "spend", "roas", "purchases", "cpa")


def latest_campaigns(perf: DataFrame, date: dt.date | None = None) -> DataFrame:
    """All campaigns of ``date`` (default: the greatest date present), ranked by spend."""
    if date is None:
        chosen = perf.agg(F.max("date").alias("date"))
        rows = perf.join(chosen, "date", "left_semi")
    else:
        rows = perf.where(F.col("date") == F.lit(date))
    ranked = global_rank(rows, [F.col("spend").desc(), F.col("campaign_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), *CAMPAIGN_COLUMNS)


def weekly_trend(account: DataFrame, run_date: dt.date) -> DataFrame:
    """Account days from the week start to the report day (the day before ``run_date``)."""
    run = F.lit(run_date)
    rows = account.where((F.col("date") >= week_start(run)) & (F.col("date") <= F.date_sub(run, 1)))
    return rows.select("date", "spend", "purchases", roas(F.col("purchase_value"), F.col("spend")).alias("roas"))


def attribution_gap(stats: DataFrame) -> DataFrame:
    """Days with real orders: shop orders minus truncated ad purchases, labelled more, fewer or equal."""
    gap = (F.col("shop_order_count") - F.col("ad_purchases").cast("bigint")).cast("bigint")
    return stats.where(F.col("shop_order_count") > 0).select(
        "date", "shop_order_count", "ad_purchases", gap.alias("gap"),
        F.when(gap > 0, "more").when(gap < 0, "fewer").otherwise("equal").alias("label"),
    )


def latest_days(stats: DataFrame, n: int = 7) -> DataFrame:
    """The n rows with the greatest dates."""
    return stats.orderBy(F.col("date").desc()).limit(n)


def period_summary(latest: DataFrame) -> DataFrame:
    """One row over the given days: date range, day count, days with revenue, revenue and spend."""
    return latest.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sort_array(F.collect_list(F.when(F.col("shop_revenue") > 0, F.col("date")))),
                   F.array().cast("array<date>")).alias("revenue_days"),
        F.coalesce(F.sum("shop_revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
    )


def briefing_kpis(stats: DataFrame, analysis: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily figures with ROAS band, the same day's assessment, age in days at ``as_of`` and staleness."""
    days_old = F.datediff(F.lit(as_of), F.col("date"))
    joined = stats.join(analysis.select("date", "overall_assessment"), "date", "left")
    return joined.select(
        "date", "spend", "ad_roas", roas_band(F.col("ad_roas")).alias("roas_band"), "ad_purchases", "ad_cpa",
        "shop_order_count", "shop_revenue", "shop_aov", "overall_assessment",
        days_old.cast("int").alias("days_old"), (days_old >= 2).alias("stale"),
    )


def roas_text(r):
    """Shortest decimal form with at least one fraction digit."""
    s = r.cast("string")
    plain = F.regexp_replace(r.cast("decimal(38,6)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(s.contains("E"), plain).when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))


def summary_lines(stats: DataFrame, account: DataFrame) -> DataFrame:
    """One Korean sentence per day: real orders if any, else ad purchases, else clicks."""
    pv = account.select("date", "purchase_value")
    j = stats.join(pv, "date", "left").withColumn("purchase_value", F.coalesce("purchase_value", F.lit(0.0)))
    S, C, V, A = won(F.col("spend")), won(F.col("shop_order_count")), won(F.col("shop_revenue")), won(F.col("shop_aov"))
    P = F.bround(F.col("ad_purchases"), 0).cast("bigint").cast("string")
    Q, K, N = won(F.col("ad_cpa")), won(F.col("purchase_value")), won(F.col("clicks"))
    R = roas_text(F.col("ad_roas"))
    with_orders = F.concat(F.lit("어제 "), S, F.lit("원 광고비 집행 · 실제 주문 "), C, F.lit("건 · 실제 매출 "), V,
                           F.lit("원 · 객단가 "), A, F.lit("원 · 광고 ROAS "), R, F.lit("x"))
    with_purchases = F.concat(F.lit("어제 "), S, F.lit("원 광고비로 "), P, F.lit("명이 구매했고, 1명당 "), Q,
                              F.lit("원 들었으며, 광고비 대비 "), R, F.lit("배 매출 발생 (매출 "), K, F.lit("원)"))
    clicks_only = F.concat(F.lit("어제 "), S, F.lit("원 광고비 집행 · 클릭수 "), N, F.lit("회"))
    line = F.when(F.col("shop_order_count") > 0, with_orders).when(F.col("ad_purchases") > 0, with_purchases) \
        .otherwise(clicks_only)
    return j.select("date", line.alias("line"))


def campaign_band_days(perf: DataFrame) -> DataFrame:
    """Per campaign: name on its latest day, days, days per ROAS band and total spend."""
    return perf.groupBy("campaign_id").agg(
        F.max_by("campaign_name", "date").alias("campaign_name"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("roas") >= 3).alias("days_good"),
        F.count_if((F.col("roas") >= 1.5) & (F.col("roas") < 3)).alias("days_caution"),
        F.count_if(F.col("roas") < 1.5).alias("days_danger"),
        F.sum("spend").alias("spend"),
    )


def monthly_ad_vs_orders(stats: DataFrame) -> DataFrame:
    """Per month: ad spend and purchases, real orders and revenue, and the real ROAS."""
    agg = stats.groupBy(F.date_format("date", "yyyy-MM").alias("yearmonth")).agg(
        F.sum("spend").alias("spend"),
        F.sum("ad_purchases").alias("ad_purchases"),
        F.sum("shop_order_count").alias("shop_order_count"),
        F.sum("shop_revenue").alias("shop_revenue"),
    )
    return agg.withColumn("real_roas", roas(F.col("shop_revenue"), F.col("spend")))


def week_to_date(account: DataFrame) -> DataFrame:
    """For every report day d, the account days from week_start(d + 1) to d, as (report_date, trend rows).

    Each account day belongs to at most seven report days, so it is expanded to
    those candidates and joined on equality; no range join is needed.
    """
    cand = account.select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), 6))).alias("report_date"),
        "date", "spend", "purchases", roas(F.col("purchase_value"), F.col("spend")).alias("roas"),
    ).where(week_start(F.date_add(F.col("report_date"), 1)) <= F.col("date"))
    return cand.groupBy("report_date").agg(
        F.sort_array(F.collect_list(F.struct("date", "spend", "purchases", "roas"))).alias("week_trend")
    )

