"""Advertising jobs: insights, daily stats against real orders, campaigns and daily report views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import sources
from mercato.operators import ads as ops
from mercato.operators import responses as rops
from mercato.operators import shop_orders as so
from mercato.operators.common import top_k_per_group
from mercato.plans import calendar
from mercato.plans._common import store_for
from mercato.sinks import TableStore

DAILY_STATS = "daily_stats"
CAMPAIGNS = "campaigns"


def scan_ad_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and campaign insights, latest fetch per day and campaign, with typed metrics and funnel counts."""
    return ops.scan_insights(sources.read_ad_account_insights(spark, data_dir),
                             sources.read_ad_campaign_insights(spark, data_dir))


def account_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account-level insights, latest fetch per day."""
    return ops.scan_insights(sources.read_ad_account_insights(spark, data_dir), None)


def campaign_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed campaign-level insights, latest fetch per day and campaign."""
    return ops.scan_insights(None, sources.read_ad_campaign_insights(spark, data_dir))


def _stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = so.daily_order_stats(so.current_orders(sources.read_order_pages(spark, data_dir)))
    return ops.daily_stats(account_insights(spark, data_dir), orders)


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """daily_stats rows computed from the landed tables."""
    return _stats_by_source(spark, data_dir).select(*ops.DAILY_STATS_COLUMNS)


def refresh_daily_stats(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring daily_stats up to date, one row per date, and return it.

    Unchanged rows keep their ``created_at``. A date that neither side has any more, such as one whose only order
    moved to another day, is removed.
    """
    st = store_for(spark, data_dir, store)
    stored = st.upsert(DAILY_STATS, _stats_by_source(spark, data_dir), ["date"], stamp="created_at", covers=F.lit(True))
    return stored.select(*ops.DAILY_STATS_COLUMNS)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign days with positive spend, with ROAS and CPA (the rows of the campaigns table)."""
    return ops.campaign_performance(campaign_insights(spark, data_dir))


def refresh_campaigns(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace each landed date's campaigns (a date whose campaigns all spent 0 is cleared)."""
    st = store_for(spark, data_dir, store)
    landed_dates = campaign_insights(spark, data_dir).select("date").where(F.col("date").isNotNull())
    stored = st.replace_keys(CAMPAIGNS, campaign_performance(spark, data_dir), "date", landed_dates)
    return stored.select(*ops.CAMPAIGN_COLUMNS)


def top_campaigns(spark: SparkSession, data_dir: str, k: int | None = 3) -> DataFrame:
    """Each day's campaigns ranked by spend, cut to the top k (3 for the digest, 5 for chat, None for all)."""
    return ops.top_campaigns(campaign_performance(spark, data_dir), k)


def latest_campaigns(spark: SparkSession, data_dir: str, date: dt.date | None = None) -> DataFrame:
    """All campaigns of a day (default: the latest day with campaigns), ranked by spend."""
    return ops.latest_campaigns(campaign_performance(spark, data_dir), date)


def weekly_ad_trend(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Account days of the current week so far; the run date defaults to the daily run's date."""
    account = account_insights(spark, data_dir)
    run = run_date if run_date is not None else calendar.run_date(spark, data_dir)
    if run is None:
        return account.limit(0).select("date", "spend", "purchases", F.lit(0.0).alias("roas"))
    return ops.weekly_trend(account, run)


def attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """On days with real orders, shop orders minus the purchases the ad platform claims, labelled."""
    return ops.attribution_gap(stats(spark, data_dir))


def latest_daily_stats(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """The latest n stored days of daily statistics (rows, not calendar days)."""
    return ops.latest_days(stats(spark, data_dir), n)


def recent_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, day count, days with revenue, revenue and spend of the latest 7 days."""
    return ops.period_summary(ops.latest_days(stats(spark, data_dir), 7))


def briefing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed daily briefing analysis per run date (latest usable reply)."""
    return rops.briefing_analysis(rops.parse_responses(sources.read_model_responses(spark, data_dir)))


def competitor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed competitor analysis per run date, with the fallback record for failed replies."""
    return rops.competitor_analysis(rops.parse_responses(sources.read_model_responses(spark, data_dir)))


def briefing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the figures of a briefing, with ROAS band and the same day's assessment."""
    return ops.briefing_kpis(stats(spark, data_dir), briefing_analysis(spark, data_dir), dt.date.max).drop("days_old", "stale")


def daily_briefing_kpis(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per day the briefing figures, band, same-day assessment and staleness as of ``as_of``.

    ``as_of`` defaults to the daily run's date (see ``calendar``).
    """
    s = stats(spark, data_dir)
    day = as_of if as_of is not None else (calendar.run_date(spark, data_dir) or dt.date(1970, 1, 1))
    return ops.briefing_kpis(s, briefing_analysis(spark, data_dir), day)


def daily_summary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Korean summary sentence per day: real orders if any, else ad purchases, else clicks."""
    return ops.summary_lines(stats(spark, data_dir), account_insights(spark, data_dir))


def campaign_roas_band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, how many days fell in each ROAS band, to spot persistently weak campaigns."""
    return ops.campaign_band_days(campaign_performance(spark, data_dir))


def monthly_ad_vs_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ad spend against real shop revenue, with the real return on ad spend."""
    return ops.monthly_ad_vs_orders(stats(spark, data_dir))


def daily_digest(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """One nested record per day for a notifier or a model.

    Fields: the day's KPIs, its top k campaigns by spend, the week-to-date
    account trend as the next morning's report shows it, the competitor
    highlight of the same day, the summary sentence, and the whole record as
    JSON text. All lists are bounded (k campaigns, at most seven trend days).
    """
    s = stats(spark, data_dir)
    account = account_insights(spark, data_dir)
    perf = campaign_performance(spark, data_dir)
    top = top_k_per_group(perf, ["date"], [F.col("spend").desc(), F.col("campaign_id").asc()], k)
    campaigns = top.groupBy("date").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("rank").cast("int").alias("rank"), "campaign_id", "campaign_name", "spend", "roas", "purchases", "cpa"
        ))).alias("top_campaigns")
    )
    trend = ops.week_to_date(account).withColumnRenamed("report_date", "date")
    comp = competitor_analysis(spark, data_dir).select("date", "competitor_highlight")
    lines = ops.summary_lines(s, account)
    kpis = F.struct(*[F.col(c) for c in ops.DAILY_STATS_COLUMNS if c != "date"])
    out = (
        s.join(campaigns, "date", "left")
        .join(trend, "date", "left")
        .join(comp, "date", "left")
        .join(lines, "date", "left")
        .select(
            "date",
            kpis.alias("kpis"),
            F.coalesce("top_campaigns", F.array().cast(campaigns.schema["top_campaigns"].dataType.simpleString()))
            .alias("top_campaigns"),
            F.coalesce("week_trend", F.array().cast(trend.schema["week_trend"].dataType.simpleString()))
            .alias("week_trend"),
            "competitor_highlight",
            F.col("line").alias("summary_line"),
        )
    )
    return out.withColumn("payload", F.to_json(F.struct(*[F.col(c) for c in out.columns])))


# Reference SQL (DuckDB) for tests.
def _metric_sql(x: str) -> str:
    d = f"try_cast(trim({x}) AS DOUBLE)"
    return f"CASE WHEN {d} IS NULL OR isnan({d}) OR isinf({d}) THEN 0.0 ELSE {d} END"


def _sum_actions_sql(col: str, cond: str) -> str:
    return (f"coalesce(list_sum(list_transform(list_filter({col}, lambda a: {cond}), "
            f"lambda a: {_metric_sql('a.value')})), 0.0)")


_P = "contains(a.action_type, 'purchase')"
_C = "contains(a.action_type, 'add_to_cart')"
_I = "contains(a.action_type, 'initiate_checkout')"

SCAN_AD_INSIGHTS_SQL = f"""
WITH raw AS (
  SELECT 'account' AS level, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS VARCHAR) AS campaign_name, fetch_id,
         fetched_at, date_start, spend, impressions, clicks, ctr, actions, action_values FROM ad_account_insights
  UNION ALL
  SELECT 'campaign', campaign_id, campaign_name, fetch_id, fetched_at, date_start, spend, impressions, clicks, ctr,
         actions, action_values FROM ad_campaign_insights
), latest AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY level, date_start, campaign_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT level, try_cast(date_start AS DATE) AS date, campaign_id, campaign_name,
  {_metric_sql("spend")} AS spend, CAST(trunc({_metric_sql("impressions")}) AS BIGINT) AS impressions,
  CAST(trunc({_metric_sql("clicks")}) AS BIGINT) AS clicks, {_metric_sql("ctr")} AS ctr,
  {_sum_actions_sql("actions", _P)} AS purchases,
  {_sum_actions_sql("actions", f"{_C} AND NOT {_P}")} AS add_to_cart,
  {_sum_actions_sql("actions", f"{_I} AND NOT {_P} AND NOT {_C}")} AS initiate_checkout,
  {_sum_actions_sql("action_values", _P)} AS purchase_value, fetched_at
FROM latest
"""

REFRESH_CAMPAIGNS_SQL = f"""
SELECT date, campaign_id, campaign_name, spend,
  CASE WHEN spend > 0 THEN round_even(purchase_value / spend, 2) ELSE 0.0 END AS roas, purchases,
  CASE WHEN purchases > 0 THEN round_even(spend / purchases, 0) ELSE 0.0 END AS cpa, clicks, impressions, ctr
FROM ({SCAN_AD_INSIGHTS_SQL}) WHERE level = 'campaign' AND spend > 0
"""

TOP_CAMPAIGNS_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, campaign_id, campaign_name, spend, roas, purchases, cpa FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY spend DESC, campaign_id) AS rank
  FROM ({REFRESH_CAMPAIGNS_SQL})
) WHERE rank <= 3
"""

_SHOP_DAYS_SQL = """
WITH e AS (
  SELECT page_id, fetched_at, unnest(data.list) AS o, unnest(range(len(data.list))) AS position
  FROM order_pages WHERE code = 200
), cur AS (
  SELECT o.order_time AS t, o.payment.payment_amount AS a FROM e WHERE o.order_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.order_no ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
)
SELECT DATE '1970-01-01' + CAST(floor((t + 32400) / 86400) AS INTEGER) AS date, count(*) AS n,
  CAST(sum(a) AS BIGINT) AS revenue, round_even(sum(a) / count(*), 0) AS aov
FROM cur WHERE a > 0 AND t > 0 GROUP BY 1
"""

REFRESH_DAILY_STATS_SQL = f"""
WITH ad AS (SELECT * FROM ({SCAN_AD_INSIGHTS_SQL}) WHERE level = 'account'),
shop AS ({_SHOP_DAYS_SQL}),
j AS (
  SELECT coalesce(ad.date, shop.date) AS date, coalesce(ad.spend, 0.0) AS spend,
    coalesce(ad.purchase_value, 0.0) AS pv, coalesce(ad.purchases, 0.0) AS purchases,
    coalesce(ad.clicks, 0) AS clicks, coalesce(ad.impressions, 0) AS impressions, coalesce(ad.ctr, 0.0) AS ctr,
    coalesce(ad.add_to_cart, 0.0) AS add_to_cart, coalesce(shop.n, 0) AS n, coalesce(shop.revenue, 0) AS revenue,
    coalesce(shop.aov, 0.0) AS aov
  FROM ad FULL OUTER JOIN shop ON ad.date = shop.date
)
SELECT date, spend, CASE WHEN spend > 0 THEN round_even(pv / spend, 2) ELSE 0.0 END AS ad_roas,
  purchases AS ad_purchases, CASE WHEN purchases > 0 THEN round_even(spend / purchases, 0) ELSE 0.0 END AS ad_cpa,
  clicks, impressions, ctr, add_to_cart, n AS shop_order_count, revenue AS shop_revenue, aov AS shop_aov,
  CASE WHEN spend > 0 THEN round_even(revenue / spend, 2) ELSE 0.0 END AS shop_roas
FROM j WHERE date IS NOT NULL
"""

ATTRIBUTION_GAP_SQL = f"""
SELECT date, shop_order_count, ad_purchases, shop_order_count - CAST(trunc(ad_purchases) AS BIGINT) AS gap,
  CASE WHEN shop_order_count - CAST(trunc(ad_purchases) AS BIGINT) > 0 THEN 'more'
       WHEN shop_order_count - CAST(trunc(ad_purchases) AS BIGINT) < 0 THEN 'fewer' ELSE 'equal' END AS label
FROM ({REFRESH_DAILY_STATS_SQL}) WHERE shop_order_count > 0
"""

MONTHLY_AD_VS_ORDERS_SQL = f"""
SELECT strftime(date, '%Y-%m') AS yearmonth, sum(spend) AS spend, sum(ad_purchases) AS ad_purchases,
  CAST(sum(shop_order_count) AS BIGINT) AS shop_order_count, CAST(sum(shop_revenue) AS BIGINT) AS shop_revenue,
  CASE WHEN sum(spend) > 0 THEN round_even(sum(shop_revenue) / sum(spend), 2) ELSE 0.0 END AS real_roas
FROM ({REFRESH_DAILY_STATS_SQL}) GROUP BY 1
"""

CAMPAIGN_ROAS_BAND_DAYS_SQL = f"""
SELECT campaign_id, arg_max(campaign_name, date) AS campaign_name, count(*) AS days,
  count(*) FILTER (WHERE roas >= 3) AS days_good, count(*) FILTER (WHERE roas >= 1.5 AND roas < 3) AS days_caution,
  count(*) FILTER (WHERE roas < 1.5) AS days_danger, sum(spend) AS spend
FROM ({REFRESH_CAMPAIGNS_SQL}) GROUP BY campaign_id
"""

LATEST_DAILY_STATS_SQL = f"SELECT * FROM ({REFRESH_DAILY_STATS_SQL}) ORDER BY date DESC LIMIT 7"

RECENT_PERIOD_SUMMARY_SQL = f"""
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS days,
  coalesce(list(date ORDER BY date) FILTER (WHERE shop_revenue > 0), []) AS revenue_days,
  CAST(sum(shop_revenue) AS BIGINT) AS revenue, sum(spend) AS spend
FROM ({LATEST_DAILY_STATS_SQL})
"""

LATEST_CAMPAIGNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, campaign_id) AS INTEGER) AS rank, *
FROM ({REFRESH_CAMPAIGNS_SQL}) WHERE date = (SELECT max(date) FROM ({REFRESH_CAMPAIGNS_SQL}))
"""

# The week of a run on Friday 2027-01-01: Monday 2026-12-28 to the report day 2026-12-31.
WEEKLY_AD_TREND_SQL = f"""
SELECT date, spend, purchases, CASE WHEN spend > 0 THEN round_even(purchase_value / spend, 2) ELSE 0.0 END AS roas
FROM ({SCAN_AD_INSIGHTS_SQL})
WHERE level = 'account' AND date BETWEEN DATE '2026-12-28' AND DATE '2026-12-31'
"""

DAILY_SUMMARY_LINE_SQL = f"""
WITH s AS ({REFRESH_DAILY_STATS_SQL}),
pv AS (SELECT date, purchase_value FROM ({SCAN_AD_INSIGHTS_SQL}) WHERE level = 'account'),
j AS (SELECT s.*, coalesce(pv.purchase_value, 0.0) AS k FROM s LEFT JOIN pv USING (date))
SELECT date,
  CASE WHEN shop_order_count > 0 THEN
    '어제 ' || format('{{:,}}', CAST(round_even(spend, 0) AS BIGINT)) || '원 광고비 집행 · 실제 주문 '
    || format('{{:,}}', shop_order_count) || '건 · 실제 매출 ' || format('{{:,}}', shop_revenue)
    || '원 · 객단가 ' || format('{{:,}}', CAST(round_even(shop_aov, 0) AS BIGINT)) || '원 · 광고 ROAS '
    || CAST(ad_roas AS VARCHAR) || 'x'
  WHEN ad_purchases > 0 THEN
    '어제 ' || format('{{:,}}', CAST(round_even(spend, 0) AS BIGINT)) || '원 광고비로 '
    || CAST(CAST(round_even(ad_purchases, 0) AS BIGINT) AS VARCHAR) || '명이 구매했고, 1명당 '
    || format('{{:,}}', CAST(round_even(ad_cpa, 0) AS BIGINT)) || '원 들었으며, 광고비 대비 '
    || CAST(ad_roas AS VARCHAR) || '배 매출 발생 (매출 ' || format('{{:,}}', CAST(round_even(k, 0) AS BIGINT)) || '원)'
  ELSE
    '어제 ' || format('{{:,}}', CAST(round_even(spend, 0) AS BIGINT)) || '원 광고비 집행 · 클릭수 '
    || format('{{:,}}', clicks) || '회'
  END AS line
FROM j
"""


def _briefing_kpis_sql() -> str:
    from mercato.plans.competitors import BRIEFING_ASSESSMENT_SQL

    return f"""
SELECT s.date, spend, ad_roas,
  CASE WHEN ad_roas >= 3 THEN '양호' WHEN ad_roas >= 1.5 THEN '주의' ELSE '위험' END AS roas_band,
  ad_purchases, ad_cpa, shop_order_count, shop_revenue, shop_aov, a.overall_assessment,
  CAST(DATE '2027-01-01' - s.date AS INTEGER) AS days_old, DATE '2027-01-01' - s.date >= 2 AS stale
FROM ({REFRESH_DAILY_STATS_SQL}) s LEFT JOIN ({BRIEFING_ASSESSMENT_SQL}) a USING (date)
"""


# Figures as of the run on 2027-01-01.
DAILY_BRIEFING_KPIS_SQL = _briefing_kpis_sql()
