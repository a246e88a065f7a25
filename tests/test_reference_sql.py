"""Jobs compared with reference SQL run by DuckDB over the same tables (sf0.01)."""

import datetime as dt
import math

import duckdb
import pytest

from mercato.plans import ads, competitors, customers, fulfilment, messages, sales

TABLES = ["order_pages", "export_lines", "oms_orders", "ad_account_insights", "ad_campaign_insights",
          "competitor_listings", "chat_messages", "chat_allow_list", "model_responses"]

CASES = {
    "product_net_sales": (sales.product_net_sales, sales.PRODUCT_NET_SALES_SQL),
    "customer_cohort_retention": (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    "reconcile_shop_and_oms": (fulfilment.reconcile_shop_and_oms, fulfilment.RECONCILE_SHOP_AND_OMS_SQL),
    "latest_briefing_analysis": (competitors.latest_briefing_analysis, competitors.LATEST_BRIEFING_ANALYSIS_SQL),
    "scan_shop_orders": (customers.scan_shop_orders, customers.SCAN_SHOP_ORDERS_SQL),
    "paid_orders": (customers.paid_orders, customers.PAID_ORDERS_SQL),
    "customer_identity": (customers.customer_identity, customers.CUSTOMER_IDENTITY_SQL),
    "build_customer_summary": (customers.summary, customers.BUILD_CUSTOMER_SUMMARY_SQL),
    "answer_briefing_questions": (messages.answer_briefing_questions, messages.ANSWER_BRIEFING_QUESTIONS_SQL),
    "customer_orders_flat": (customers.customer_orders_flat, customers.CUSTOMER_ORDERS_FLAT_SQL),
    "customer_kpis": (customers.customer_kpis, customers.CUSTOMER_KPIS_SQL),
    "paid_order_counts": (customers.paid_order_counts, customers.PAID_ORDER_COUNTS_SQL),
    "daily_order_stats": (customers.daily_order_stats, customers.DAILY_ORDER_STATS_SQL),
    "scan_oms_orders": (fulfilment.scan_oms_orders, fulfilment.SCAN_OMS_ORDERS_SQL),
    "order_status_summary": (fulfilment.order_status_summary, fulfilment.ORDER_STATUS_SUMMARY_SQL),
    "delivery_backlog_counts": (fulfilment.delivery_backlog_counts, fulfilment.DELIVERY_BACKLOG_COUNTS_SQL),
    "load_product_sales": (sales.load_product_sales, sales.LOAD_PRODUCT_SALES_SQL),
    "sales_load_audit": (sales.sales_load_audit, sales.SALES_LOAD_AUDIT_SQL),
    "refresh_sales_from_oms": (sales.refresh_sales_from_oms, sales.REFRESH_SALES_FROM_OMS_SQL),
    "product_totals": (sales.product_totals, sales.PRODUCT_TOTALS_SQL),
    "top_products": (sales.top_products, sales.TOP_PRODUCTS_SQL),
    "top_products_per_year": (sales.top_products_per_year, sales.TOP_PRODUCTS_PER_YEAR_SQL),
    "monthly_quantity": (sales.monthly_quantity, sales.MONTHLY_QUANTITY_SQL),
    "scan_ad_insights": (ads.scan_ad_insights, ads.SCAN_AD_INSIGHTS_SQL),
    "refresh_campaigns": (ads.campaign_performance, ads.REFRESH_CAMPAIGNS_SQL),
    "top_campaigns": (ads.top_campaigns, ads.TOP_CAMPAIGNS_SQL),
    "refresh_competitor_products": (competitors.products, competitors.REFRESH_COMPETITOR_PRODUCTS_SQL),
    "competitor_best_seller_debuts": (competitors.competitor_best_seller_debuts,
                                      competitors.COMPETITOR_BEST_SELLER_DEBUTS_SQL),
    "order_page_audit": (customers.order_page_audit, customers.ORDER_PAGE_AUDIT_SQL),
    "validate_export_files": (sales.validate_export_files, sales.VALIDATE_EXPORT_FILES_SQL),
    "channel_daily_sales": (fulfilment.channel_daily_sales, fulfilment.CHANNEL_DAILY_SALES_SQL),
    "backlog_by_channel": (fulfilment.backlog_by_channel, fulfilment.BACKLOG_BY_CHANNEL_SQL),
    "refresh_daily_stats": (ads.stats, ads.REFRESH_DAILY_STATS_SQL),
    "attribution_gap": (ads.attribution_gap, ads.ATTRIBUTION_GAP_SQL),
    "monthly_ad_vs_orders": (ads.monthly_ad_vs_orders, ads.MONTHLY_AD_VS_ORDERS_SQL),
    "campaign_roas_band_days": (ads.campaign_roas_band_days, ads.CAMPAIGN_ROAS_BAND_DAYS_SQL),
    "yearly_order_counts": (sales.yearly_order_counts, sales.YEARLY_ORDER_COUNTS_SQL),
    "sales_years": (sales.sales_years, sales.SALES_YEARS_SQL),
    "product_monthly_trend": (sales.product_monthly_trend, sales.PRODUCT_MONTHLY_TREND_SQL),
    "season_top_products": (sales.season_top_products, sales.SEASON_TOP_PRODUCTS_SQL),
    "customer_tier_distribution": (customers.customer_tier_distribution, customers.CUSTOMER_TIER_DISTRIBUTION_SQL),
    "rank_customers": (customers.rank_customers, customers.RANK_CUSTOMERS_SQL),
    "search_customers": (customers.saved_customer_search, customers.SEARCH_CUSTOMERS_SQL),
    "customer_order_history": (customers.customer_order_history, customers.CUSTOMER_ORDER_HISTORY_SQL),
    "delivery_backlog_by_product": (fulfilment.delivery_backlog_by_product, fulfilment.DELIVERY_BACKLOG_BY_PRODUCT_SQL),
    "latest_daily_stats": (ads.latest_daily_stats, ads.LATEST_DAILY_STATS_SQL),
    "recent_period_summary": (ads.recent_period_summary, ads.RECENT_PERIOD_SUMMARY_SQL),
    "latest_campaigns": (ads.latest_campaigns, ads.LATEST_CAMPAIGNS_SQL),
    "weekly_ad_trend": (ads.weekly_ad_trend, ads.WEEKLY_AD_TREND_SQL),
    "orders_for_day": (customers.orders_for_day, customers.ORDERS_FOR_DAY_SQL),
    "tier_product_mix": (customers.tier_product_mix, customers.TIER_PRODUCT_MIX_SQL),
    "export_order_lines_json": (fulfilment.order_lines, fulfilment.EXPORT_ORDER_LINES_JSON_SQL),
    "classify_messages": (messages.classify_messages, messages.CLASSIFY_MESSAGES_SQL),
    "intent_volume_daily": (messages.intent_volume_daily, messages.INTENT_VOLUME_DAILY_SQL),
    "answer_product_questions": (messages.answer_product_questions, messages.ANSWER_PRODUCT_QUESTIONS_SQL),
    "export_customers_json": (customers.export_customers_json, customers.EXPORT_CUSTOMERS_JSON_SQL),
    "export_customers_csv": (customers.export_saved_search_csv, customers.EXPORT_CUSTOMERS_CSV_SQL),
    "customer_list_view": (customers.customer_list_view, customers.CUSTOMER_LIST_VIEW_SQL),
    "export_delivery_manifest": (fulfilment.export_delivery_manifest, fulfilment.EXPORT_DELIVERY_MANIFEST_SQL),
    "daily_summary_line": (ads.daily_summary_line, ads.DAILY_SUMMARY_LINE_SQL),
    "parse_model_responses": (competitors.parse_model_responses, competitors.PARSE_MODEL_RESPONSES_SQL),
    "store_competitor_analysis": (competitors.store_competitor_analysis, competitors.STORE_COMPETITOR_ANALYSIS_SQL),
    "store_briefing_analysis": (competitors.store_briefing_analysis, competitors.STORE_BRIEFING_ANALYSIS_SQL),
    "competitor_snapshot": (competitors.competitor_snapshot, competitors.COMPETITOR_SNAPSHOT_SQL),
    "daily_briefing_kpis": (ads.daily_briefing_kpis, ads.DAILY_BRIEFING_KPIS_SQL),
    "rejected_export_lines": (sales.rejected_export_lines, sales.REJECTED_EXPORT_LINES_SQL),
    "order_memos": (fulfilment.order_memos, fulfilment.ORDER_MEMOS_SQL),
    "filter_allowed_messages": (messages.filter_allowed_messages, messages.FILTER_ALLOWED_MESSAGES_SQL),
    "extract_year_season": (messages.extract_year_season, messages.EXTRACT_YEAR_SEASON_SQL),
}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, duck, name):
    job, sql = CASES[name]
    got = job(spark, f"{data_root}/sf0.01")
    rel = duck.sql(sql)
    want = rel.fetchall()
    cols = got.columns
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], name
    spark_rows = [tuple(r) for r in got.collect()]
    assert _rows(spark_rows) == _rows(want), name
