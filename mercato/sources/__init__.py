"""Typed readers of the landed tables (explicit schemas, nested fields included)."""
from mercato.sources.landed import (
    read_ad_account_insights,
    read_ad_campaign_insights,
    read_chat_allow_list,
    read_chat_messages,
    read_competitor_listings,
    read_export_lines,
    read_model_responses,
    read_oms_orders,
    read_order_pages,
    table_path,
)

__all__ = [
    "read_ad_account_insights",
    "read_ad_campaign_insights",
    "read_chat_allow_list",
    "read_chat_messages",
    "read_competitor_listings",
    "read_export_lines",
    "read_model_responses",
    "read_oms_orders",
    "read_order_pages",
    "table_path",
]
