"""Competitor and model-reply jobs: daily tops, snapshots, parsed analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import sources
from mercato.operators import competitors as ops
from mercato.operators import responses as rops
from mercato.plans._common import store_for
from mercato.sinks import TableStore

COMPETITOR_PRODUCTS = "competitor_products"
COMPETITOR_ANALYSIS = "competitor_analysis"
BRIEFING_ANALYSIS = "briefing_analysis"


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot day's competitor top-5 best sellers and top-3 new arrivals from the latest fetch."""
    return ops.competitor_products(sources.read_competitor_listings(spark, data_dir))


def refresh_competitor_products(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace each snapshot date's rows of competitor_products, rank stored."""
    st = store_for(spark, data_dir, store)
    dates = sources.read_competitor_listings(spark, data_dir).select("snapshot_date").withColumnRenamed(
        "snapshot_date", "date")
    stored = st.replace_keys(COMPETITOR_PRODUCTS, products(spark, data_dir), "date", dates)
    return stored.select(*ops.PRODUCT_COLUMNS)


def parse_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model reply with its parse status (ok, repaired, failed) and recovered JSON."""
    return rops.parse_responses(sources.read_model_responses(spark, data_dir))


def store_briefing_analysis(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the latest usable briefing analysis per date into briefing_analysis; returns the written rows."""
    st = store_for(spark, data_dir, store)
    return st.upsert(BRIEFING_ANALYSIS, rops.briefing_analysis(parse_model_responses(spark, data_dir)), ["date"])


def latest_briefing_analysis(spark: SparkSession, data_dir: str, date: dt.date | None = None) -> DataFrame:
    """The briefing analysis of a day, or of the latest day that has one; a day without one gives no row."""
    analyses = rops.briefing_analysis(parse_model_responses(spark, data_dir))
    if date is not None:
        return analyses.where(F.col("date") == F.lit(date))
    return analyses.orderBy(F.col("date").desc_nulls_last()).limit(1)


def store_competitor_analysis(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the latest competitor analysis per date into competitor_analysis; returns the written rows."""
    st = store_for(spark, data_dir, store)
    return st.upsert(COMPETITOR_ANALYSIS, rops.competitor_analysis(parse_model_responses(spark, data_dir)), ["date"])


def competitor_snapshot(spark: SparkSession, data_dir: str, date: dt.date | None = None) -> DataFrame:
    """A day's competitor products (default: the latest day) with that day's analysis."""
    analysis = rops.competitor_analysis(parse_model_responses(spark, data_dir))
    return ops.snapshot(products(spark, data_dir), analysis, date)


def competitor_best_seller_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that entered the best-seller top five: first and last day, days listed, best rank."""
    return ops.best_seller_debuts(products(spark, data_dir))


# Reference SQL (DuckDB) for tests.
REFRESH_COMPETITOR_PRODUCTS_SQL = """
WITH l AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY snapshot_date, sort_code) AS last_fetch
  FROM competitor_listings WHERE sort_code IN ('POPULAR', 'NEW')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, sort_code ORDER BY position, listing_id) AS rk
  FROM l WHERE fetched_at = last_fetch
)
SELECT snapshot_date AS date, CASE sort_code WHEN 'POPULAR' THEN 'best_seller' ELSE 'new_product' END AS product_type,
  CAST(rk AS INTEGER) AS rank, goodsName AS name,
  CASE WHEN normalPrice > 0 THEN normalPrice WHEN price > 0 THEN price ELSE 0 END AS price,
  coalesce(saleRate, 0) AS sale_rate, coalesce(reviewCount, 0) AS review_count,
  coalesce(reviewScore, 0.0) AS review_score
FROM r WHERE rk <= CASE sort_code WHEN 'POPULAR' THEN 5 ELSE 3 END
"""

COMPETITOR_BEST_SELLER_DEBUTS_SQL = f"""
SELECT name, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days, min(rank) AS best_rank
FROM ({REFRESH_COMPETITOR_PRODUCTS_SQL}) WHERE product_type = 'best_seller' GROUP BY name
"""

_TRIM = (r"regexp_replace({x}, '^[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+|[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+$', "
         r"'', 'g')")
_EXTRACT = ("CASE WHEN contains(raw_text, '```') THEN "
            + _TRIM.format(x="regexp_replace(split_part(" + _TRIM.format(x="raw_text") + ", '```', 2), '^json', '')")
            + " ELSE " + _TRIM.format(x="raw_text") + " END")

PARSE_MODEL_RESPONSES_SQL = f"""
WITH x AS (SELECT *, {_EXTRACT} AS ex FROM model_responses),
c AS (SELECT *, regexp_extract(ex, '(?s)^(.*\\n\\}})', 1) AS cut FROM x),
r AS (
  SELECT *, CASE WHEN contains(ex, chr(10) || '}}') THEN cut
      || repeat(']', greatest(length(cut) - length(replace(cut, '[', '')) - (length(cut) - length(replace(cut, ']', ''))), 0))
      || repeat('}}', greatest(length(cut) - length(replace(cut, '{{', '')) - (length(cut) - length(replace(cut, '}}', ''))), 0))
    END AS fixed
  FROM c
),
v AS (
  SELECT *,
    CASE WHEN coalesce(json_valid(ex), false) THEN json_type(ex) = 'OBJECT' ELSE false END AS ok,
    CASE WHEN coalesce(json_valid(fixed), false) THEN json_type(fixed) = 'OBJECT' ELSE false END AS ok_fixed
  FROM r
)
SELECT response_id, run_date, kind, created_at,
  CASE WHEN ok THEN 'ok' WHEN ok_fixed THEN 'repaired' ELSE 'failed' END AS parse_status,
  CASE WHEN ok THEN ex WHEN ok_fixed THEN fixed END AS json_text
FROM v
"""

_LATEST_BRIEFING_SQL = f"""
SELECT * FROM ({PARSE_MODEL_RESPONSES_SQL}) WHERE kind = 'briefing' AND parse_status <> 'failed'
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY created_at DESC, response_id DESC) = 1
"""

_LATEST_COMPETITOR_SQL = f"""
SELECT * FROM ({PARSE_MODEL_RESPONSES_SQL}) WHERE kind = 'competitor'
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY created_at DESC, response_id DESC) = 1
"""

STORE_COMPETITOR_ANALYSIS_SQL = f"""
SELECT run_date AS date,
  CASE WHEN parse_status = 'failed' THEN '분석 데이터 부족' ELSE json_extract_string(json_text, '$.competitor_highlight') END
    AS competitor_highlight,
  CASE WHEN parse_status = 'failed' THEN '분석 실패' ELSE json_extract_string(json_text, '$.strength') END AS strength,
  CASE WHEN parse_status = 'failed' THEN '' ELSE json_extract_string(json_text, '$.gap') END AS gap,
  CASE WHEN parse_status = 'failed' THEN '' ELSE json_extract_string(json_text, '$.immediate_action') END
    AS immediate_action,
  CASE WHEN parse_status = 'failed' THEN []
       ELSE coalesce(try_cast(json_extract(json_text, '$.benchmark_products') AS STRUCT(name VARCHAR, reason VARCHAR)[]),
                     []) END AS benchmark_products
FROM ({_LATEST_COMPETITOR_SQL})
"""

STORE_BRIEFING_ANALYSIS_SQL = f"""
SELECT run_date AS date, json_extract_string(json_text, '$.overall_assessment') AS overall_assessment,
  coalesce(try_cast(json_extract(json_text, '$.weekly_trends')
                    AS STRUCT("rank" INTEGER, title VARCHAR, description VARCHAR)[]), []) AS weekly_trends,
  coalesce(try_cast(json_extract(json_text, '$.action_items')
                    AS STRUCT(priority INTEGER, action VARCHAR, reason VARCHAR)[]), []) AS action_items,
  coalesce(try_cast(json_extract(json_text, '$.optimization_suggestions') AS VARCHAR[]), [])
    AS optimization_suggestions
FROM ({_LATEST_BRIEFING_SQL})
"""

COMPETITOR_SNAPSHOT_SQL = f"""
WITH p AS ({REFRESH_COMPETITOR_PRODUCTS_SQL})
SELECT p.*, a.competitor_highlight, a.strength, a.gap, a.immediate_action
FROM p LEFT JOIN ({STORE_COMPETITOR_ANALYSIS_SQL}) a USING (date)
WHERE p.date = (SELECT max(date) FROM p)
"""

BRIEFING_ASSESSMENT_SQL = f"""
SELECT run_date AS date, json_extract_string(json_text, '$.overall_assessment') AS overall_assessment
FROM ({_LATEST_BRIEFING_SQL})
"""

LATEST_BRIEFING_ANALYSIS_SQL = f"SELECT * FROM ({STORE_BRIEFING_ANALYSIS_SQL}) ORDER BY date DESC NULLS LAST LIMIT 1"
