"""Chat message jobs: allowed questions, intents, year and season, product answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mercato import sources
from mercato.operators import messages as ops
from mercato.plans import ads, fulfilment
from mercato.plans.sales import sales_lines


def filter_allowed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages of allow-listed users with non-empty text, each retry kept as its own message."""
    return ops.allowed_messages(sources.read_chat_messages(spark, data_dir),
                                sources.read_chat_allow_list(spark, data_dir))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed messages with their intent label."""
    return ops.classify(filter_allowed_messages(spark, data_dir))


def extract_year_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year and season each allowed chat question asks about."""
    return ops.year_season(filter_allowed_messages(spark, data_dir))


def answer_product_questions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every allowed question, the top products under the year and season it mentions."""
    return ops.answer_product_questions(extract_year_season(spark, data_dir), sales_lines(spark, data_dir), k)


def chat_answer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply to every allowed question about best sellers, the delivery backlog, orders or ad results."""
    asked = ops.answerable(filter_allowed_messages(spark, data_dir))
    stats = ads.stats(spark, data_dir)
    answers = [
        ops.delivery_answer(fulfilment.delivery_backlog_counts(spark, data_dir),
                            fulfilment.delivery_backlog_by_product(spark, data_dir)),
        ops.product_answers(asked.where("topic = 'products'"), sales_lines(spark, data_dir)),
        ops.orders_answer(stats),
        ops.ads_answer(stats),
    ]
    return ops.answer_texts(asked, reduce(DataFrame.unionByName, answers))


def answer_briefing_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply to every allowed request for a briefing: the latest day before it, with a note if that is old."""
    kpis = ads.briefing_figures(spark, data_dir)
    return ops.answer_briefings(ops.briefing_requests(filter_allowed_messages(spark, data_dir)), ops.briefing_texts(kpis))


def intent_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed messages and distinct senders per local day and intent."""
    return ops.intent_volume_daily(classify_messages(spark, data_dir))


# Reference SQL (DuckDB) for tests.
_TRIM = (r"regexp_replace({x}, '^[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+|[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+$', "
         r"'', 'g')")

FILTER_ALLOWED_MESSAGES_SQL = f"""
WITH p AS (
  SELECT msg_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS j FROM chat_messages
), m AS (
  SELECT msg_id, received_at, coalesce(json_extract_string(j, '$.userRequest.user.id'), 'unknown') AS user_id,
         {_TRIM.format(x="json_extract_string(j, '$.userRequest.utterance')")} AS utterance
  FROM p
)
SELECT * FROM m WHERE user_id IN (SELECT user_id FROM chat_allow_list) AND utterance <> ''
"""

EXTRACT_YEAR_SEASON_SQL = f"""
SELECT msg_id, CAST(nullif(regexp_extract(utterance, '(20[0-9]{{2}})', 1), '') AS INTEGER) AS year,
  CASE WHEN contains(utterance, '봄') THEN 'spring' WHEN contains(utterance, '여름') THEN 'summer'
       WHEN contains(utterance, '가을') THEN 'fall' WHEN contains(utterance, '겨울') THEN 'winter'
       WHEN contains(utterance, 'spring') THEN 'spring' WHEN contains(utterance, 'summer') THEN 'summer'
       WHEN contains(utterance, 'fall') THEN 'fall' WHEN contains(utterance, 'winter') THEN 'winter' END AS season
FROM ({FILTER_ALLOWED_MESSAGES_SQL})
"""


def _intent_case_sql() -> str:
    from mercato.operators.messages import DEFAULT_INTENT, INTENT_RULES

    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(utterance, '{k}')" for k in kws) + f" THEN '{label}'"
        for label, kws in INTENT_RULES
    )
    return f"CASE {whens} ELSE '{DEFAULT_INTENT}' END"


CLASSIFY_MESSAGES_SQL = f"""
SELECT msg_id, received_at, user_id, utterance, {_intent_case_sql()} AS intent
FROM ({FILTER_ALLOWED_MESSAGES_SQL})
"""

INTENT_VOLUME_DAILY_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor((epoch(received_at) + 32400) / 86400) AS INTEGER) AS date, intent,
  count(*) AS messages, count(DISTINCT user_id) AS users
FROM ({CLASSIFY_MESSAGES_SQL}) GROUP BY 1, 2
"""


def _answers_sql() -> str:
    from mercato.plans.sales import SALES_LINES_SQL

    return f"""
WITH q AS ({EXTRACT_YEAR_SEASON_SQL}),
f AS (SELECT DISTINCT year, season FROM q),
l AS (
  SELECT *, CASE WHEN month IN (3, 4, 5) THEN 'spring' WHEN month IN (6, 7, 8) THEN 'summer'
                 WHEN month IN (9, 10, 11) THEN 'fall' WHEN month IN (12, 1, 2) THEN 'winter' END AS s
  FROM ({SALES_LINES_SQL})
),
per AS (
  SELECT f.year AS fy, f.season AS fs, l.product, CAST(sum(l.qty) AS BIGINT) AS total_qty,
    count(DISTINCT l.order_no) AS order_count
  FROM f JOIN l ON (f.year IS NULL OR l.year = f.year) AND (f.season IS NULL OR l.s = f.season)
  GROUP BY 1, 2, 3
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY fy, fs ORDER BY total_qty DESC, product) AS rank FROM per
  QUALIFY rank <= 10
)
SELECT q.msg_id, CAST(top.rank AS INTEGER) AS rank, top.product, top.total_qty, top.order_count
FROM q JOIN top ON q.year IS NOT DISTINCT FROM top.fy AND q.season IS NOT DISTINCT FROM top.fs
"""


ANSWER_PRODUCT_QUESTIONS_SQL = _answers_sql()

STREAM_MESSAGE_INTENTS_SQL = f"""
SELECT c.msg_id, c.received_at, c.user_id, c.utterance, c.intent, y.year, y.season
FROM ({CLASSIFY_MESSAGES_SQL}) c JOIN ({EXTRACT_YEAR_SEASON_SQL}) y USING (msg_id)
"""

ANSWER_BRIEFING_QUESTIONS_SQL = f"""
WITH k AS ({ads.DAILY_BRIEFING_KPIS_SQL}),
m AS (
  SELECT msg_id, DATE '1970-01-01' + CAST(floor((epoch(received_at) + 32400) / 86400) AS INTEGER) AS day
  FROM ({FILTER_ALLOWED_MESSAGES_SQL}) WHERE regexp_matches(utterance, '브리핑|요약|리포트|현황') AND NOT regexp_matches(
    utterance, '대기|미발송|팔리는|인기|순위|베스트셀러|best|매출|주문|객단가|AOV|광고|ROAS|CPA|재고|입고|출고|경쟁')
),
d AS (SELECT *, (SELECT max(date) FROM k WHERE date < m.day) AS data_date FROM m),
a AS (
  SELECT msg_id, data_date, CAST(day - data_date AS INTEGER) AS days_old, CASE WHEN data_date IS NULL
    THEN '아직 수집된 브리핑 데이터가 없습니다.' ELSE concat_ws(chr(10), '📊 ' || data_date || ' 브리핑',
    CASE WHEN shop_revenue > 0 THEN format('주문 {{:,}}건 / 매출 {{:,}}원 / 객단가 {{:,}}원', shop_order_count, shop_revenue,
      CAST(trunc(shop_aov) AS BIGINT)) END,
    format('광고비 {{:,}}원 / ROAS {{}}x ({{}})', CAST(trunc(spend) AS BIGINT), CAST(ad_roas AS VARCHAR), roas_band),
    format('전환 {{:,}}건 / CPA {{:,}}원', CAST(trunc(ad_purchases) AS BIGINT), CAST(trunc(ad_cpa) AS BIGINT)),
    CASE WHEN overall_assessment <> '' THEN '총평: ' || overall_assessment END,
    CASE WHEN day - data_date >= 2 THEN '⚠️ ' || (day - data_date) || '일 전 데이터' END) END AS answer
  FROM d LEFT JOIN k ON data_date = date
)
SELECT *, CASE WHEN length(answer) > 950 THEN left(answer, 947) || '...' ELSE answer END AS message FROM a
"""
