"""Customer jobs over landed shop order pages: current orders, customer value and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import sources
from mercato.functions.dates import epoch_of_local_midnight
from mercato.functions.labels import AMOUNT_TIER_TOP, amount_tier
from mercato.operators import customers as cops
from mercato.operators import sales as sops
from mercato.operators import shop_orders as so
from mercato.operators.common import latest_per_key, top_k_per_group
from mercato.operators.identity import link_identities
from mercato.plans import calendar
from mercato.plans import sales as sales_plans
from mercato.plans._common import CSV_OPTIONS, export_dir, log, store_for
from mercato.sinks import TableStore

CUSTOMER_SUMMARY = "customer_summary"
CUSTOMER_SUMMARY_SCHEMA = (
    "cust_key string, name string, phone string, email string, member_code string, total_amount bigint, "
    "order_count bigint, first_order date, last_order date, amount_tier string, count_tier string, bucket int"
)
CUSTOMER_ORDERS = "customer_orders"
CUSTOMER_ORDERS_SCHEMA = (
    "order_no string, order_time bigint, payment_time bigint, payment_amount bigint, name string, call string, "
    "email string, member_code string, page_id bigint, fetched_at timestamp, position int, order_date date, "
    "cust_key string, bucket int"
)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched version of every shop order."""
    return so.current_orders(sources.read_order_pages(spark, data_dir))


def keyed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders with their customer key (phone, else e-mail, else member code)."""
    return so.keyed_orders(so.paid_orders(current_orders(spark, data_dir)))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer_summary rows computed from the landed pages."""
    return cops.customer_summary(keyed_orders(spark, data_dir))


def scan_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every order from the landed pages."""
    return current_orders(spark, data_dir)


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that count for customer value: a payment time and a positive amount, with the local date."""
    paid = so.paid_orders(current_orders(spark, data_dir))
    return paid.select("order_no", "order_time", "order_date", "payment_amount")


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer key of every keyed paid order and which contact field gave it."""
    return keyed_orders(spark, data_dir).select("order_no", "cust_key", "key_source")


def build_customer_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild customer_summary and report its stored row count."""
    st = store_for(spark, data_dir, store)
    rows = summary(spark, data_dir).withColumn("bucket", so.customer_bucket(F.col("cust_key")))
    stored = st.overwrite(CUSTOMER_SUMMARY, rows.hint("rebalance", "bucket"), ["bucket"])
    log.info("customer_summary rebuilt with %d rows", st.row_count(CUSTOMER_SUMMARY))
    return stored.select(*cops.SUMMARY_COLUMNS)


def _counted(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("cust_key").isNotNull()).select(
        "cust_key", "order_no", "order_time", "order_date", F.col("payment_amount").alias("amount"))


def customer_orders_flat(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store every current order with its customer, one row each; returns the paid orders that name a customer.

    The table customer_orders is partitioned by a hash of the customer key, so ``orders_of_customer`` reads a small part
    of it, however many orders a customer has.
    """
    st = store_for(spark, data_dir, store)
    rows = so.by_customer(current_orders(spark, data_dir)).hint("rebalance", "bucket").sortWithinPartitions("bucket", "order_no")
    return _counted(st.overwrite(CUSTOMER_ORDERS, rows, ["bucket"]))


def orders_of_customer(store: TableStore, cust_key: str) -> DataFrame:
    """The stored paid orders of one customer, read from the one partition that holds them."""
    orders = store.read(CUSTOMER_ORDERS, CUSTOMER_ORDERS_SCHEMA)
    return _counted(orders.where((F.col("bucket") == so.customer_bucket(F.lit(cust_key))) & (F.col("cust_key") == cust_key)))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key, its paid orders (number, date, amount), newest first."""
    return cops.order_history(keyed_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers grouped by the month of their first order, who comes back in each later month and spends what."""
    return cops.cohort_retention(keyed_orders(spark, data_dir))


def customer_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their share in each spend and frequency tier, empty tiers included."""
    return cops.tier_distribution(summary(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, average spend, repeat buyers and top customers in one row."""
    return cops.customer_kpis(summary(spark, data_dir))


def paid_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with a payment time against all current orders."""
    return cops.paid_order_counts(current_orders(spark, data_dir))


def rank_customers(spark: SparkSession, data_dir: str, sort_col: str = "total_amount",
                   descending: bool = True) -> DataFrame:
    """All customers numbered 1..n by a column (default lifetime amount, highest first)."""
    return cops.rank_customers(summary(spark, data_dir), sort_col, descending)


# The customer list's saved search: the top spend tier, contacts containing "example".
SEARCH_TIER_KIND = "amount"
SEARCH_TIER = AMOUNT_TIER_TOP
SEARCH_TEXT = "example"


def customer_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer as the dashboard lists them, highest lifetime amount first."""
    return cops.list_view(summary(spark, data_dir))


def search_customers(spark: SparkSession, data_dir: str, tier_kind: str | None = None,
                     tier: str | None = None, q: str = "") -> DataFrame:
    """Customers of a tier whose name, phone or e-mail contains a text; all customers by default."""
    return cops.search_customers(summary(spark, data_dir), tier_kind, tier, q)


def saved_customer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers that the list's saved search finds."""
    return search_customers(spark, data_dir, SEARCH_TIER_KIND, SEARCH_TIER, SEARCH_TEXT)


def export_customers_json(spark: SparkSession, data_dir: str, updated_at: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write the customer list as UTF-8 JSON Lines (no key or member code); return the written records.

    ``updated_at`` defaults to the daily run's local time (see ``calendar``).
    """
    stamp = updated_at if updated_at is not None else calendar.run_time_text(spark, data_dir)
    rows = summary(spark, data_dir).select(
        "name", "phone", "email", "total_amount", "order_count",
        cops.date_text("first_order").alias("first_order"), cops.date_text("last_order").alias("last_order"),
        "amount_tier", "count_tier", F.lit(stamp).alias("updated_at"),
    )
    path = export_dir(spark, data_dir, "customers_json", out_dir)
    rows.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return spark.read.schema(rows.schema).json(path)


CSV_HEADER = ["이름", "전화번호", "이메일", "누적금액(원)", "구매횟수", "첫구매일", "최근구매일", "구간"]


def export_customers_csv(spark: SparkSession, data_dir: str, tab: str = "amount", tier: str | None = None,
                         q: str = "", out_dir: str | None = None) -> DataFrame:
    """Write the customers of a search as one CSV folder with a Korean header; return the written records.

    ``tab`` (amount or count) chooses the kind of tier to filter by and to show.
    """
    found = search_customers(spark, data_dir, tab, tier, q)
    rows = found.select(
        "name", "phone", "email", "total_amount", "order_count",
        cops.date_text("first_order").alias("first_order"), cops.date_text("last_order").alias("last_order"),
        F.col("amount_tier" if tab == "amount" else "count_tier").alias("tier"),
    )
    path = export_dir(spark, data_dir, "customers_csv", out_dir)
    rows = store_for(spark, data_dir, None).materialize(rows)
    rows.toDF(*CSV_HEADER).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    # Spark's CSV reader turns a quoted empty field into null, so the written rows are returned as computed.
    return rows


def export_saved_search_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers of the saved search as CSV."""
    return export_customers_csv(spark, data_dir, SEARCH_TIER_KIND, SEARCH_TIER, SEARCH_TEXT)


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key, the person it belongs to: keys linked through shared contact values."""
    paid = so.paid_orders(current_orders(spark, data_dir))
    return link_identities(paid, cops.customer_summary(so.keyed_orders(paid)))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_customer_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of lifetime amount (rank error at most n / accuracy)."""
    agg = summary(spark, data_dir).agg(F.percentile_approx("total_amount", DECILES, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    ).where(F.col("value").isNotNull())


def approx_monthly_buyers(spark: SparkSession, data_dir: str, sketch_bits: int = 16) -> DataFrame:
    """Approximate distinct paying customers per month (standard error 0.4 % with 16 bits) and the exact order count."""
    keyed = keyed_orders(spark, data_dir).where(F.col("order_date").isNotNull())
    return keyed.groupBy(F.date_format("order_date", "yyyy-MM").alias("yearmonth")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cust_key", sketch_bits)).cast("double").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: pages fetched, rate-limited attempts, entries against the announced count.

    Run totals are partially aggregated over all fetches; entries come from the
    latest successful fetch of each page (a limited window, so pages fetched
    very often are reduced before the shuffle). Both sides have one row per run.
    """
    pages = sources.read_order_pages(spark, data_dir)
    ok = F.col("code") == so.OK_CODE
    runs = pages.groupBy("run_id").agg(
        F.count_distinct(F.when(ok, F.col("page_no"))).alias("pages_ok"),
        F.count_if(~ok).alias("failed_attempts"),
        F.max(F.when(ok, F.col("data.pagenation.total_page"))).alias("total_page"),
        F.max(F.when(ok, F.col("data.pagenation.data_count"))).alias("data_count"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    latest = latest_per_key(pages.where(ok), ["run_id", "page_no"],
                            [F.col("fetched_at").desc(), F.col("page_id").desc()])
    entries = latest.groupBy("run_id").agg(
        F.sum(F.coalesce(F.size("data.list"), F.lit(0))).cast("bigint").alias("entries"))
    agg = runs.join(entries, "run_id", "left").withColumn("entries", F.coalesce("entries", F.lit(0)).cast("bigint"))
    complete = (F.col("pages_ok") == F.col("total_page")) & (F.col("entries") == F.col("data_count"))
    return agg.select(
        "run_id", "pages_ok", "failed_attempts", "total_page", "data_count", "entries",
        F.coalesce(complete, F.lit(False)).alias("complete"), "first_fetch", "last_fetch",
    )


def orders_for_day(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Orders of one local day (default: the daily run's report day) with a positive amount."""
    cur = current_orders(spark, data_dir)
    d = day if day is not None else calendar.report_day(spark, data_dir)
    if d is None:
        return cur.limit(0).select("order_no", "order_time", "payment_time", "payment_amount")
    start = epoch_of_local_midnight(d)
    return so.orders_for_day(cur, start, start + 86400).select(
        "order_no", "order_time", "payment_time", "payment_amount"
    )


def daily_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day, the real order count, revenue and average order value."""
    return so.daily_order_stats(current_orders(spark, data_dir))


def tier_product_mix(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per spend tier, the k products with most units bought by that tier's customers."""
    keyed = keyed_orders(spark, data_dir)
    # Only the spend tier is needed: one partially aggregated sum per key.
    tiers = keyed.groupBy("cust_key").agg(F.sum("payment_amount").alias("total_amount")).select(
        "cust_key", amount_tier(F.col("total_amount")).alias("amount_tier"))
    lines = sops.sales_lines(sources.read_export_lines(spark, data_dir), sources.read_oms_orders(spark, data_dir))
    owners = keyed.select("order_no", "cust_key").join(tiers, "cust_key")
    joined = lines.select("order_no", "product", "qty").join(owners, "order_no")
    per = joined.groupBy("amount_tier", "product").agg(
        F.sum("qty").alias("qty"), F.count_distinct("cust_key").alias("buyers")
    )
    ranked = top_k_per_group(per, ["amount_tier"], [F.col("qty").desc(), F.col("product").asc()], k)
    return ranked.select("amount_tier", F.col("rank").cast("int").alias("rank"), "product", "qty", "buyers")


# Reference SQL (DuckDB) for tests: the same results stated directly over the landed tables.
# Unicode white space trim, as in the jobs.
_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+|[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+$', '', 'g')"


def _trim_sql(x: str) -> str:
    return _TRIM.format(x=x)


def _local_date_sql(x: str) -> str:
    return f"CASE WHEN {x} > 0 THEN DATE '1970-01-01' + CAST(floor(({x} + 32400) / 86400) AS INTEGER) END"


SCAN_SHOP_ORDERS_SQL = """
WITH e AS (
  SELECT page_id, fetched_at, unnest(data.list) AS o, unnest(range(len(data.list))) AS position
  FROM order_pages WHERE code = 200
)
SELECT o.order_no AS order_no, o.order_time AS order_time, o.payment.payment_time AS payment_time,
       o.payment.payment_amount AS payment_amount, o.orderer.name AS name, o.orderer."call" AS "call",
       o.orderer.email AS email, o.orderer.member_code AS member_code, page_id, fetched_at,
       CAST(position AS INTEGER) AS position
FROM e WHERE o.order_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_no ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
"""

PAID_ORDERS_SQL = f"""
SELECT order_no, order_time, {_local_date_sql("order_time")} AS order_date, payment_amount
FROM ({SCAN_SHOP_ORDERS_SQL}) WHERE payment_time > 0 AND payment_amount > 0
"""

_KEYED_SQL = f"""
SELECT *, coalesce(c, e, m) AS cust_key,
       CASE WHEN c IS NOT NULL THEN 'call' WHEN e IS NOT NULL THEN 'email' ELSE 'member_code' END AS key_source
FROM (
  SELECT order_no, order_time, payment_amount, {_local_date_sql("order_time")} AS order_date,
         nullif({_trim_sql("name")}, '') AS n, nullif({_trim_sql('"call"')}, '') AS c,
         nullif({_trim_sql("email")}, '') AS e, nullif({_trim_sql("member_code")}, '') AS m
  FROM ({SCAN_SHOP_ORDERS_SQL}) WHERE payment_time > 0 AND payment_amount > 0
) WHERE coalesce(c, e, m) IS NOT NULL
"""

CUSTOMER_IDENTITY_SQL = f"SELECT order_no, cust_key, key_source FROM ({_KEYED_SQL})"

BUILD_CUSTOMER_SUMMARY_SQL = f"""
SELECT *,
  CASE WHEN total_amount < 100000 THEN '10만원미만' WHEN total_amount < 200000 THEN '10-20만원'
       WHEN total_amount < 300000 THEN '20-30만원' WHEN total_amount < 400000 THEN '30-40만원'
       ELSE '40만원이상' END AS amount_tier,
  CASE WHEN order_count = 1 THEN '1회' WHEN order_count = 2 THEN '2회' WHEN order_count = 3 THEN '3회'
       WHEN order_count <= 5 THEN '4-5회' ELSE '6회이상' END AS count_tier
FROM (
  SELECT cust_key,
    coalesce(first(n ORDER BY order_time DESC, order_no DESC) FILTER (WHERE n IS NOT NULL), '') AS name,
    coalesce(first(c ORDER BY order_time DESC, order_no DESC) FILTER (WHERE c IS NOT NULL), '') AS phone,
    coalesce(first(e ORDER BY order_time DESC, order_no DESC) FILTER (WHERE e IS NOT NULL), '') AS email,
    coalesce(first(m ORDER BY order_time DESC, order_no DESC) FILTER (WHERE m IS NOT NULL), '') AS member_code,
    CAST(sum(payment_amount) AS BIGINT) AS total_amount, count(*) AS order_count,
    min(order_date) AS first_order, max(order_date) AS last_order
  FROM ({_KEYED_SQL}) GROUP BY cust_key
)
"""

CUSTOMER_KPIS_SQL = f"""
SELECT count(*) AS customers, CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS revenue,
       CASE WHEN count(*) > 0 THEN CAST(floor(sum(total_amount) / count(*)) AS BIGINT) ELSE 0 END AS avg_per_customer,
       count(*) FILTER (WHERE order_count >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE total_amount >= 400000) AS top_customers
FROM ({BUILD_CUSTOMER_SUMMARY_SQL})
"""

PAID_ORDER_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE payment_time > 0) AS paid_orders, count(*) AS all_orders
FROM ({SCAN_SHOP_ORDERS_SQL})
"""

DAILY_ORDER_STATS_SQL = f"""
SELECT date, order_count, revenue, round_even(revenue / order_count, 0) AS aov FROM (
  SELECT {_local_date_sql("order_time")} AS date, count(*) AS order_count, CAST(sum(payment_amount) AS BIGINT) AS revenue
  FROM ({SCAN_SHOP_ORDERS_SQL}) WHERE payment_amount > 0 AND order_time > 0 GROUP BY 1
)
"""

ORDER_PAGE_AUDIT_SQL = """
WITH ok AS (
  SELECT * FROM order_pages WHERE code = 200
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), latest AS (
  SELECT run_id, CAST(sum(coalesce(len(data.list), 0)) AS BIGINT) AS entries FROM ok GROUP BY run_id
), runs AS (
  SELECT run_id,
    count(DISTINCT page_no) FILTER (WHERE code = 200) AS pages_ok,
    count(*) FILTER (WHERE code <> 200) AS failed_attempts,
    max(data.pagenation.total_page) FILTER (WHERE code = 200) AS total_page,
    max(data.pagenation.data_count) FILTER (WHERE code = 200) AS data_count,
    min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM order_pages GROUP BY run_id
)
SELECT r.run_id, pages_ok, failed_attempts, total_page, data_count, coalesce(l.entries, 0) AS entries,
  coalesce(pages_ok = total_page AND coalesce(l.entries, 0) = data_count, false) AS complete, first_fetch, last_fetch
FROM runs r LEFT JOIN latest l USING (run_id)
"""

CUSTOMER_TIER_DISTRIBUTION_SQL = f"""
WITH s AS ({BUILD_CUSTOMER_SUMMARY_SQL}),
tiers(tier_kind, tier_order, tier) AS (VALUES
  ('amount', 1, '10만원미만'), ('amount', 2, '10-20만원'), ('amount', 3, '20-30만원'), ('amount', 4, '30-40만원'),
  ('amount', 5, '40만원이상'), ('count', 1, '1회'), ('count', 2, '2회'), ('count', 3, '3회'), ('count', 4, '4-5회'),
  ('count', 5, '6회이상')),
c AS (
  SELECT 'amount' AS tier_kind, amount_tier AS tier, count(*) AS n FROM s GROUP BY 2
  UNION ALL SELECT 'count', count_tier, count(*) FROM s GROUP BY 2
)
SELECT t.tier_kind, CAST(t.tier_order AS INTEGER) AS tier_order, t.tier, coalesce(c.n, 0) AS customers,
  CASE WHEN (SELECT count(*) FROM s) > 0 THEN 100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM s) ELSE 0.0 END AS pct
FROM tiers t LEFT JOIN c ON t.tier_kind = c.tier_kind AND t.tier = c.tier
"""

RANK_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_amount DESC, cust_key) AS rank, cust_key, name, total_amount, order_count,
  amount_tier, count_tier
FROM ({BUILD_CUSTOMER_SUMMARY_SQL})
"""

SEARCH_CUSTOMERS_SQL = f"""
SELECT cust_key, name, phone, email, total_amount, order_count, first_order, last_order, amount_tier, count_tier
FROM ({BUILD_CUSTOMER_SUMMARY_SQL})
WHERE amount_tier = '40만원이상'
  AND (contains(lower(name), 'example') OR contains(phone, 'example') OR contains(lower(email), 'example'))
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT cust_key,
  list({{'order_no': order_no, 'order_date': order_date, 'amount': payment_amount}}
       ORDER BY order_time DESC, order_no DESC) AS orders
FROM ({_KEYED_SQL}) GROUP BY cust_key
"""

# Orders of the run's report day 2026-12-31 (local midnight is 15:00 UTC the day before).
ORDERS_FOR_DAY_SQL = f"""
SELECT order_no, order_time, payment_time, payment_amount FROM ({SCAN_SHOP_ORDERS_SQL})
WHERE order_time >= epoch(TIMESTAMP '2026-12-30 15:00:00') AND order_time < epoch(TIMESTAMP '2026-12-31 15:00:00')
  AND payment_amount > 0
"""

TIER_PRODUCT_MIX_SQL = f"""
WITH k AS ({_KEYED_SQL}), s AS ({BUILD_CUSTOMER_SUMMARY_SQL}),
lines AS ({sales_plans.SALES_LINES_SQL}),
j AS (
  SELECT s.amount_tier, l.product, l.qty, k.cust_key FROM lines l
  JOIN k ON l.order_no = k.order_no JOIN s ON s.cust_key = k.cust_key
)
SELECT amount_tier, CAST(rank AS INTEGER) AS rank, product, qty, buyers FROM (
  SELECT amount_tier, product, CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT cust_key) AS buyers,
    row_number() OVER (PARTITION BY amount_tier ORDER BY sum(qty) DESC, product) AS rank
  FROM j GROUP BY amount_tier, product
) WHERE rank <= 10
"""

# The export of the run on 2027-01-01 at 09:00 local time.
EXPORT_CUSTOMERS_JSON_SQL = f"""
SELECT name, phone, email, total_amount, order_count, coalesce(strftime(first_order, '%Y-%m-%d'), '') AS first_order,
  coalesce(strftime(last_order, '%Y-%m-%d'), '') AS last_order, amount_tier, count_tier,
  '2027-01-01 09:00' AS updated_at
FROM ({BUILD_CUSTOMER_SUMMARY_SQL})
"""

EXPORT_CUSTOMERS_CSV_SQL = f"""
SELECT name, phone, email, total_amount, order_count, coalesce(strftime(first_order, '%Y-%m-%d'), '') AS first_order,
  coalesce(strftime(last_order, '%Y-%m-%d'), '') AS last_order, amount_tier AS tier
FROM ({SEARCH_CUSTOMERS_SQL})
"""

CUSTOMER_LIST_VIEW_SQL = f"""
WITH s AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM ({BUILD_CUSTOMER_SUMMARY_SQL}))
SELECT row_number() OVER (ORDER BY total_amount DESC, cust_key) AS rank, cust_key, name,
  CASE WHEN phone = '' THEN '-'
       WHEN len(d) = 11 THEN substr(d, 1, 3) || '-' || substr(d, 4, 4) || '-' || substr(d, 8, 4)
       WHEN len(d) = 10 THEN substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7, 4)
       ELSE phone END AS phone,
  email, total_amount, format('{{:,}}', total_amount) || '원' AS amount_text, order_count,
  coalesce(strftime(first_order, '%Y-%m-%d'), '') AS first_order,
  coalesce(strftime(last_order, '%Y-%m-%d'), '') AS last_order, amount_tier, count_tier
FROM s
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH k AS (SELECT k.cust_key, date_trunc('month', p.order_date) AS m, p.payment_amount
           FROM ({CUSTOMER_IDENTITY_SQL}) k JOIN ({PAID_ORDERS_SQL}) p USING (order_no) WHERE p.order_date IS NOT NULL),
f AS (SELECT cust_key, min(m) AS first FROM k GROUP BY cust_key),
n AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, m) AS INTEGER) AS month_no, cohort_size,
  count(DISTINCT cust_key) AS customers, count(*) AS orders, CAST(sum(payment_amount) AS BIGINT) AS revenue,
  customers / cohort_size AS retention
FROM k JOIN f USING (cust_key) JOIN n USING (first) GROUP BY first, m, cohort_size
"""

CUSTOMER_ORDERS_FLAT_SQL = f"""
SELECT k.cust_key, order_no, c.order_time, CAST(to_timestamp(CASE WHEN c.order_time > 0 THEN c.order_time END)
  AT TIME ZONE 'UTC' + INTERVAL 9 HOUR AS DATE) AS order_date, c.payment_amount AS amount
FROM ({CUSTOMER_IDENTITY_SQL}) k JOIN ({SCAN_SHOP_ORDERS_SQL}) c USING (order_no)
"""
