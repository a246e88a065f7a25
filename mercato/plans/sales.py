"""Product sales jobs: load exports, refresh from OMS snapshots, rankings and trends.

"Sales lines" are the cleaned export lines together with the refreshed OMS
lines. The stored table product_sales has one part for each: loading files
writes the export lines, refreshing writes the OMS lines, and readers lay the
OMS lines over the export lines. So no refresh can lose or change an export
line, and the order of loads and refreshes doesn't matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato import sources
from mercato.operators import sales as ops
from mercato.plans._common import log, store_for
from mercato.sinks import TableStore
from mercato.sources.exports import existing_files, export_records, numbered_lines

PRODUCT_SALES = "product_sales"
EXPORT_PART = f"{PRODUCT_SALES}/exports"
OMS_PART = f"{PRODUCT_SALES}/oms"
PRODUCT_SALES_SCHEMA = (
    "file_name string, line_no bigint, order_no string, order_date date, year int, month int, "
    "product string, product_code string, option_name string, qty bigint, price bigint, status string, "
    "yearmonth string"
)
OMS_PART_SCHEMA = (
    "order_no string, order_date date, year int, month int, product string, product_code string, option_name string, "
    "qty bigint, price bigint, status string, batch_id bigint, landed_at timestamp, yearmonth string"
)


def stored_sales(store: TableStore) -> DataFrame:
    """The rows of product_sales in a store: export lines with the OMS lines laid over them."""
    return ops.lay_over(store.read(EXPORT_PART, PRODUCT_SALES_SCHEMA), store.read(OMS_PART, OMS_PART_SCHEMA))


def sales_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """All product_sales lines: those of a store, or else computed from the landed exports and OMS orders."""
    if store is not None:
        return stored_sales(store).select(*ops.SALES_COLUMNS)
    return ops.sales_lines(sources.read_export_lines(spark, data_dir), sources.read_oms_orders(spark, data_dir))


def _load(st: TableStore, lines: DataFrame) -> DataFrame:
    """Replace the export lines of product_sales, log the load audit and return the stored rows."""
    seen = Observation("export lines")
    parsed = ops.parse_export_lines(lines).observe(
        seen, F.count(F.lit(1)).alias("merged"), F.count_if(F.col("drop_reason").isNull()).alias("valid"))
    rows = ops.kept_lines(parsed)
    stored = st.overwrite(EXPORT_PART, rows.hint("rebalance", "yearmonth"), ["yearmonth"])
    kept = stored.agg(F.count(F.lit(1)).alias("kept"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
                      ).first()
    log.info("product_sales: %d lines merged, %d valid, %d duplicates removed, %d kept, from %s to %s",
             seen.get["merged"], seen.get["valid"], seen.get["valid"] - kept["kept"], kept["kept"], kept["first"], kept["last"])
    return stored


def load_product_sales(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest all landed exports of both layouts, clean and deduplicate, and replace the export lines of product_sales.

    The log tells how many lines were merged, dropped and kept, as ``sales_load_audit`` does.
    """
    return _load(store_for(spark, data_dir, store), sources.read_export_lines(spark, data_dir))


def ingest_export_files(spark: SparkSession, paths: list[str], store: TableStore) -> DataFrame:
    """Replace the export lines of product_sales by those of sales export files (CSV, both layouts).

    Listed files that don't exist are reported and skipped; it is an error when none exists.
    """
    with numbered_lines(export_records(spark, existing_files(spark, paths))) as lines:
        return _load(store, lines).drop("line_no")


def refresh_sales_from_oms(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply every landed OMS snapshot in landing order to product_sales and return the final lines.

    The final lines are computed in one pass (see ``apply_snapshots``). An input without lines changes nothing.
    """
    st = store_for(spark, data_dir, store)
    lines = st.materialize(ops.applied_snapshots(sources.read_oms_orders(spark, data_dir)))
    if not lines.isEmpty():
        st.overwrite(OMS_PART, lines.hint("rebalance", "yearmonth"), ["yearmonth"])
    return lines.select(*ops.SALES_COLUMNS)


def rebuild_product_sales(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load all landed exports and apply all landed OMS snapshots; returns the stored rows of product_sales.

    The table stays as it was if either source is missing.
    """
    st = store_for(spark, data_dir, store)
    sources.read_oms_orders(spark, data_dir)
    load_product_sales(spark, data_dir, st)
    refresh_sales_from_oms(spark, data_dir, st)
    return stored_sales(st)


def sales_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines merged, valid, removed as duplicates and kept, the kept date range and whether data exists."""
    return ops.load_audit(sources.read_export_lines(spark, data_dir))


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export data line the load drops, with the reason."""
    return ops.rejected_lines(sources.read_export_lines(spark, data_dir))


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header width, layout, data and short lines, and whether the header labels fit."""
    return ops.validate_files(sources.read_export_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 20, year: int | None = None,
                 season: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Products ranked by units, optionally within a year and season, with orders, revenue and sale dates."""
    return ops.top_products(sales_lines(spark, data_dir, store), k=k, year=year, season=season)


def product_totals(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Lifetime units, distinct orders, revenue, first and last sale per product name."""
    return ops.product_totals(sales_lines(spark, data_dir, store))


def top_products_per_year(spark: SparkSession, data_dir: str, k: int = 10, store: TableStore | None = None) -> DataFrame:
    """The best-selling products by units in each year."""
    return ops.top_products_per_year(sales_lines(spark, data_dir, store), k)


def season_top_products(spark: SparkSession, data_dir: str, k: int = 10, store: TableStore | None = None) -> DataFrame:
    """The best-selling products by units for every year and season."""
    return ops.season_top_products(sales_lines(spark, data_dir, store), k)


def yearly_order_counts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct orders with sales lines per year."""
    return ops.yearly_order_counts(sales_lines(spark, data_dir, store))


def monthly_quantity(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units per calendar month, one row per year with twelve month columns."""
    return ops.monthly_quantity(sales_lines(spark, data_dir, store))


def product_monthly_trend(spark: SparkSession, data_dir: str, keyword: str | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Units and distinct orders per month, for all products or those matching a keyword."""
    return ops.product_monthly_trend(sales_lines(spark, data_dir, store), keyword)


def sales_years(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The years that have sales lines."""
    return ops.sales_years(sales_lines(spark, data_dir, store))


def approx_distinct_orders_by_product(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct orders per product (HyperLogLog sketches) with exact units."""
    return ops.approx_distinct_orders_by_product(sales_lines(spark, data_dir, store))


def product_net_sales(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per product, the units and revenue left after cancellations and returns, and the share lost to them."""
    return ops.net_sales(sales_lines(spark, data_dir, store))


# First month of the quarter that buyers plan stock for.
PLANNED_FROM = dt.date(2026, 10, 1)


def forecast_product_demand(spark: SparkSession, data_dir: str, cutoff: dt.date = PLANNED_FROM,
                            store: TableStore | None = None) -> DataFrame:
    """Expected units per product for the three months from ``cutoff`` on, beside last year's and the real ones."""
    return ops.forecast_demand(sales_lines(spark, data_dir, store), cutoff)


# Reference SQL (DuckDB) for tests: exports parsed by layout, cleaned and deduplicated; OMS
# snapshots applied; rankings over both.
_TRIM = (r"regexp_replace({x}, '^[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+|[\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+$', "
         r"'', 'g')")
_PLAIN = r"regexp_full_match({x}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')"
_CODE = r"coalesce(regexp_extract({x}, '\[([A-Z]{{2,}}[\pL\pN\pM_]*)\]', 1), '')"


def _num_sql(x: str, default: int) -> str:
    return (f"CASE WHEN {_PLAIN.format(x=x)} THEN CAST(trunc(CAST(trim({x}) AS DECIMAL(38,10))) AS BIGINT) "
            f"ELSE {default} END")


_PARSED_EXPORTS_SQL = f"""
WITH hdr AS (SELECT file_name, max(len(cells)) AS n FROM export_lines WHERE line_no = 0 GROUP BY file_name),
raw AS (
  SELECT l.file_name, l.line_no, coalesce(h.n, 0) >= 55 AS legacy, l.cells FROM export_lines l
  LEFT JOIN hdr h USING (file_name) WHERE l.line_no > 0
), cells AS (
  SELECT file_name, line_no,
    CASE WHEN legacy THEN cells[1] ELSE cells[2] END AS order_no,
    CASE WHEN legacy THEN cells[14] ELSE cells[3] END AS status,
    CASE WHEN legacy THEN cells[15] ELSE cells[37] END AS dt,
    CASE WHEN legacy THEN cells[20] ELSE cells[18] END AS product_raw,
    CASE WHEN legacy THEN cells[21] ELSE cells[19] END AS option_name,
    CASE WHEN legacy THEN cells[22] ELSE cells[20] END AS price_raw,
    CASE WHEN legacy THEN cells[23] ELSE cells[17] END AS qty_raw
  FROM raw
), typed AS (
  SELECT file_name, line_no, order_no, status, option_name,
    CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
         THEN CAST(try_strptime(dt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS DATE) END AS order_date,
    {_TRIM.format(x="product_raw")} AS product,
    {_num_sql("qty_raw", 1)} AS qty, {_num_sql("price_raw", 0)} AS price
  FROM cells
)
SELECT *, order_date IS NOT NULL AND product IS NOT NULL AND product <> '' AS valid,
  CASE WHEN order_date IS NOT NULL AND product IS NOT NULL AND product <> ''
       THEN row_number() OVER (PARTITION BY order_date IS NOT NULL AND product IS NOT NULL AND product <> '',
                                            order_no, product, option_name ORDER BY file_name, line_no) END AS rn
FROM typed
"""

LOAD_PRODUCT_SALES_SQL = f"""
SELECT file_name, line_no, order_no, order_date, CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month, strftime(order_date, '%Y-%m') AS yearmonth, product,
  {_CODE.format(x="product")} AS product_code, option_name, qty, price, status
FROM ({_PARSED_EXPORTS_SQL}) WHERE valid AND rn = 1
"""

SALES_LOAD_AUDIT_SQL = f"""
SELECT count(*) AS rows_merged, count(*) FILTER (WHERE valid) AS rows_valid,
  count(*) FILTER (WHERE valid AND rn > 1) AS duplicates_removed,
  count(*) FILTER (WHERE valid AND rn = 1) AS rows_kept,
  min(order_date) FILTER (WHERE valid AND rn = 1) AS first_date,
  max(order_date) FILTER (WHERE valid AND rn = 1) AS last_date,
  count(*) FILTER (WHERE valid AND rn = 1) > 0 AS has_data
FROM ({_PARSED_EXPORTS_SQL})
"""

REFRESH_SALES_FROM_OMS_SQL = f"""
WITH s AS (
  SELECT batch_id, landed_at, orderNo, orderDate, sectionStatusCd, unnest(orderSectionList) AS sec FROM oms_orders
), i AS (
  SELECT batch_id, landed_at, orderNo, orderDate, sectionStatusCd, unnest(sec.orderSectionItemList) AS item FROM s
), l AS (
  SELECT batch_id, landed_at, orderNo AS order_no,
    CASE WHEN regexp_full_match(substr(orderDate, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(substr(orderDate, 1, 10) AS DATE) END AS order_date,
    item.prodName AS product,
    coalesce(array_to_string(list_transform(item.optionInfo,
      lambda o: coalesce(o.key, '') || ':' || coalesce(o.value, '')), ', '), '') AS option_name,
    coalesce(item.qty, 1) AS qty, coalesce(item.itemPrice, 0) AS price, sectionStatusCd AS status
  FROM i
), w AS (
  SELECT *, max(landed_at) OVER (PARTITION BY order_date) AS last_landed FROM l
), v AS (
  SELECT *, max(CASE WHEN landed_at = last_landed THEN batch_id END) OVER (PARTITION BY order_date) AS last_batch
  FROM w
)
SELECT order_no, order_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  strftime(order_date, '%Y-%m') AS yearmonth, product, {_CODE.format(x="product")} AS product_code, option_name,
  qty, price, status
FROM v
WHERE status IS NULL OR status = '' OR order_date IS NULL OR (landed_at = last_landed AND batch_id = last_batch)
"""

SALES_LINES_SQL = f"""
SELECT order_no, order_date, year, month, yearmonth, product, product_code, option_name, qty, price, status
FROM ({LOAD_PRODUCT_SALES_SQL})
UNION ALL
SELECT * FROM ({REFRESH_SALES_FROM_OMS_SQL})
"""

PRODUCT_TOTALS_SQL = f"""
SELECT product, CAST(sum(qty) AS BIGINT) AS total_qty, count(DISTINCT order_no) AS order_count,
  CAST(sum(qty * price) AS BIGINT) AS total_revenue, min(order_date) AS first_sale, max(order_date) AS last_sale
FROM ({SALES_LINES_SQL}) GROUP BY product
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_qty DESC, product) AS INTEGER) AS rank, *
FROM ({PRODUCT_TOTALS_SQL}) ORDER BY total_qty DESC, product LIMIT 20
"""

TOP_PRODUCTS_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, product, total_qty FROM (
  SELECT year, product, CAST(sum(qty) AS BIGINT) AS total_qty,
    row_number() OVER (PARTITION BY year ORDER BY sum(qty) DESC, product) AS rank
  FROM ({SALES_LINES_SQL}) WHERE year IS NOT NULL GROUP BY year, product
) WHERE rank <= 10
"""

MONTHLY_QUANTITY_SQL = f"""
SELECT year, {", ".join(f"CAST(coalesce(sum(qty) FILTER (WHERE month = {m}), 0) AS BIGINT) AS m{m}" for m in range(1, 13))}
FROM ({SALES_LINES_SQL}) WHERE year IS NOT NULL GROUP BY year
"""

VALIDATE_EXPORT_FILES_SQL = """
WITH hdr AS (
  SELECT file_name, arg_max(cells, len(cells)) AS header, max(len(cells)) AS n
  FROM export_lines WHERE line_no = 0 GROUP BY file_name
), files AS (SELECT DISTINCT file_name FROM export_lines),
stats AS (
  SELECT l.file_name, count(*) AS data_lines, count(*) FILTER (WHERE len(l.cells) < h.n) AS short_lines
  FROM export_lines l LEFT JOIN hdr h USING (file_name) WHERE l.line_no > 0 GROUP BY l.file_name
)
SELECT f.file_name, CAST(h.n AS INTEGER) AS header_cells,
  CASE WHEN h.n >= 55 THEN 'legacy' ELSE 'current' END AS layout,
  coalesce(s.data_lines, 0) AS data_lines, coalesce(s.short_lines, 0) AS short_lines,
  coalesce(CASE WHEN h.n >= 55 THEN
      h.header[1] = '주문번호' AND h.header[14] = '주문상태' AND h.header[15] = '주문일' AND h.header[20] = '상품명'
      AND h.header[21] = '옵션명' AND h.header[22] = '판매가' AND h.header[23] = '수량'
    ELSE
      h.header[2] = '주문번호' AND h.header[3] = '주문상태' AND h.header[37] = '주문일' AND h.header[18] = '상품명'
      AND h.header[19] = '옵션명' AND h.header[20] = '판매가' AND h.header[17] = '수량' END, false) AS header_ok
FROM files f LEFT JOIN hdr h USING (file_name) LEFT JOIN stats s USING (file_name)
"""

YEARLY_ORDER_COUNTS_SQL = f"""
SELECT year, count(DISTINCT order_no) AS orders FROM ({SALES_LINES_SQL}) WHERE year IS NOT NULL GROUP BY year
"""

SALES_YEARS_SQL = f"SELECT DISTINCT year FROM ({SALES_LINES_SQL}) WHERE year IS NOT NULL"

PRODUCT_MONTHLY_TREND_SQL = f"""
SELECT yearmonth, CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT order_no) AS orders
FROM ({SALES_LINES_SQL}) GROUP BY yearmonth
"""

SEASON_TOP_PRODUCTS_SQL = f"""
SELECT year, season, CAST(rank AS INTEGER) AS rank, product, total_qty, order_count FROM (
  SELECT year, season, product, CAST(sum(qty) AS BIGINT) AS total_qty, count(DISTINCT order_no) AS order_count,
    row_number() OVER (PARTITION BY year, season ORDER BY sum(qty) DESC, product) AS rank
  FROM (
    SELECT *, CASE WHEN month IN (3, 4, 5) THEN 'spring' WHEN month IN (6, 7, 8) THEN 'summer'
                   WHEN month IN (9, 10, 11) THEN 'fall' ELSE 'winter' END AS season
    FROM ({SALES_LINES_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL
  ) GROUP BY year, season, product
) WHERE rank <= 10
"""

REJECTED_EXPORT_LINES_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN order_date IS NULL THEN 'bad_date' WHEN product IS NULL OR product = '' THEN 'no_product'
       ELSE 'duplicate' END AS reason
FROM ({_PARSED_EXPORTS_SQL}) WHERE NOT valid OR rn > 1
"""

PRODUCT_NET_SALES_SQL = f"""
SELECT product, CAST(sum(qty) AS BIGINT) AS total_qty,
  CAST(coalesce(sum(qty) FILTER (status IN ('취소', 'OSS06')), 0) AS BIGINT) AS cancelled_qty,
  CAST(coalesce(sum(qty) FILTER (status IN ('반품', '환불', 'OSS08', 'OSS09')), 0) AS BIGINT) AS returned_qty,
  CAST(coalesce(sum(qty) FILTER (kept), 0) AS BIGINT) AS net_qty,
  CAST(coalesce(sum(qty * price) FILTER (kept), 0) AS BIGINT) AS net_revenue,
  (cancelled_qty + returned_qty) / nullif(total_qty, 0) AS lost_share
FROM (SELECT *, coalesce(status, '') NOT IN ('취소', 'OSS06', '반품', '환불', 'OSS08', 'OSS09') AS kept
      FROM ({SALES_LINES_SQL}))
GROUP BY product
"""
