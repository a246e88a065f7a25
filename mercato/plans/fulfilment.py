"""Fulfilment jobs over landed order-management documents."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mercato import sources
from mercato.operators import fulfilment as ops
from mercato.operators.shop_orders import current_orders
from mercato.plans._common import CSV_OPTIONS, export_dir, store_for


def current_oms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of every OMS order."""
    return ops.latest_oms_orders(sources.read_oms_orders(spark, data_dir))


def scan_oms_orders(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                    date_to: dt.date | None = None, statuses: Sequence[str] | None = None) -> DataFrame:
    """One row per current OMS order, optionally limited by order dates and statuses."""
    return ops.scan_orders(current_oms(spark, data_dir), date_from, date_to, statuses)


def order_lines(spark: SparkSession, data_dir: str, status_override: str | None = None) -> DataFrame:
    """One row per item of the current OMS orders, with order, recipient, product and status fields."""
    return ops.order_lines(current_oms(spark, data_dir), status_override)


def export_order_lines_json(spark: SparkSession, data_dir: str, status_override: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Write one JSON line per item of the current orders (UTF-8, text unescaped); return the written rows."""
    rows = order_lines(spark, data_dir, status_override)
    path = export_dir(spark, data_dir, "order_lines_json", out_dir)
    rows.write.mode("overwrite").option("encoding", "UTF-8").option("ignoreNullFields", False).json(path)
    return spark.read.schema(rows.schema).json(path)


def waiting_lines(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                  date_to: dt.date | None = None) -> DataFrame:
    """Items of current orders waiting for shipment, with the first delivery entry's recipient."""
    return ops.waiting_lines(current_oms(spark, data_dir), date_from, date_to)


def export_delivery_manifest(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                             date_to: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the lines waiting for shipment as one CSV folder with a header; return the written rows."""
    rows = waiting_lines(spark, data_dir, date_from, date_to)
    path = export_dir(spark, data_dir, "delivery_manifest", out_dir)
    rows = store_for(spark, data_dir, None).materialize(rows)
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    # Spark's CSV reader turns a quoted empty field into null, so the written rows are returned as computed.
    return rows


def delivery_backlog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and units waiting for shipment."""
    return ops.backlog_counts(waiting_lines(spark, data_dir))


def delivery_backlog_by_product(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The products (short names) with most units waiting for shipment."""
    return ops.backlog_by_product(waiting_lines(spark, data_dir), k)


def backlog_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting orders, lines and units per sales channel, with the oldest waiting order date."""
    return ops.backlog_by_channel(waiting_lines(spark, data_dir))


def order_memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with live admin memos: status, prices, payment method, recipient, items and memos."""
    return ops.memo_report(current_oms(spark, data_dir))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current OMS orders and their payment total per status label."""
    return ops.status_summary(scan_oms_orders(spark, data_dir))


def reconcile_shop_and_oms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on which the shop and the order-management system disagree, with the reason and both amounts."""
    return ops.reconcile_orders(current_orders(sources.read_order_pages(spark, data_dir)), scan_oms_orders(spark, data_dir))


def channel_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and item revenue per order date and sales channel."""
    return ops.channel_daily_sales(order_lines(spark, data_dir))


# Reference SQL (DuckDB) for tests.
_CURRENT_OMS_SQL = """
SELECT * FROM oms_orders
QUALIFY row_number() OVER (PARTITION BY orderNo ORDER BY landed_at DESC, batch_id DESC) = 1
"""

_ISO_DATE = ("CASE WHEN regexp_full_match(substr({x}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN try_cast(substr({x}, 1, 10) AS DATE) END")

SCAN_OMS_ORDERS_SQL = f"""
SELECT orderNo AS order_no, {_ISO_DATE.format(x="orderDate")} AS order_date, sectionStatusCd AS status,
       saleChannelName AS channel, paymentPrice AS payment_price,
       CAST(coalesce(list_sum(list_transform(orderSectionList, lambda s: coalesce(len(s.orderSectionItemList), 0))), 0)
            AS INTEGER) AS item_count,
       batch_id, landed_at
FROM ({_CURRENT_OMS_SQL})
"""

# Status codes and their Korean labels, as in the jobs.
_STATUS_LABEL_SQL = """CASE {x}
  WHEN 'OSS01' THEN '상품준비중' WHEN 'OSS02' THEN '배송대기' WHEN 'OSS03' THEN '배송중' WHEN 'OSS04' THEN '배송완료'
  WHEN 'OSS05' THEN '구매확정' WHEN 'OSS06' THEN '취소' WHEN 'OSS07' THEN '교환' WHEN 'OSS08' THEN '반품'
  WHEN 'OSS09' THEN '환불' WHEN 'PARTIAL_SHIPPED' THEN '부분배송' WHEN 'SHIPPED' THEN '배송중'
  WHEN 'PARTIAL_CANCEL' THEN '부분취소' WHEN 'PARTIAL_EXCHANGE' THEN '부분교환'
  WHEN 'PARTIAL_CANCEL_RETURN' THEN '부분취소반품' WHEN 'PARTIAL_RETURN' THEN '부분반품' ELSE {x} END
"""

ORDER_STATUS_SUMMARY_SQL = f"""
SELECT {_STATUS_LABEL_SQL.format(x="status")}
  AS status_label,
  count(*) AS orders, CAST(coalesce(sum(payment_price), 0) AS BIGINT) AS payment_total
FROM ({SCAN_OMS_ORDERS_SQL}) GROUP BY 1
"""

DELIVERY_BACKLOG_COUNTS_SQL = f"""
WITH s AS (
  SELECT orderNo, unnest(orderSectionList) AS sec FROM ({_CURRENT_OMS_SQL}) WHERE sectionStatusCd = 'OSS02'
), i AS (SELECT orderNo, unnest(sec.orderSectionItemList) AS item FROM s)
SELECT count(DISTINCT orderNo) AS waiting_orders, count(*) AS waiting_lines,
       CAST(coalesce(sum(coalesce(item.qty, 1)), 0) AS BIGINT) AS waiting_qty
FROM i
"""

_ITEMS_SQL = f"""
WITH s AS (
  SELECT *, unnest(orderSectionList) AS sec FROM ({_CURRENT_OMS_SQL})
)
SELECT *, unnest(sec.orderSectionItemList) AS item FROM s
"""

CHANNEL_DAILY_SALES_SQL = f"""
SELECT {_ISO_DATE.format(x="orderDate")} AS order_date, saleChannelName AS channel,
  count(DISTINCT orderNo) AS orders, CAST(sum(coalesce(item.qty, 1)) AS BIGINT) AS qty,
  CAST(sum(coalesce(item.qty, 1) * coalesce(item.itemPrice, 0)) AS BIGINT) AS revenue
FROM ({_ITEMS_SQL}) GROUP BY 1, 2
"""

BACKLOG_BY_CHANNEL_SQL = f"""
SELECT saleChannelName AS channel, count(DISTINCT orderNo) AS waiting_orders, count(*) AS waiting_lines,
  CAST(sum(coalesce(item.qty, 1)) AS BIGINT) AS waiting_qty, min({_ISO_DATE.format(x="orderDate")}) AS oldest_order_date
FROM ({_ITEMS_SQL}) WHERE sectionStatusCd = 'OSS02' GROUP BY 1
"""

DELIVERY_BACKLOG_BY_PRODUCT_SQL = f"""
WITH w AS (
  SELECT coalesce(nullif(substr(regexp_replace(split_part(item.prodName, '[', 1),
           '^[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g'), 1, 20), ''),
         '기타') AS short_name, coalesce(item.qty, 1) AS qty
  FROM ({_ITEMS_SQL}) WHERE sectionStatusCd = 'OSS02'
)
SELECT CAST(row_number() OVER (ORDER BY sum(qty) DESC, short_name) AS INTEGER) AS rank, short_name,
  CAST(sum(qty) AS BIGINT) AS qty
FROM w GROUP BY short_name ORDER BY sum(qty) DESC, short_name LIMIT 5
"""

EXPORT_ORDER_LINES_JSON_SQL = f"""
WITH s AS (
  SELECT *, unnest(orderSectionList) AS sec, unnest(range(1, len(orderSectionList) + 1)) AS section_index
  FROM ({_CURRENT_OMS_SQL})
), i AS (
  SELECT *, unnest(sec.orderSectionItemList) AS item,
    unnest(range(1, len(sec.orderSectionItemList) + 1)) AS item_index FROM s
)
SELECT orderNo AS order_no, CAST(section_index AS INTEGER) AS section_index, CAST(item_index AS INTEGER) AS item_index,
  substr(orderDate, 1, 10) AS order_date, ordererName AS orderer, receiverName AS receiver, receiverPhone AS phone,
  receiverAddress AS address, saleChannelName AS channel, item.prodName AS product,
  coalesce(array_to_string(list_transform(item.optionInfo,
    lambda o: coalesce(o.key, '') || ':' || coalesce(o.value, '')), ', '), '') AS option,
  coalesce(item.qty, 1) AS qty, coalesce(item.itemPrice, 0) AS price, sectionStatusCd AS status
FROM i
"""

EXPORT_DELIVERY_MANIFEST_SQL = f"""
WITH s AS (
  SELECT *, unnest(orderSectionList) AS sec, unnest(range(1, len(orderSectionList) + 1)) AS section_index
  FROM ({_CURRENT_OMS_SQL}) WHERE sectionStatusCd = 'OSS02'
), i AS (
  SELECT *, unnest(sec.orderSectionItemList) AS item,
    unnest(range(1, len(sec.orderSectionItemList) + 1)) AS item_index, orderDeliveryList[1] AS d FROM s
)
SELECT orderNo AS order_no, CAST(section_index AS INTEGER) AS section_index, CAST(item_index AS INTEGER) AS item_index,
  {_ISO_DATE.format(x="orderDate")} AS order_date, saleChannelName AS channel, ordererName AS orderer,
  d.receiverName AS receiver, d.receiverCall AS phone, d.zipcode AS zipcode,
  CASE WHEN d IS NOT NULL THEN regexp_replace(coalesce(d.addr1, '') || ' ' || coalesce(d.addr2, ''),
    '^[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g') END AS address,
  item.prodName AS product,
  coalesce(array_to_string(list_transform(item.optionInfo,
    lambda o: coalesce(o.key, '') || ':' || coalesce(o.value, '')), ', '), '') AS option,
  coalesce(item.qty, 1) AS qty, coalesce(item.itemPrice, 0) AS price
FROM i
"""

ORDER_MEMOS_SQL = f"""
WITH m AS (
  SELECT *, list_filter(orderMemos, lambda x: coalesce(x.isDel <> 'Y', true)) AS live FROM ({_CURRENT_OMS_SQL})
)
SELECT orderNo AS order_no, replace(substr(orderDate, 1, 16), 'T', ' ') AS order_time,
  {_STATUS_LABEL_SQL.format(x="sectionStatusCd")} AS status_label,
  saleChannelName AS channel, paymentPrice AS payment_price, paymentInfo.totalPrice AS total_price,
  paymentInfo.totalDeliveryPrice AS delivery_price, paymentInfo.totalDiscountPrice AS discount_price,
  coalesce((list_filter(list_transform(paymentInfo.paymentList,
      lambda e: list_filter(list_transform(e.data, lambda d: d.easy.bodyData.paymentMethod),
                            lambda x: x IS NOT NULL AND x <> '')),
    lambda l: len(l) > 0))[-1][1], '') AS payment_method,
  orderDeliveryList[1].receiverName AS receiver,
  CASE WHEN orderDeliveryList[1] IS NOT NULL THEN regexp_replace(
    coalesce(orderDeliveryList[1].addr1, '') || ' ' || coalesce(orderDeliveryList[1].addr2, ''),
    '^[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g') END AS address,
  coalesce(list_transform(flatten(list_transform(orderSectionList, lambda s: coalesce(s.orderSectionItemList, []))),
    lambda i: {{'name': i.prodName,
               'option': coalesce(array_to_string(list_transform(i.optionInfo,
                   lambda o: coalesce(o.key, '') || ': ' || coalesce(o.value, '')), ' / '), ''),
               'qty': coalesce(i.qty, 1), 'price': coalesce(i.itemPrice, 0)}}), []) AS items,
  list_transform(live, lambda x: {{'memo': x.memo, 'name': x.name,
    'wtime': replace(substr(x.wtime, 1, 16), 'T', ' '), 'isDone': x.isDone}}) AS memos
FROM m WHERE len(live) > 0
"""

_LOCAL_DAY = "DATE '1970-01-01' + CAST(floor((order_time + 32400) / 86400) AS INTEGER)"

RECONCILE_SHOP_AND_OMS_SQL = f"""
WITH pages AS (
  SELECT page_id, fetched_at, unnest(data.list) AS o FROM order_pages WHERE code = 200
), s AS (
  SELECT o.order_no AS order_no, o.order_time AS order_time, o.payment.payment_time AS payment_time,
         o.payment.payment_amount AS shop_amount
  FROM pages WHERE o.order_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.order_no ORDER BY fetched_at DESC, page_id DESC) = 1
), m AS (SELECT order_no, order_date AS oms_date, payment_price AS oms_amount FROM ({SCAN_OMS_ORDERS_SQL})),
span AS (SELECT min(oms_date) AS a, max(oms_date) AS b FROM m)
SELECT order_no, 'missing_in_oms' AS issue, {_LOCAL_DAY} AS order_date, shop_amount, CAST(NULL AS BIGINT) AS oms_amount
FROM s, span WHERE payment_time > 0 AND shop_amount > 0 AND {_LOCAL_DAY} BETWEEN a AND b
  AND order_no NOT IN (SELECT order_no FROM m)
UNION ALL SELECT order_no, 'missing_in_shop', oms_date, NULL, oms_amount FROM m WHERE order_no NOT IN (SELECT order_no FROM s)
UNION ALL SELECT order_no, 'amount_differs', coalesce({_LOCAL_DAY}, oms_date), shop_amount, oms_amount
FROM s JOIN m USING (order_no) WHERE shop_amount IS DISTINCT FROM oms_amount
"""
