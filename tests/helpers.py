"""Builders of small landed rows for tests (all values made up for the tests)."""

import datetime as dt

from mercato.sources import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 7, day, hour, tzinfo=UTC)


def order(no, order_time, payment_time, amount, name=None, call=None, email=None, member=None):
    payment = None if payment_time is None and amount is None else (payment_time, amount)
    return (no, order_time, payment, (name, call, email, member))


def pages_df(spark, pages):
    """pages: list of (page_id, fetched_at, run_id, page_no, code, [orders] or None)."""
    rows = []
    for page_id, fetched, run, no, code, orders in pages:
        data = None if orders is None else ((1, len(orders)), orders)
        rows.append((page_id, fetched, run, no, code, data))
    return spark.createDataFrame(rows, schemas.ORDER_PAGES)


def oms_row(batch_id, landed_at, order_no, order_date, status, items, memos=None, delivery=None, payments=None,
            channel="web"):
    """items: list of sections, each a list of (name, qty, price, [(k, v)])."""
    sections = [([(f"{order_no}-{i}", n, q, p, p, None, opts) for i, (n, q, p, opts) in enumerate(s)],)
                for s in items] if items is not None else None
    return (batch_id, landed_at, order_no, order_date, "buyer", "010", "recv", "011", "addr", channel, status, 1000,
            delivery, sections, memos, (1000, 0, 0, payments))


def oms_df(spark, rows):
    return spark.createDataFrame(rows, schemas.OMS_ORDERS)
