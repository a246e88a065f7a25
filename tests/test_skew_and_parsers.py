"""Hot keys and parser rules: results on skewed inputs and generated text against plain Python."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.functions import dates, numbers
from mercato.operators import customers, sales, shop_orders
from tests.helpers import order, pages_df, ts


def test_hot_customer_key_and_hot_copies(spark):
    # Made-up orders: a shared placeholder phone carries a third of all orders.
    orders = []
    for i in range(600):
        phone = "010-0000-0000" if i % 3 == 0 else f"010-{i:04d}"
        orders.append(order(f"o{i}", 1704121200 + i * 3600, 5, 1000 + i, name=f"n{i}", call=phone))
    pages = pages_df(spark, [(p, ts(1), 1, p, 200, orders[p * 50:(p + 1) * 50]) for p in range(12)])
    keyed = shop_orders.keyed_orders(shop_orders.paid_orders(shop_orders.current_orders(pages.repartition(7))))
    rows = {r.cust_key: r for r in customers.customer_summary(keyed).collect()}
    hot = [o for i, o in enumerate(orders) if i % 3 == 0]
    assert rows["010-0000-0000"].order_count == len(hot) == 200
    assert rows["010-0000-0000"].total_amount == sum(o[2][1] for o in hot)
    assert rows["010-0000-0000"].name == "n597"
    assert len(rows) == 1 + 400

    # Made-up export lines: one line copied into a third of a file's lines.
    header = [f"c{i}" for i in range(38)]
    cells = ["x"] * 38
    cells[1], cells[36], cells[17], cells[16], cells[19] = "1", "2024-01-01 10:00", "코트", "1", "10"
    lines = [("f.csv", 0, header)] + [("f.csv", i, list(cells)) for i in range(1, 301)]
    for i in range(301, 901):
        c = list(cells)
        c[1] = f"k{i}"
        lines.append(("f.csv", i, c))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, cells array<string>").repartition(5)
    kept = sales.product_sales_from_exports(df)
    assert kept.count() == 601
    assert kept.where("order_no = '1'").first().line_no == 1
    assert sales.rejected_lines(df).count() == 299


def _plain_int(text, default):
    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", text, re.ASCII):
        return default
    return int(decimal.Decimal(text.strip()))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r"\A\s?[+-]?[0-9]{0,6}(\.[0-9]{0,3})?\s?\Z"),
    st.sampled_from(["1,290", "abc", "2.7", "12900.0", "", " ", ".5", "-.5", "1e3", "NaN", "-0"]),
), min_size=1, max_size=150))
def test_plain_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(numbers.plain_int(F.col("x"), 1)).collect()]
    assert got == [_plain_int(v, 1) for v in values]


def _local_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?", text):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if len(text) == 19 else "%Y-%m-%d %H:%M"
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r"\A(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-6][0-9](:[0-6][0-9])?\Z"),
    st.sampled_from(["0000-00-00 00:00", "2022-02-30 10:00", "미정", "", "2024-02-29 23:59:59",
                     "2023-02-29 00:00", "2024-07-01", "2024-07-01 9:00"]),
), min_size=1, max_size=150))
def test_local_time_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(dates.local_time_date(F.col("x"))).collect()]
    assert got == [_local_time(v) for v in values]


def _code(text):
    if text is None:
        return ""
    m = re.search(r"\[([A-Z]{2,}[\d\w]*)\]", text)
    return m.group(1) if m else ""


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="AB[]c1_ 한글-Z9", max_size=14)), min_size=1, max_size=150))
def test_product_code_matches_python(spark, values):
    from mercato.functions.text import product_code

    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(product_code(F.col("x"))).collect()]
    assert got == [_code(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t　  a한\n", max_size=8)),
                min_size=1, max_size=150))
def test_unicode_trim_matches_python(spark, values):
    from mercato.functions.text import utrim

    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(utrim(F.col("x"))).collect()]
    assert got == [None if v is None else v.strip() for v in values]
