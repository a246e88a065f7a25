"""Operators on small made-up rows: edge cases and brute-force comparisons."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mercato.operators import customers, fulfilment, identity, messages, responses, sales, shop_orders
from mercato.operators.common import global_rank
from tests.helpers import oms_df, oms_row, order, pages_df, ts


def test_current_orders_latest_fetch_wins_and_bad_pages_skipped(spark):
    pages = pages_df(spark, [
        (1, ts(1), 1, 1, 200, [order("A", 100, 0, 500), order(None, 1, 1, 1)]),
        (2, ts(2), 2, 1, 200, [order("A", 100, 200, 500)]),
        (3, ts(3), 2, 2, -7, None),
        (4, ts(2), 2, 1, 200, [order("B", 100, 200, 700)]),
    ])
    cur = {r.order_no: r for r in shop_orders.current_orders(pages).collect()}
    assert set(cur) == {"A", "B"}
    assert cur["A"].payment_time == 200 and cur["A"].page_id == 2 and cur["A"].position == 0


def test_paid_orders_and_identity(spark):
    pages = pages_df(spark, [(1, ts(1), 1, 1, 200, [
        order("paid", 1704121200, 5, 100, call=" 010-1 ", email="a@x"),
        order("unpaid", 1704121200, 0, 100, call="010-2"),
        order("zero", 1704121200, 5, 0, call="010-3"),
        order("nullpay", 1704121200, None, None, call="010-4"),
        order("email", 1704121200, 5, 100, call="  ", email=" b@x "),
        order("none", 1704121200, 5, 100, call="", email=None, member="　"),
        order("undated", 0, 5, 100, member="m1"),
    ])])
    cur = shop_orders.current_orders(pages)
    paid = shop_orders.paid_orders(cur)
    assert {r.order_no for r in paid.collect()} == {"paid", "email", "none", "undated"}
    keyed = {r.order_no: (r.cust_key, r.key_source) for r in shop_orders.keyed_orders(paid).collect()}
    assert keyed == {"paid": ("010-1", "call"), "email": ("b@x", "email"), "undated": ("m1", "member_code")}
    # Orders without a positive payment time still count for the daily order stats.
    assert {r.order_no for r in shop_orders.orders_for_day(cur, 1704121200, 1704121200 + 86400).collect()} == {
        "paid", "unpaid", "email", "none"}


def test_customer_summary_undated_order_counts_but_has_no_date(spark):
    pages = pages_df(spark, [(1, ts(1), 1, 1, 200, [
        order("1", 1704121200, 5, 100, name="Kim", call="k"),
        order("2", 0, 5, 50, name=" ", call="k", email="new@x"),
        order("3", 1704207600, 5, 70, name="Lee", call="k", email=""),
    ])])
    keyed = shop_orders.keyed_orders(shop_orders.paid_orders(shop_orders.current_orders(pages)))
    row = customers.customer_summary(keyed).collect()[0]
    assert (row.total_amount, row.order_count) == (220, 3)
    assert (row.first_order, row.last_order) == (dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert (row.name, row.email, row.member_code) == ("Lee", "new@x", "")
    assert (row.amount_tier, row.count_tier) == ("10만원미만", "3회")


def test_tier_distribution_has_all_tiers(spark):
    summary = spark.createDataFrame(
        [("a", 50, 1), ("b", 500_000, 7)], "cust_key string, total_amount bigint, order_count bigint"
    ).withColumn("amount_tier", customers.amount_tier(F.col("total_amount"))).withColumn(
        "count_tier", customers.count_tier(F.col("order_count")))
    rows = customers.tier_distribution(summary).collect()
    assert len(rows) == 10
    for kind in ("amount", "count"):
        assert sum(r.customers for r in rows if r.tier_kind == kind) == 2
        assert abs(sum(r.pct for r in rows if r.tier_kind == kind) - 100.0) < 1e-9


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    data = [(f"k{i:03d}", rnd.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(data, "k string, v int").repartition(7)
    ranked = global_rank(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    got = sorted(((r.rank, r.k) for r in ranked))
    assert [k for _, k in got] == [k for k, _ in expected]
    assert [r for r, _ in got] == list(range(1, 301))


def test_global_rank_sorts_in_as_many_ranges_as_asked(spark):
    # Rows that compress so well that Spark would merge their ranges into one.
    df = spark.range(4000).selectExpr("nullif(id, 7) AS k", "repeat('x', 500) AS text")
    for parts, most in ((None, 2000), (20, 800)):
        ranked = global_rank(df, [F.col("k")], parts=parts)
        assert max(r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()) < most
        assert [r.rank for r in ranked.orderBy("k").collect()] == list(range(1, 4001))
    assert global_rank(df.limit(0), [F.col("k")]).collect() == []


def _replay(lines):
    """Sequential application of batches, as the stored table would see it."""
    stored = []
    for key in sorted({(l["landed_at"], l["batch_id"]) for l in lines}):
        batch = [l for l in lines if (l["landed_at"], l["batch_id"]) == key]
        dates = {l["order_date"] for l in batch if l["order_date"] is not None}
        stored = [s for s in stored if not (s["order_date"] in dates and s["status"] not in (None, ""))]
        stored.extend(batch)
    return stored


def test_apply_snapshots_equals_sequential_replay(spark):
    rnd = random.Random(3)
    days = [dt.date(2026, 7, d) for d in (1, 2, 3)] + [None]
    lines = []
    for b in range(8):
        landed = ts(1 + rnd.randint(0, 4))
        for i in range(rnd.randint(0, 5)):
            lines.append({"order_no": f"o{b}-{i}", "order_date": rnd.choice(days),
                          "status": rnd.choice(["OSS01", "OSS02", "", None]), "batch_id": b, "landed_at": landed})
    df = spark.createDataFrame(lines, "order_no string, order_date date, status string, batch_id bigint, "
                                      "landed_at timestamp")
    got = sorted((r.order_no, r.batch_id) for r in sales.apply_snapshots(df).collect())
    want = sorted((l["order_no"], l["batch_id"]) for l in _replay(lines))
    assert got == want


def test_export_parsing_layouts_and_dedup(spark):
    legacy_header = [f"c{i}" for i in range(59)]
    current_header = [f"c{i}" for i in range(38)]

    def legacy(no, date, product, option, price, qty):
        cells = ["x"] * 59
        cells[0], cells[13], cells[14], cells[19], cells[20], cells[21], cells[22] = \
            no, "done", date, product, option, price, qty
        return cells

    def current(no, date, product, option, price, qty):
        cells = ["x"] * 38
        cells[1], cells[2], cells[36], cells[17], cells[18], cells[19], cells[16] = \
            no, "done", date, product, option, price, qty
        return cells

    rows = [
        ("a.csv", 0, legacy_header),
        ("a.csv", 1, legacy("1", "2023-07-01 10:00", " 코트 [AB1] ", None, "1,290", "abc")),
        ("a.csv", 2, legacy("1", "2023-07-01 10:00", "코트 [AB1]", None, "12900.0", "2.7")),
        ("a.csv", 3, legacy("2", "2022-02-30 10:00", "x", "o", "1", "1")),
        ("a.csv", 4, legacy("3", "2023-07-02 10:00", "\t", "o", "1", "1")),
        ("b.csv", 0, current_header),
        ("b.csv", 1, current("1", "2023-07-01 11:00:00", "코트 [AB1]", None, "5", "2")),
        ("b.csv", 2, current("4", "2023-07-03 09:00", "셔츠", "o", None, None)),
        ("b.csv", 3, ["short", "line"]),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, cells array<string>")
    kept = {(r.file_name, r.line_no): r for r in sales.product_sales_from_exports(lines).collect()}
    assert set(kept) == {("a.csv", 1), ("b.csv", 2)}
    first = kept[("a.csv", 1)]
    assert (first.product, first.product_code, first.qty, first.price) == ("코트 [AB1]", "AB1", 1, 0)
    assert (kept[("b.csv", 2)].qty, kept[("b.csv", 2)].price) == (1, 0)
    rejected = {(r.file_name, r.line_no): r.reason for r in sales.rejected_lines(lines).collect()}
    assert rejected == {("a.csv", 2): "duplicate", ("a.csv", 3): "bad_date", ("a.csv", 4): "no_product",
                        ("b.csv", 1): "duplicate", ("b.csv", 3): "bad_date"}
    audit = sales.load_audit(lines).collect()[0]
    assert (audit.rows_merged, audit.rows_valid, audit.duplicates_removed, audit.rows_kept) == (7, 4, 2, 2)
    assert len(kept) + len(rejected) == 7


def test_memo_report_one_row_per_order_and_payment_method(spark):
    # Admin memos and payments made up for the test.
    live = [("m", "admin", "2026-07-01T10:00:00", None, "N")]
    def method(m):
        return (((m,),),)

    payments = [([method("A"), method("B")],), ([method(""), method("C"), method("D")],), ([],)]
    rows = [
        oms_row(1, ts(1), f"o{i}", "2026-07-01T09:30:00", "OSS02", [[("p", None, None, [("색상", "블랙")])]],
                memos=live + [("gone", "admin", "2026-07-01T11:00:00", "Y", "N")], payments=payments)
        for i in range(3)
    ] + [oms_row(1, ts(1), "dead", "2026-07-01T09:30:00", "OSS02", [], memos=[("x", "a", "t", "Y", "N")])]
    report = fulfilment.memo_report(oms_df(spark, rows)).collect()
    assert sorted(r.order_no for r in report) == ["o0", "o1", "o2"]
    r = report[0]
    assert r.payment_method == "C" and r.status_label == "배송대기" and r.order_time == "2026-07-01 09:30"
    assert [tuple(i) for i in r.items] == [("p", "색상: 블랙", 1, 0)]
    assert [m.memo for m in r.memos] == ["m"]


def test_waiting_lines_first_delivery_and_date_limits(spark):
    delivery = [("R", "010", "123", " 서울 ", None, "memo"), ("Other", "9", "9", "b", "c", None)]
    rows = [
        oms_row(1, ts(1), "w1", "2026-07-01T09:00:00", "OSS02", [[("a", 2, 10, [])], [("b", None, None, None)]],
                delivery=delivery),
        oms_row(1, ts(1), "w2", "2026-07-05T09:00:00", "OSS02", [[("c", 1, 1, [])]]),
        oms_row(1, ts(1), "s1", "2026-07-01T09:00:00", "OSS03", [[("d", 1, 1, [])]]),
    ]
    current = oms_df(spark, rows)
    lines = fulfilment.waiting_lines(current).collect()
    assert sorted((r.order_no, r.section_index, r.item_index) for r in lines) == [
        ("w1", 1, 1), ("w1", 2, 1), ("w2", 1, 1)]
    w1 = [r for r in lines if r.order_no == "w1"][0]
    assert (w1.receiver, w1.address, w1.zipcode) == ("R", "서울", "123")
    w2 = [r for r in lines if r.order_no == "w2"][0]
    assert w2.receiver is None and w2.address is None
    limited = fulfilment.waiting_lines(current, dt.date(2026, 7, 2), None).collect()
    assert [r.order_no for r in limited] == ["w2"]
    counts = fulfilment.backlog_counts(fulfilment.waiting_lines(current)).collect()[0]
    assert (counts.waiting_orders, counts.waiting_lines, counts.waiting_qty) == (2, 3, 4)


def test_intent_rules(spark):
    # Chat questions made up for the test.
    df = spark.createDataFrame([("출고대기",), ("배송대기",), ("광고 매출",), ("hello",), ("잘 팔리는 상품",)], "u string")
    got = [r[0] for r in df.select(messages.intent(F.col("u"))).collect()]
    assert got == ["shipping", "shipping", "advertising", "ai", "ranking"]


def test_year_season(spark):
    # Chat questions made up for the test.
    df = spark.createDataFrame([(1, "2024 spring"), (2, "겨울 2023년 spring"), (3, "no year"), (4, "fall 19999")],
                               "msg_id bigint, utterance string")
    got = {r.msg_id: (r.year, r.season) for r in messages.year_season(df).collect()}
    assert got == {1: (2024, "spring"), 2: (2023, "winter"), 3: (None, None), 4: (None, "fall")}


def test_parse_responses(spark):
    # Model replies made up for the test, including cut-off and broken ones.
    rows = [
        (1, '{"a": 1}'),
        (2, 'Here:\n```json\n{"a": [1, 2]}\n```\nthanks'),
        (3, '{\n "a": 1\n}\nSome commentary after the object'),
        (4, '{\n "a": [\n {"b": 1\n}, {"b": 2'),
        (8, '{"a": {"b": [1, 2\n}'),
        (5, "plain prose"),
        (6, ""),
        (7, "```\n[1, 2]\n```"),
    ]
    df = spark.createDataFrame(
        [(i, dt.date(2026, 7, 1), "briefing", ts(1), t) for i, t in rows],
        "response_id bigint, run_date date, kind string, created_at timestamp, raw_text string")
    got = {r.response_id: (r.parse_status, r.json_text) for r in responses.parse_responses(df).collect()}
    assert got[1] == ("ok", '{"a": 1}')
    assert got[2] == ("ok", '{"a": [1, 2]}')
    assert got[3] == ("repaired", '{\n "a": 1\n}')
    assert got[4] == ("repaired", '{\n "a": [\n {"b": 1\n}]}')
    assert got[8] == ("failed", None)
    assert got[5] == ("failed", None) and got[6] == ("failed", None) and got[7] == ("failed", None)


def _union_find_components(orders):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vals in orders:
        vals = [v for v in vals if v]
        for v in vals:
            find(v)
        for v in vals[1:]:
            parent[find(v)] = find(vals[0])
    return find


def test_link_identities_matches_union_find(spark):
    rnd = random.Random(11)
    phones = [f"010-{i}" for i in range(12)] + [""]
    emails = [f"e{i}@x" for i in range(10)] + ["", None]
    members = [f"m{i}" for i in range(6)] + [None]
    orders = [(f"o{i}", rnd.choice(phones), rnd.choice(emails), rnd.choice(members)) for i in range(60)]
    paid = spark.createDataFrame(orders, "order_no string, call string, email string, member_code string")
    keyed = paid.withColumn("cust_key", F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c in
                                                     ("call", "email", "member_code")])).where("cust_key is not null")
    summary = keyed.select("cust_key").distinct()
    got = {r.cust_key: (r.person_key, r.person_size) for r in identity.link_identities(paid, summary).collect()}
    find = _union_find_components([o[1:] for o in orders])
    keys = [r.cust_key for r in summary.collect()]
    for k in keys:
        same = sorted(x for x in keys if find(x) == find(k))
        assert got[k] == (same[0], len(same))


def test_link_identities_long_chain(spark):
    # A made-up chain of 40 orders, each sharing one contact value with the next.
    rows = [(f"o{i}", f"v{i:02d}", f"v{i + 1:02d}", None) for i in range(40)]
    paid = spark.createDataFrame(rows, "order_no string, call string, email string, member_code string")
    summary = spark.createDataFrame([(f"v{i:02d}",) for i in range(40)], "cust_key string")
    got = {r.cust_key: (r.person_key, r.person_size) for r in identity.link_identities(paid, summary).collect()}
    assert got == {f"v{i:02d}": ("v00", 40) for i in range(40)}


def test_orders_for_day_uses_shop_midnight(spark):
    from mercato.functions.dates import epoch_of_local_midnight

    start = epoch_of_local_midnight(dt.date(2026, 12, 31))
    assert start == 1798642800  # 2026-12-30 15:00 UTC
    pages = pages_df(spark, [(1, ts(1), 1, 1, 200, [
        order("before", start - 1, 5, 10), order("first", start, 5, 10),
        order("last", start + 86399, 5, 10), order("after", start + 86400, 5, 10),
        order("free", start + 10, 5, 0),
    ])])
    got = {r.order_no for r in shop_orders.orders_for_day(shop_orders.current_orders(pages), start,
                                                           start + 86400).collect()}
    assert got == {"first", "last"}
