"""Jobs without reference SQL, checked against plain-Python versions or exact counts (sf0.01)."""

import datetime as dt
import glob
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.operators.messages import classify
from mercato.operators.responses import parse_responses
from mercato.plans import ads, competitors, customers, messages, sales
from mercato.sinks import TableStore
from mercato.sources import schemas


def _table(data_root, name):
    return pq.read_table(f"{data_root}/sf0.01/{name}.parquet").to_pylist()



# Model replies made up for the test, with the status and JSON text they must give.
REPLIES = [
    ('{"a": 1}', "ok", {"a": 1}),
    ('  {"a": [1, 2]}\n', "ok", {"a": [1, 2]}),
    ('```json\n{"a": "b"}\n```', "ok", {"a": "b"}),
    ('```\n{"a": "b"}\n```\nThat is all.', "ok", {"a": "b"}),
    ('{\n"a": 1\n}\nSome closing words.', "repaired", {"a": 1}),
    ('{"a": [{"b": 1\n}', "repaired", {"a": [{"b": 1}]}),
    ('{"a": 1}] trailing prose', "failed", None),
    ('{"a": 1} trailing prose', "failed", None),
    ('{"a": 1}, {"b": 2}', "failed", None),
    ('{"a": 1}, "c": {"b": 2}', "failed", None),
    ('[1, 2]', "failed", None),
    ('{"a": [1, 2', "failed", None),
    ("No data today.", "failed", None),
    ("", "failed", None),
]


def test_parse_model_responses_on_hand_written_replies(spark):
    day = dt.date(2026, 7, 1)
    rows = [(i, day, "briefing", dt.datetime(2026, 7, 1, 9), raw) for i, (raw, _, _) in enumerate(REPLIES)]
    replies = spark.createDataFrame(rows, schemas.LANDED["model_responses"])
    got = {r.response_id: (r.parse_status, r.json_text and json.loads(r.json_text))
           for r in parse_responses(replies).collect()}
    assert got == {i: (status, value) for i, (_, status, value) in enumerate(REPLIES)}


def _payload(p):
    try:
        v = json.loads(p)
    except ValueError:
        return "unknown", None
    req = v.get("userRequest") if isinstance(v, dict) else None
    req = req if isinstance(req, dict) else {}
    user = req.get("user") if isinstance(req.get("user"), dict) else {}
    uid = user.get("id")
    utt = req.get("utterance")
    return ("unknown" if uid is None else str(uid)), (utt.strip() if isinstance(utt, str) else None)


def test_allowed_messages_match_python(spark, data_root):
    allow = {r["user_id"] for r in _table(data_root, "chat_allow_list")}
    want = {}
    for r in _table(data_root, "chat_messages"):
        uid, utt = _payload(r["payload"])
        if uid in allow and utt:
            want[r["msg_id"]] = (uid, utt)
    got = {r.msg_id: (r.user_id, r.utterance)
           for r in messages.classify_messages(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


# Questions labelled by hand.
LABELLED_QUESTIONS = {
    "요즘 잘 팔리는 상품 뭐야?": "ranking", "2025 겨울 인기상품 TOP 10": "ranking", "what sold best in 2024 spring?": "ranking",
    "연도별 판매 순위 보여줘": "ranking", "배송대기 몇 건이야?": "shipping", "미발송 주문 있어?": "shipping",
    "출고 대기 현황": "shipping", "재고 확인해줘": "inventory", "재입고 언제야": "inventory",
    "경쟁사 신상품 뭐 나왔어?": "rivals", "어제 광고 ROAS 어때?": "advertising", "클릭 수 알려줘": "advertising",
    "어제 매출 얼마야?": "revenue", "이번주 주문 몇건?": "revenue", "오늘 브리핑 해줘": "summary", "다음 주 날씨 어때?": "ai",
    "안녕": "ai", "hello": "ai",
}


def test_intents_of_labelled_questions(spark):
    asked = spark.createDataFrame([(q,) for q in LABELLED_QUESTIONS], "utterance string")
    assert {r.utterance: r.intent for r in classify(asked).collect()} == LABELLED_QUESTIONS


def test_approx_monthly_buyers_within_two_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.yearmonth: (r.b, r.n) for r in customers.keyed_orders(spark, d).where("order_date is not null")
             .groupBy(F.date_format("order_date", "yyyy-MM").alias("yearmonth"))
             .agg(F.count_distinct("cust_key").alias("b"), F.count(F.lit(1)).alias("n")).collect()}
    got = {r.yearmonth: (r.buyers, r.orders) for r in customers.approx_monthly_buyers(spark, d).collect()}
    assert set(got) == set(exact)
    for ym, (b, n) in exact.items():
        assert abs(got[ym][0] - b) <= 0.02 * b and got[ym][1] == n


def test_approx_distinct_orders_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.product: (r.order_count, r.total_qty) for r in sales.product_totals(spark, d).collect()}
    got = {r.product: (r.approx_orders, r.total_qty)
           for r in sales.approx_distinct_orders_by_product(spark, d).collect()}
    assert set(got) == set(exact)
    for p, (n, q) in exact.items():
        assert abs(got[p][0] - n) <= 0.05 * n and got[p][1] == q


def test_approx_deciles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    totals = sorted(r.total_amount for r in customers.summary(spark, d).collect())
    n = len(totals)
    rows = customers.approx_customer_amount_quantiles(spark, d).collect()
    assert [r.q for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_answers_equal_top_products_per_filter(spark, data_root):
    d = f"{data_root}/sf0.01"
    asked = {r.msg_id: (r.year, r.season) for r in messages.extract_year_season(spark, d).collect()}
    answers = {}
    for r in messages.answer_product_questions(spark, d).collect():
        answers.setdefault(r.msg_id, []).append((r.rank, r.product, r.total_qty, r.order_count))
    for flt in set(asked.values()):
        top = [(r.rank, r.product, r.total_qty, r.order_count)
               for r in sales.top_products(spark, d, k=10, year=flt[0], season=flt[1]).collect()]
        for msg, f in asked.items():
            if f == flt:
                assert sorted(answers.get(msg, [])) == sorted(top), (msg, flt)


def test_digest_trend_equals_weekly_trend(spark, data_root):
    import datetime as dt

    d = f"{data_root}/sf0.01"
    digest = {r.date: r for r in ads.daily_digest(spark, d).collect()}
    for day in (dt.date(2026, 12, 27), dt.date(2026, 12, 28), dt.date(2026, 12, 30)):
        trend = [(r.date, r.spend, r.purchases, r.roas)
                 for r in ads.weekly_ad_trend(spark, d, run_date=day + dt.timedelta(days=1)).orderBy("date").collect()]
        assert [(t.date, t.spend, t.purchases, t.roas) for t in digest[day].week_trend] == trend


@pytest.mark.parametrize("job", ["refresh_daily_stats", "refresh_campaigns", "refresh_competitor_products",
                                 "store_briefing_analysis"])
def test_rerun_leaves_table_unchanged(spark, data_root, scratch_dir, job):
    fn = getattr(ads, job, None) or getattr(competitors, job)
    d = f"{data_root}/sf0.001"
    st = TableStore(spark, scratch_dir)
    fn(spark, d, st)
    table = {"refresh_daily_stats": "daily_stats", "refresh_campaigns": "campaigns",
             "refresh_competitor_products": "competitor_products", "store_briefing_analysis": "briefing_analysis"}[job]
    first = sorted(map(repr, spark.read.parquet(st.path(table)).collect()))
    fn(spark, d, st)
    assert sorted(map(repr, spark.read.parquet(st.path(table)).collect())) == first


def _current_orders_py(data_root):
    best = {}
    for p in _table(data_root, "order_pages"):
        if p["code"] != 200 or not p["data"] or not p["data"]["list"]:
            continue
        for pos, o in enumerate(p["data"]["list"]):
            if o["order_no"] is None:
                continue
            key = (p["fetched_at"], p["page_id"], pos)
            if o["order_no"] not in best or key > best[o["order_no"]][0]:
                best[o["order_no"]] = (key, o)
    return [o for _, o in best.values()]


def test_link_identities_matches_union_find_on_tables(spark, data_root):
    paid = [o for o in _current_orders_py(data_root)
            if o["payment"] and (o["payment"]["payment_time"] or 0) > 0 and (o["payment"]["payment_amount"] or 0) > 0]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = set()
    for o in paid:
        vals = [(o["orderer"][f] or "").strip() for f in ("call", "email", "member_code")]
        vals = [v for v in vals if v]
        if not vals:
            continue
        keys.add(vals[0])
        for v in vals[1:]:
            parent[find(v)] = find(vals[0])
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    got = {r.cust_key: (r.person_key, r.person_size)
           for r in customers.link_customer_identities(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def _latest_replies(spark, folder, kind, usable_only):
    """Latest parsed reply of a kind per run date: (status, text)."""
    created = {r.response_id: r for r in competitors.parse_model_responses(spark, folder).collect() if r.kind == kind}
    best = {}
    for r in sorted(created.values(), key=lambda r: (r.created_at, r.response_id)):
        if not (usable_only and r.parse_status == "failed"):
            best[r.run_date] = (r.parse_status, r.json_text)
    return best


def test_stored_analyses_match_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = {}
    for day, (status, text) in _latest_replies(spark, d, "briefing", True).items():
        v = json.loads(text)
        trends = v.get("weekly_trends") if isinstance(v.get("weekly_trends"), list) else []
        want[day] = (v.get("overall_assessment"), len(trends))
    got = {r.date: (r.overall_assessment, len(r.weekly_trends)) for r in ads.briefing_analysis(spark, d).collect()}
    assert got == want
    fallback = ("분석 데이터 부족", "분석 실패", "", "")
    want = {}
    for day, (status, text) in _latest_replies(spark, d, "competitor", False).items():
        if status == "failed":
            want[day] = fallback
        else:
            v = json.loads(text)
            want[day] = tuple(v.get(k) for k in ("competitor_highlight", "strength", "gap", "immediate_action"))
    got = {r.date: (r.competitor_highlight, r.strength, r.gap, r.immediate_action)
           for r in ads.competitor_analysis(spark, d).collect()}
    assert got == want


def _won(x):
    return f"{round(x):,}"


def test_summary_lines_match_python_formatting(spark, data_root):
    d = f"{data_root}/sf0.01"
    pv = {r.date: r.purchase_value for r in ads.account_insights(spark, d).collect()}
    lines = {r.date: r.line for r in ads.daily_summary_line(spark, d).collect()}
    for s in ads.stats(spark, d).collect():
        r = repr(float(s.ad_roas))
        if s.shop_order_count > 0:
            want = (f"어제 {_won(s.spend)}원 광고비 집행 · 실제 주문 {_won(s.shop_order_count)}건 · 실제 매출 "
                    f"{_won(s.shop_revenue)}원 · 객단가 {_won(s.shop_aov)}원 · 광고 ROAS {r}x")
        elif s.ad_purchases > 0:
            want = (f"어제 {_won(s.spend)}원 광고비로 {round(s.ad_purchases)}명이 구매했고, 1명당 {_won(s.ad_cpa)}원 "
                    f"들었으며, 광고비 대비 {r}배 매출 발생 (매출 {_won(pv.get(s.date, 0.0))}원)")
        else:
            want = f"어제 {_won(s.spend)}원 광고비 집행 · 클릭수 {_won(s.clicks)}회"
        assert lines[s.date] == want, s.date


def test_memo_report_matches_python(spark, data_root):
    best = {}
    for r in _table(data_root, "oms_orders"):
        key = (r["landed_at"], r["batch_id"])
        if r["orderNo"] not in best or key > best[r["orderNo"]][0]:
            best[r["orderNo"]] = (key, r)
    want = {}
    for _, r in best.values():
        live = [m for m in (r["orderMemos"] or []) if m["isDel"] != "Y"]
        if not live:
            continue
        method = ""
        for entry in reversed((r["paymentInfo"] or {}).get("paymentList") or []):
            found = [((x.get("easy") or {}).get("bodyData") or {}).get("paymentMethod") for x in entry["data"] or []]
            found = [m for m in found if m]
            if found:
                method = found[0]
                break
        items = [(i["prodName"], " / ".join(f"{o['key']}: {o['value']}" for o in (i["optionInfo"] or [])),
                  1 if i["qty"] is None else i["qty"], 0 if i["itemPrice"] is None else i["itemPrice"])
                 for s in (r["orderSectionList"] or []) for i in (s["orderSectionItemList"] or [])]
        want[r["orderNo"]] = (method, items, [m["memo"] for m in live], (r["orderDate"] or "")[:16].replace("T", " "))
    from mercato.plans import fulfilment

    got = {x.order_no: (x.payment_method, [tuple(i) for i in x.items], [m.memo for m in x.memos], x.order_time)
           for x in fulfilment.order_memos(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_rejected_and_kept_lines_partition_all_data_lines(spark, data_root):
    d = f"{data_root}/sf0.01"
    data = {(r["file_name"], r["line_no"]) for r in _table(data_root, "export_lines") if r["line_no"] > 0}
    kept = [(r.file_name, r.line_no) for r in sales.load_product_sales(spark, d).collect()]
    rejected = [(r.file_name, r.line_no) for r in sales.rejected_export_lines(spark, d).collect()]
    assert len(kept) + len(rejected) == len(data)
    assert set(kept) | set(rejected) == data and not set(kept) & set(rejected)
    audit = sales.sales_load_audit(spark, d).collect()[0]
    assert audit.rows_kept == len(kept) and audit.rows_merged == len(data)


def test_customer_json_export_matches_summary(spark, data_root, scratch_dir):
    d = f"{data_root}/sf0.01"
    exported = customers.export_customers_json(spark, d, updated_at="2027-01-01 09:00", out_dir=f"{scratch_dir}/j")
    summary = customers.summary(spark, d)
    want = sorted((r.name, r.phone, r.email, r.total_amount, r.order_count,
                   r.first_order.isoformat() if r.first_order else "", r.last_order.isoformat() if r.last_order else "",
                   r.amount_tier, r.count_tier, "2027-01-01 09:00") for r in summary.collect())
    assert sorted(tuple(r) for r in exported.collect()) == want
    raw = "".join(open(f).read() for f in glob.glob(f"{scratch_dir}/j/*.json"))
    assert "\\u" not in raw and any(ord(c) > 127 for c in raw)


def test_intent_volume_matches_python(spark, data_root):
    import datetime as dt

    d = f"{data_root}/sf0.01"
    want = {}
    for r in messages.classify_messages(spark, d).collect():
        day = (r.received_at.replace(tzinfo=dt.timezone.utc) if r.received_at.tzinfo is None else r.received_at)
        local = (day.astimezone(dt.timezone(dt.timedelta(hours=9)))).date()
        want.setdefault((local, r.intent), []).append(r.user_id)
    got = {(r.date, r.intent): (r.messages, r.users) for r in messages.intent_volume_daily(spark, d).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from mercato import sources
    from mercato.operators import customers as cops
    from mercato.operators import sales as sops
    from mercato.operators import shop_orders as so

    d = f"{data_root}/sf0.01"
    ex, oms = sources.read_export_lines(spark, d), sources.read_oms_orders(spark, d)
    pages = sources.read_order_pages(spark, d)
    base_top = sops.top_products(sops.sales_lines(ex, oms)).collect()
    base_sum = sorted(cops.customer_summary(so.keyed_orders(so.paid_orders(so.current_orders(pages)))).collect())
    for n in (1, 13):
        top = sops.top_products(sops.sales_lines(ex.repartition(n), oms.repartition(n))).collect()
        assert top == base_top
        summ = cops.customer_summary(so.keyed_orders(so.paid_orders(so.current_orders(pages.repartition(n)))))
        assert sorted(summ.collect()) == base_sum


def _phone(p):
    digits = "".join(c for c in p if c.isdigit())
    if p == "":
        return "-"
    if len(digits) == 11:
        return f"{digits[:3]}-{digits[3:7]}-{digits[7:]}"
    if len(digits) == 10:
        return f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"
    return p


def test_customer_list_view_matches_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = sorted(customers.summary(spark, d).collect(), key=lambda r: (-r.total_amount, r.cust_key.encode()))
    want = [(i + 1, r.cust_key, _phone(r.phone), f"{r.total_amount:,}원") for i, r in enumerate(rows)]
    got = sorted((r.rank, r.cust_key, r.phone, r.amount_text)
                 for r in customers.customer_list_view(spark, d).collect())
    assert got == want
