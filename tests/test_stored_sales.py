"""Jobs that fill the stored tables, and answers and forecasts made from sales lines."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.operators import fulfilment, messages
from mercato.operators import sales as ops
from mercato.plans import ads, nightly, sales
from mercato.sinks import TableStore
from mercato.streaming import jobs

LINES = "order_no string, order_date date, year int, month int, yearmonth string, product string, qty bigint, price bigint, status string"


def _lines(spark, rows):
    """Sales lines from (order_no, date, product, qty); price 10."""
    return spark.createDataFrame([
        (no, day, day and day.year, day and day.month, day and f"{day:%Y-%m}", product, qty, 10, None)
        for no, day, product, qty in rows], LINES)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_one_write_equals_load_and_refresh(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    steps, whole = TableStore(spark, f"{scratch_dir}/steps"), TableStore(spark, f"{scratch_dir}/whole")
    sales.load_product_sales(spark, data, steps)
    sales.refresh_sales_from_oms(spark, data, steps)
    sales.rebuild_product_sales(spark, data, whole)
    read = sales.stored_sales
    assert _rows(read(steps)) == _rows(read(whole))
    # A ranking of one year reads that year's partitions only.
    top = sales.top_products(spark, data, year=2026, store=whole)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yearmonth" in plan
    want = ops.top_products(read(whole).where("year = 2026"), 20)
    assert top.collect() == want.collect()


def test_streams_keep_the_batch_tables_current(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    batch, followed = TableStore(spark, f"{scratch_dir}/batch"), TableStore(spark, f"{scratch_dir}/followed")
    for store in (batch, followed):
        sales.load_product_sales(spark, data, store)
    sales.refresh_sales_from_oms(spark, data, batch)
    jobs.stream_sales_refresh(spark, data, f"{scratch_dir}/sales", followed)
    read = sales.stored_sales
    assert _rows(read(followed)) == _rows(read(batch))

    ads.refresh_daily_stats(spark, data, batch)
    # Account days with advertising but no orders yet; the stream adds the orders.
    waiting = batch.read(ads.DAILY_STATS, jobs.DAILY_STATS_SCHEMA).withColumns({
        "shop_order_count": F.lit(0).cast("bigint"), "shop_revenue": F.lit(0).cast("bigint"),
        "shop_aov": F.lit(0.0), "shop_roas": F.lit(0.0)})
    followed.overwrite(ads.DAILY_STATS, waiting)
    jobs.stream_daily_order_stats(spark, data, f"{scratch_dir}/orders", followed)
    days = lambda store: store.read(ads.DAILY_STATS, jobs.DAILY_STATS_SCHEMA).drop("created_at")
    assert _rows(days(followed)) == _rows(days(batch))


def _write_csv(path, records):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(records)


def test_export_files_are_loaded(spark, scratch_dir):
    header = [f"h{i}" for i in range(38)]

    def record(no, product, option, qty="2"):
        cells = [""] * 38
        cells[1], cells[2], cells[16], cells[17], cells[18], cells[19], cells[36] = (
            no, "배송완료", qty, product, option, "1000", "2026-07-01 10:00:00")
        return cells

    first, second = f"{scratch_dir}/a.csv", f"{scratch_dir}/b.csv"
    _write_csv(first, [header, record("1", "Coat, long", 'a "q"\nb'), record("2", "Shirt", "")])
    _write_csv(second, [header, record("2", "Shirt", "", "9"), record("3", "Hat", " x ")])
    store = TableStore(spark, f"{scratch_dir}/tables")
    found = sales.ingest_export_files(spark, [second, f"{scratch_dir}/missing.csv", first], store)
    assert sorted((r.file_name, r.order_no, r.product, r.option_name, r.qty) for r in found.collect()) == [
        ("a.csv", "1", "Coat, long", 'a "q"\nb', 2), ("a.csv", "2", "Shirt", None, 2), ("b.csv", "3", "Hat", " x ", 2)]
    assert sales.stored_sales(store).count() == 3
    with pytest.raises(FileNotFoundError):
        sales.ingest_export_files(spark, [f"{scratch_dir}/missing.csv"], store)


def test_nightly_run_goes_on_when_a_source_fails(spark, data_root, scratch_dir):
    data = f"{scratch_dir}/landed"
    os.makedirs(data)
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "competitor_listings.parquet":
            os.symlink(f"{data_root}/sf0.001/{name}", f"{data}/{name}")
    store = TableStore(spark, f"{scratch_dir}/tables")
    report = {r.table_name: r for r in nightly.nightly_refresh(spark, data, store).collect()}
    assert {name for name, r in report.items() if r.status == "failed"} == {"competitor_products"}
    assert len(report) == 7 and report["competitor_products"].row_count == 0
    assert all(r.row_count > 0 and r.first_date <= r.last_date for r in report.values() if r.status == "ok")


def test_forecast_uses_the_past_only(spark):
    cutoff = dt.date(2026, 10, 1)
    past = [("1", dt.date(2025, 10, 5), "A", 12), ("2", dt.date(2026, 9, 30), "A", 12), ("3", dt.date(2025, 9, 30), "B", 5),
            ("4", None, "A", 7), ("5", dt.date(2026, 1, 1), None, 7)]
    later = [("6", dt.date(2026, 10, 2), "A", 3), ("7", dt.date(2026, 11, 1), "B", 1)]
    found = sorted(map(tuple, ops.forecast_demand(_lines(spark, past + later), cutoff).collect()))
    assert found == [("A", "2026-10", 2.0, 12, 3), ("A", "2026-11", 2.0, 0, 0), ("A", "2026-12", 2.0, 0, None)]
    without = sorted(map(tuple, ops.forecast_demand(_lines(spark, past), cutoff).collect()))
    assert [row[:4] for row in without] == [row[:4] for row in found] and {row[4] for row in without} == {None}


def test_disagreeing_orders(spark):
    day = lambda n: int(dt.datetime(2026, 7, n, 3, tzinfo=dt.timezone.utc).timestamp())
    shop = spark.createDataFrame([("same", day(2), 1, 5), ("less", day(2), 1, 4), ("unpaid", day(2), 0, None), ("gone", day(3), 1, 5),
                                  ("old", day(1), 1, 5), ("undated", None, 1, 5)],
                                 "order_no string, order_time bigint, payment_time bigint, payment_amount bigint")
    oms = spark.createDataFrame([("same", dt.date(2026, 7, 2), 5), ("less", dt.date(2026, 7, 2), 5), ("unpaid", None, None),
                                 ("new", dt.date(2026, 7, 4), 6)], "order_no string, order_date date, payment_price bigint")
    found = fulfilment.reconcile_orders(shop, oms).collect()
    assert sorted((r.order_no, r.issue, r.order_date.day) for r in found) == [
        ("gone", "missing_in_oms", 3), ("less", "amount_differs", 2), ("new", "missing_in_shop", 4)]


def test_chat_answers(spark):
    # Questions made up for the test.
    asked = messages.answerable(spark.createDataFrame([
        (1, "2026년 여름 인기 상품?"), (2, "best"), (3, "미발송 주문"), (4, "매출 알려줘"), (5, "안녕"), (6, "ROAS?"), (7, "2020년 순위")],
        "msg_id bigint, utterance string"))
    lines = _lines(spark, [("1", dt.date(2026, 7, 1), "A" * 60, 1500)] + [(str(i), dt.date(2025, 1, 1), f"{i}" * 200, i) for i in range(1, 15)])
    stats = spark.createDataFrame([
        (dt.date(2026, 7, 1), 1000.9, 2.5, 3.0, 333.6, 4, 123456, 30864.0, 61.7), (dt.date(2026, 7, 2), 50.0, 1.0, 0.0, 0.0, 0, 0, 0.0, 0.0)],
        "date date, spend double, ad_roas double, ad_purchases double, ad_cpa double, shop_order_count bigint, "
        "shop_revenue bigint, shop_aov double, shop_roas double")
    waiting = spark.createDataFrame([("9", "Coat [AB1]", 1200), ("9", "Hat", 1)], "order_no string, product string, qty bigint")
    answers = messages.delivery_answer(fulfilment.backlog_counts(waiting), fulfilment.backlog_by_product(waiting)).unionByName(
        messages.product_answers(asked.where("topic = 'products'"), lines)).unionByName(messages.orders_answer(stats))
    found = {r.msg_id: r for r in messages.answer_texts(asked, answers).collect()}
    assert set(found) == {1, 2, 3, 4, 6, 7}
    assert found[1].answer == "🏆 2026년 여름 인기 상품 TOP 1\n1. " + "A" * 55 + "...\n1,500개 판매 / 15,000원"
    assert found[3].answer == "📦 배송대기 현황\n총 2건 대기 중\nCoat: 1200개\nHat: 1개"
    assert found[4].answer == "📦 2026-07-01 주문/매출\n실제 주문: 4건\n실제 매출: 123,456원\n객단가: 30,864원\n실제 ROAS: 61.7x"
    assert found[7].answer == "해당 조건의 판매 데이터가 없습니다." and found[6].answer == "아직 수집된 광고 데이터가 없습니다."
    assert found[2].answer.startswith("🏆 인기 상품 TOP 10\n1. AAA") and found[2].answer == found[2].message
    long = messages.answer_texts(asked, answers.withColumn("answer", F.repeat("answer", 20))).where("msg_id = 1").first()
    assert len(long.message) == 950 and long.message.endswith("...")
    assert messages.ads_answer(stats).first().answer.startswith("📊 2026-07-02 광고 ROAS\nROAS: 1.0x (")


def test_briefing_answers(spark):
    # Requests made up for the test: they come on 1, 2 and 5 July, shop time.
    at = lambda day: dt.datetime(2026, 7, day, 3, tzinfo=dt.timezone.utc)
    asked = messages.briefing_requests(spark.createDataFrame(
        [(1, at(1), "브리핑"), (2, at(2), "현황 요약"), (3, at(5), "리포트"), (4, at(5), "주문 현황"), (5, at(5), "재고 요약"), (6, at(5), "hi")],
        "msg_id bigint, received_at timestamp, utterance string"))
    kpis = spark.createDataFrame([
        (dt.date(2026, 7, 1), 1000.9, 2.5, "주의", 3.0, 333.0, 0, 0, 0.0, ""),
        (dt.date(2026, 7, 2), 2000.0, 3.0, "양호", 1.0, 2000.0, 1200, 5000, 4.9, "좋음")],
        "date date, spend double, ad_roas double, roas_band string, ad_purchases double, ad_cpa double, "
        "shop_order_count bigint, shop_revenue bigint, shop_aov double, overall_assessment string")
    found = {r.msg_id: r for r in messages.answer_briefings(asked, messages.briefing_texts(kpis)).collect()}
    assert set(found) == {1, 2, 3}
    assert tuple(found[1])[1:4] == (None, None, "아직 수집된 브리핑 데이터가 없습니다.")
    assert tuple(found[2])[1:4] == (dt.date(2026, 7, 1), 1, "📊 2026-07-01 브리핑\n광고비 1,000원 / ROAS 2.5x (주의)\n전환 3건 / CPA 333원")
    assert found[3].message == ("📊 2026-07-02 브리핑\n주문 1,200건 / 매출 5,000원 / 객단가 4원\n광고비 2,000원 / ROAS 3.0x (양호)\n"
                                "전환 1건 / CPA 2,000원\n총평: 좋음\n⚠️ 3일 전 데이터")


def test_single_days_equal_the_whole_refresh(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    whole, single = TableStore(spark, f"{scratch_dir}/whole"), TableStore(spark, f"{scratch_dir}/single")
    nightly.nightly_refresh(spark, data, whole)
    sales.load_product_sales(spark, data, single)
    days = [dt.date(2026, 12, 30), dt.date(2026, 12, 31), dt.date(2026, 11, 2)]
    nightly.store_days(spark, data, days[:1], single)
    for _ in range(2):
        report = {(r.day, r.table_name): r for r in nightly.store_days(spark, data, days[1:], single).collect()}
    assert len(report) == 2 * len(nightly.DAILY_TABLES)
    for name in nightly.DAILY_TABLES:
        if name == sales.PRODUCT_SALES:
            stored, want = [sales.stored_sales(st).withColumn("date", F.col("order_date")) for st in (single, whole)]
            stored = stored.where("file_name is null")
            want = want.where("file_name is null")
        else:
            stored, want = [spark.read.parquet(st.path(name)).drop("created_at") for st in (single, whole)]
        assert _rows(stored.select(*want.columns)) == _rows(want.where(F.col("date").isin(days)))
        for day in days[1:]:
            assert report[day, name].row_count == want.where(F.col("date") == day).count()
