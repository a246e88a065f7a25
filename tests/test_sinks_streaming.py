"""Table write rules and the streaming jobs against their batch forms."""

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.plans import ads, customers, sales
from mercato.sinks import TableStore
from mercato.streaming import jobs
from tests.helpers import order, pages_df, ts


def test_replace_keys_empty_batch_clears_date(spark, scratch_dir):
    st = TableStore(spark, scratch_dir)
    first = spark.createDataFrame([(dt.date(2026, 7, 1), "a"), (dt.date(2026, 7, 2), "b")], "date date, v string")
    st.replace_keys("t", first, "date", first.select("date"))
    empty = first.limit(0)
    dates = spark.createDataFrame([(dt.date(2026, 7, 1),)], "date date")
    st.replace_keys("t", empty, "date", dates)
    assert [r.v for r in st.read("t", "date date, v string").collect()] == ["b"]


def test_upsert_rerun_keeps_table_and_stamp(spark, scratch_dir):
    st = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(dt.date(2026, 7, 1), 1.0), (dt.date(2026, 7, 2), 2.0)], "date date, x double")
    st.upsert("daily", rows, ["date"], stamp="created_at")
    before = sorted(st.read("daily", "date date, x double, created_at timestamp").collect())
    st.upsert("daily", rows, ["date"], stamp="created_at")
    after = sorted(st.read("daily", "date date, x double, created_at timestamp").collect())
    assert before == after
    changed = spark.createDataFrame([(dt.date(2026, 7, 2), 3.0)], "date date, x double")
    st.upsert("daily", changed, ["date"], stamp="created_at")
    final = {r.date: r.x for r in st.read("daily", "date date, x double, created_at timestamp").collect()}
    assert final == {dt.date(2026, 7, 1): 1.0, dt.date(2026, 7, 2): 3.0}


def test_refresh_keeps_export_lines_without_status(spark, data_root, scratch_dir):
    st = TableStore(spark, scratch_dir)
    d = f"{data_root}/sf0.001"
    final = sales.refresh_sales_from_oms(spark, d, st)
    day = final.where(F.col("order_date").isNotNull()).select("order_date", "yearmonth").first()
    schema = sales.PRODUCT_SALES_SCHEMA
    old = spark.createDataFrame([
        ("f.csv", 1, "x1", day.order_date, 2026, 7, "p", "", "", 1, 1, "OSS02", day.yearmonth),
        ("f.csv", 2, "x2", day.order_date, 2026, 7, "p", "", "", 1, 1, "", day.yearmonth),
        ("f.csv", 3, "x3", day.order_date, 2026, 7, "p", "", "", 1, 1, None, day.yearmonth),
    ], schema)
    st.overwrite(sales.EXPORT_PART, old, ["yearmonth"])
    sales.refresh_sales_from_oms(spark, d, st)
    sales.refresh_sales_from_oms(spark, d, st)
    stored = sales.stored_sales(st)
    assert sorted(r.order_no for r in stored.where("file_name is not null").collect()) == ["x2", "x3"]
    assert stored.where("file_name is null").count() == final.count()


def _split_table(src, dst_dir, name, key, parts):
    """Write a landed table as several files, in a shuffled order of ``key`` groups."""
    table = pq.read_table(src)
    keys = sorted(set(table.column(key).to_pylist()))
    keys = keys[1::2] + keys[0::2]
    chunks = [keys[i::parts] for i in range(parts)]
    os.makedirs(dst_dir, exist_ok=True)
    for i, chunk in enumerate(chunks):
        mask = [k in set(chunk) for k in table.column(key).to_pylist()]
        suffix = "" if i == 0 else f"-{i:03d}"
        pq.write_table(table.filter(mask), f"{dst_dir}/{name}{suffix}.parquet")


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_sales_refresh_equals_batch_when_split(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    split = f"{scratch_dir}/landed"
    _split_table(f"{src}/oms_orders.parquet", split, "oms_orders", "batch_id", 3)
    streamed = jobs.stream_sales_refresh(spark, split, root=f"{scratch_dir}/s", files_per_trigger=1)
    batch = sales.refresh_sales_from_oms(spark, src, TableStore(spark, f"{scratch_dir}/b"))
    assert _sorted_rows(streamed) == _sorted_rows(batch.select(*streamed.columns))
    again = jobs.stream_sales_refresh(spark, split, root=f"{scratch_dir}/s", files_per_trigger=1)
    assert _sorted_rows(again) == _sorted_rows(streamed)


def test_stream_daily_order_stats_equals_batch_when_split(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    split = f"{scratch_dir}/landed"
    _split_table(f"{src}/order_pages.parquet", split, "order_pages", "page_id", 4)
    streamed = jobs.stream_daily_order_stats(spark, split, root=f"{scratch_dir}/s", files_per_trigger=1)
    batch = customers.daily_order_stats(spark, src)
    assert _sorted_rows(streamed) == _sorted_rows(batch.select(*streamed.columns))
    # A restart over the same input neither loses nor double counts orders.
    again = jobs.stream_daily_order_stats(spark, split, root=f"{scratch_dir}/s", files_per_trigger=1)
    assert _sorted_rows(again) == _sorted_rows(streamed)


def test_stream_campaign_refresh_equals_batch_when_split(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    split = f"{scratch_dir}/landed"
    _split_table(f"{src}/ad_campaign_insights.parquet", split, "ad_campaign_insights", "fetch_id", 3)
    streamed = jobs.stream_campaign_refresh(spark, split, root=f"{scratch_dir}/s", files_per_trigger=1)
    batch = ads.campaign_performance(spark, src)
    assert _sorted_rows(streamed) == _sorted_rows(batch.select(*streamed.columns))


@pytest.mark.parametrize("name, table", [
    ("stream_daily_order_stats", "order_pages"),
    ("stream_sales_refresh", "oms_orders"),
    ("stream_campaign_refresh", "ad_campaign_insights"),
])
def test_waiting_files_update_the_tables_once(spark, data_root, scratch_dir, name, table):
    landed = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    landed.repartition(3).write.parquet(f"{scratch_dir}/landed/{table}.parquet")
    job = getattr(jobs, name)
    at_once = job(spark, f"{scratch_dir}/landed", f"{scratch_dir}/a")
    one_by_one = job(spark, f"{scratch_dir}/landed", f"{scratch_dir}/b", files_per_trigger=1)
    assert _sorted_rows(at_once) == _sorted_rows(one_by_one)
    batches = [len([n for n in os.listdir(f"{scratch_dir}/{root}/checkpoint/commits") if n.isdigit()]) for root in "ab"]
    assert batches == [1, 3]


def test_stream_message_intents_matches_batch(spark, data_root, scratch_dir):
    from mercato.plans import messages

    src = f"{data_root}/sf0.001"
    streamed = jobs.stream_message_intents(spark, src, root=f"{scratch_dir}/s")
    batch = messages.classify_messages(spark, src)
    assert _sorted_rows(streamed.select(*batch.columns)) == _sorted_rows(batch)


def test_stream_moves_refetched_order_to_its_new_day(spark, scratch_dir):
    from tests.helpers import order, pages_df, ts

    landed = f"{scratch_dir}/landed"
    day1, day2 = 1704121200, 1704207600  # 2024-01-02 and 2024-01-03, shop time
    # Made-up order pages: a first fetch, then a later fetch that moves order A to another day.
    first = pages_df(spark, [(1, ts(1), 1, 1, 200, [order("A", day1, 5, 100), order("B", day2, 5, 50)])])
    later = pages_df(spark, [(2, ts(2), 2, 1, 200, [order("A", day2 + 60, 5, 300)])])
    first.coalesce(1).write.parquet(f"{scratch_dir}/p1")
    later.coalesce(1).write.parquet(f"{scratch_dir}/p2")
    os.makedirs(landed)
    shutil.copy(glob.glob(f"{scratch_dir}/p1/*.parquet")[0], f"{landed}/order_pages.parquet")
    got1 = {r.date.isoformat(): (r.order_count, r.revenue) for r in
            jobs.stream_daily_order_stats(spark, landed, root=f"{scratch_dir}/s").collect()}
    assert got1 == {"2024-01-02": (1, 100), "2024-01-03": (1, 50)}
    shutil.copy(glob.glob(f"{scratch_dir}/p2/*.parquet")[0], f"{landed}/order_pages-001.parquet")
    got2 = {r.date.isoformat(): (r.order_count, r.revenue) for r in
            jobs.stream_daily_order_stats(spark, landed, root=f"{scratch_dir}/s").collect()}
    assert got2 == {"2024-01-03": (2, 350)}


def test_refresh_campaigns_clears_a_day_whose_campaigns_spent_nothing(spark, scratch_dir):
    from mercato.sources import schemas

    def land(folder, spend, fetch_id, fetched):
        # Made-up campaign insights for the test.
        rows = [(fetch_id, fetched, 7, "camp", "2026-07-01", spend, "100", None, "5", "1.0", None,
                 [("purchase", "1")], [("purchase", "5000")])]
        spark.createDataFrame(rows, schemas.AD_CAMPAIGN_INSIGHTS).coalesce(1).write.parquet(
            f"{folder}/ad_campaign_insights.parquet")

    st = TableStore(spark, f"{scratch_dir}/store")
    land(f"{scratch_dir}/a", "1000", 1, dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc))
    first = ads.refresh_campaigns(spark, f"{scratch_dir}/a", st)
    assert [(r.campaign_id, r.spend, r.roas) for r in first.collect()] == [(7, 1000.0, 5.0)]
    land(f"{scratch_dir}/b", "0", 2, dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc))
    assert ads.refresh_campaigns(spark, f"{scratch_dir}/b", st).count() == 0
    assert st.read("campaigns", "date date").count() == 0


def test_failed_write_leaves_the_table(spark, scratch_dir):
    st = TableStore(spark, scratch_dir)
    st.overwrite("t", spark.range(3))
    broken = spark.range(3).select(F.raise_error(F.lit("made up failure")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up failure"):
        st.overwrite("t", broken)
    assert st.read("t", "id bigint").count() == 3
    st.overwrite("t", spark.range(5))
    assert st.read("t", "id bigint").count() == 5


def test_streams_read_folders_of_part_files(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{src}/order_pages.parquet")
    pages.repartition(3).write.parquet(f"{scratch_dir}/landed/order_pages.parquet")
    streamed = jobs.stream_daily_order_stats(spark, f"{scratch_dir}/landed", root=f"{scratch_dir}/s", files_per_trigger=1)
    assert _sorted_rows(streamed) == _sorted_rows(customers.daily_order_stats(spark, src))


def test_order_stream_stopped_between_its_writes_counts_once(spark, scratch_dir, monkeypatch):
    """An order moves to another day; the job stops after each write of that micro-batch and is started again."""
    day = 86400
    first = pages_df(spark, [(1, ts(1), 1, 1, 200, [order("a", 10 * day, 10 * day, 100), order("b", 11 * day, 11 * day, 10)])])
    later = pages_df(spark, [(2, ts(2), 2, 1, 200, [order("a", 11 * day, 11 * day, 100)])])
    for stopped in ("replace_keys", "replace_partitions"):
        folder = f"{scratch_dir}/{stopped}"
        first.coalesce(1).write.parquet(f"{folder}/landed/order_pages.parquet")
        jobs.stream_daily_order_stats(spark, f"{folder}/landed", root=f"{folder}/s")
        later.coalesce(1).write.parquet(f"{folder}/landed/order_pages-2.parquet")
        write = getattr(TableStore, stopped)

        def write_and_stop(self, *args, write=write):
            write(self, *args)
            raise RuntimeError("made up stop")

        with monkeypatch.context() as patched:
            patched.setattr(TableStore, stopped, write_and_stop)
            with pytest.raises(Exception, match="made up stop"):
                jobs.stream_daily_order_stats(spark, f"{folder}/landed", root=f"{folder}/s")
        stats = jobs.stream_daily_order_stats(spark, f"{folder}/landed", root=f"{folder}/s").collect()
        assert [(r.order_count, r.revenue) for r in stats] == [(2, 110)]


def test_moved_order_is_counted_once_in_the_stored_table(spark, data_root, scratch_dir):
    """The only order of a day moves to the next one; the day has no ads and goes from daily_stats."""
    day = 86400
    pages = [pages_df(spark, [(1, ts(1), 1, 1, 200, [order("a", 10 * day, 5, 100)])]),
             pages_df(spark, [(2, ts(2), 2, 1, 200, [order("a", 11 * day, 5, 100)])])]
    landed = f"{scratch_dir}/landed"
    os.makedirs(landed)
    os.symlink(f"{data_root}/sf0.001/ad_account_insights.parquet", f"{landed}/ad_account_insights.parquet")
    batch, followed = TableStore(spark, f"{scratch_dir}/batch"), TableStore(spark, f"{scratch_dir}/followed")
    days = lambda store: sorted(map(tuple, store.read(ads.DAILY_STATS, "date date, shop_revenue bigint").where(
        "date < '1970-02-01'").collect()))
    for number, page in enumerate(pages, 1):
        page.coalesce(1).write.mode("append").parquet(f"{landed}/order_pages.parquet")
        jobs.stream_daily_order_stats(spark, landed, f"{scratch_dir}/s", followed)
        ads.refresh_daily_stats(spark, landed, batch)
        assert days(batch) == days(followed) == [(dt.date(1970, 1, 10 + number), 100)]


def test_replaced_partitions_leave_the_others_and_survive_a_stop(spark, scratch_dir):
    st = TableStore(spark, scratch_dir)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "v int, slot string")
    stored = lambda: sorted(map(tuple, st.read("t", "v int, slot string").collect()), key=repr)
    st.replace_partitions("t", rows((1, "a"), (2, "b"), (3, None)), "slot", ["a", "b", None])
    st.replace_partitions("t", rows((4, "b"), (5, "c")), "slot", ["b", "c", None])
    assert stored() == [(1, "a"), (4, "b"), (5, "c")]
    broken = rows((6, "a")).withColumn("v", F.raise_error(F.lit("made up stop")).cast("int"))
    with pytest.raises(Exception, match="made up stop"):
        st.replace_partitions("t", broken, "slot", ["a"])
    assert stored() == [(1, "a"), (4, "b"), (5, "c")]
    pruned = st.read_partitions("t", "v int, slot string", "slot", ["b"])
    assert "PartitionFilters: [isnotnull(slot" in pruned._jdf.queryExecution().executedPlan().toString()
    assert [r.v for r in pruned.collect()] == [4] and st.row_count("t") == 3


def test_runs_with_new_stores_leave_two_versions(spark, scratch_dir):
    for number in range(5):
        TableStore(spark, scratch_dir).overwrite("t", spark.range(number))
        TableStore(spark, scratch_dir).replace_partitions("p", spark.range(number).withColumn("slot", F.lit(1)), "slot", [1])
    assert len(os.listdir(f"{scratch_dir}/t")) == 2
    assert len(glob.glob(f"{scratch_dir}/p/*/slot=1")) == 2


def test_refresh_leaves_export_lines_as_they_are(spark, data_root, scratch_dir):
    st = TableStore(spark, scratch_dir)
    sales.load_product_sales(spark, f"{data_root}/sf0.001", st)
    files = lambda: sorted(glob.glob(f"{scratch_dir}/product_sales/exports/**/*.parquet", recursive=True))
    before = files()
    sales.refresh_sales_from_oms(spark, f"{data_root}/sf0.001", st)
    assert files() == before
    month = sales.stored_sales(st).where("yearmonth = '2026-07'")
    assert month._jdf.queryExecution().executedPlan().toString().count("(yearmonth#") >= 3


def test_load_logs_its_audit(spark, data_root, scratch_dir, caplog):
    with caplog.at_level("INFO", "mercato"):
        sales.load_product_sales(spark, f"{data_root}/sf0.001", TableStore(spark, scratch_dir))
    audit = sales.sales_load_audit(spark, f"{data_root}/sf0.001").first()
    assert (f"{audit.rows_merged} lines merged, {audit.rows_valid} valid, {audit.duplicates_removed} duplicates removed, "
            f"{audit.rows_kept} kept, from {audit.first_date} to {audit.last_date}") in caplog.text
