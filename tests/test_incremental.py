"""Streams that update stored tables piece by piece equal their batch forms. All rows are made up for the tests."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from mercato.plans import customers, sales
from mercato.sinks import TableStore
from mercato.streaming.customers import stream_customer_summary
from tests.helpers import order, pages_df, ts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _export_file(path, rng, month):
    """Lines of few orders and products, so that they repeat within and across files."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([f"h{i}" for i in range(38)])
        for _ in range(30):
            cells = [""] * 38
            cells[1], cells[2], cells[16] = rng.choice(["", "A1", "A2", "B1", "B2"]), "OSS05", str(rng.randint(1, 9))
            cells[17], cells[18], cells[19] = rng.choice(["Coat", "Hat", " "]), rng.choice(["", "red"]), "1000"
            cells[36] = f"2026-{rng.choice([month, 7]):02d}-{rng.randint(1, 28):02d} 10:00"
            writer.writerow(cells)


def test_loading_files_leaves_no_copy_of_their_records(spark, scratch_dir):
    _export_file(f"{scratch_dir}/a.csv", random.Random(6), 3)
    shared = spark.conf.get("spark.checkpoint.dir")
    held = lambda: sorted(os.path.join(at, name) for at, names, _ in os.walk(shared) for name in names
                          if name.startswith(("rdd-", "export-records-")))
    before = held()
    assert sales.ingest_export_files(spark, [f"{scratch_dir}/a.csv"], TableStore(spark, f"{scratch_dir}/t")).count() > 0
    assert held() == before


def _random_pages(spark, rng, count):
    """Fetches of few orders whose buyer, amount and payment change from one to the next."""
    pages = []
    for page_id in range(count):
        orders = [order(f"N{no}", rng.choice([0, 86400 * rng.randint(1, 99)]), rng.choice([0, 5, 5]), rng.choice([0, 100, 250_000]),
                        rng.choice([None, "Kim", "Lee "]), rng.choice([None, "010-1", "010-2", " "]), rng.choice([None, "a@b.c"]))
                  for no in rng.sample(range(12), 5)]
        pages.append((page_id, ts(rng.randint(1, 9)), 1, 1, rng.choice([200, 200, 200, -7]), orders))
    return pages_df(spark, pages)


def test_customer_table_follows_changed_orders(spark, scratch_dir, monkeypatch):
    rng = random.Random(8)
    store = TableStore(spark, f"{scratch_dir}/tables")
    run = lambda: stream_customer_summary(spark, f"{scratch_dir}/landed", f"{scratch_dir}/s", store)
    parts = _random_pages(spark, rng, 12).withColumn("part", F.expr("page_id * 7 % 3"))
    for part in range(3):
        chosen = parts.where(F.col("part") == part).drop("part")
        chosen.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landed/order_pages.parquet")
        write = TableStore.replace_partitions

        def write_and_stop(self, *args):
            write(self, *args)
            if args[0] == (customers.CUSTOMER_SUMMARY, customers.CUSTOMER_ORDERS)[part % 2]:
                raise RuntimeError("made up stop")

        with monkeypatch.context() as patched:
            patched.setattr(TableStore, "replace_partitions", write_and_stop)
            with pytest.raises(Exception, match="made up stop"):
                run()
        assert _rows(run()) == _rows(customers.summary(spark, f"{scratch_dir}/landed"))
    kept = store.read(customers.CUSTOMER_ORDERS, customers.CUSTOMER_ORDERS_SCHEMA).where("cust_key is not null")
    flat = customers.customer_orders_flat(spark, f"{scratch_dir}/landed", TableStore(spark, f"{scratch_dir}/flat"))
    assert _rows(kept.select("cust_key", "order_no")) == _rows(flat.select("cust_key", "order_no"))


def test_waiting_pages_update_the_customer_table_once(spark, scratch_dir):
    pages = _random_pages(spark, random.Random(9), 9)
    pages.repartition(3).write.parquet(f"{scratch_dir}/landed/order_pages.parquet")
    for number, (at_once, batches) in enumerate([(None, 1), (1, 3)]):
        root = f"{scratch_dir}/s{number}"
        rows = stream_customer_summary(spark, f"{scratch_dir}/landed", root, files_per_trigger=at_once)
        assert _rows(rows) == _rows(customers.summary(spark, f"{scratch_dir}/landed"))
        assert len([name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()]) == batches


def test_one_customer_is_found_in_one_partition(spark, data_root, scratch_dir):
    store = TableStore(spark, scratch_dir)
    flat = customers.customer_orders_flat(spark, f"{data_root}/sf0.001", store)
    key = flat.groupBy("cust_key").count().orderBy(F.desc("count"), "cust_key").first()
    found = customers.orders_of_customer(store, key["cust_key"])
    assert found.count() == key["count"]
    assert len({row[0].rsplit("/", 2)[1] for row in found.select(F.input_file_name()).distinct().collect()}) == 1
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().executedPlan().toString()
