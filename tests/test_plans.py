"""Physical plans: built-in expressions only, no cartesian joins, filters and pruning at the scan."""

import contextlib
import inspect
import io
import os

import pytest

from mercato.plans import ads, competitors, customers, fulfilment, messages, sales

# Jobs that write tables or files, or materialise intermediate results, when called.
WRITERS = ("load_", "refresh_", "store_", "export_", "build_", "link_", "rank_", "stream_", "latest_campaigns")


def _jobs():
    out = {}
    for mod in (sales, customers, ads, fulfilment, competitors, messages):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_",) + WRITERS):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out[f"{mod.__name__.rsplit('.', 1)[1]}.{name}"] = fn
    return out


JOBS = _jobs()


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_and_no_cartesian(spark, data_root, name):
    plan = plan_text(JOBS[name](spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_export_scan_prunes_and_pushes(spark, data_root):
    plan = plan_text(sales.top_products(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,0)]" in plan
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)" in plan


def test_order_pages_scan_reads_only_needed_fields(spark, data_root):
    plan = plan_text(customers.customer_kpis(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(code,200)" in plan
    assert "pagenation" not in plan and "run_id" not in plan


def test_campaign_job_reads_one_table(spark, data_root):
    plan = plan_text(ads.top_campaigns(spark, f"{data_root}/sf0.001"))
    assert "ad_campaign_insights" in plan and "ad_account_insights" not in plan
    assert "reach" not in plan.split("ReadSchema")[1].split("\n")[0]


def _physical(df) -> str:
    return plan_text(df).split("\n\n")[0]


def test_latest_version_and_dedup_windows_limit_before_the_shuffle(spark, data_root):
    from mercato import sources
    from mercato.operators import sales as sops
    from mercato.operators import shop_orders as so

    d = f"{data_root}/sf0.001"
    for df in (so.current_orders(sources.read_order_pages(spark, d)),
               sops.product_sales_from_exports(sources.read_export_lines(spark, d))):
        text = plan_text(df)
        assert "WindowGroupLimit" in text and "Partial" in text
        tree = _physical(df)
        # A partial group limit sits below the exchange on the key.
        assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")


def test_customer_summary_aggregates_partially_before_the_shuffle(spark, data_root):
    tree = _physical(customers.summary(spark, f"{data_root}/sf0.001"))
    first_exchange = tree.index("Exchange")
    assert "Aggregate" in tree[first_exchange:] and "Aggregate" in tree[:first_exchange]


def test_report_day_needs_no_pass_over_the_orders(spark, data_root, tmp_path):
    # A folder with ad results only: reading any other table would fail.
    os.symlink(f"{data_root}/sf0.001/ad_account_insights.parquet", f"{tmp_path}/ad_account_insights.parquet")
    expected = ads.weekly_ad_trend(spark, f"{data_root}/sf0.001").orderBy("date").collect()
    assert expected and ads.weekly_ad_trend(spark, str(tmp_path)).orderBy("date").collect() == expected
