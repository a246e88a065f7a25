"""The streaming jobs: shop order stats, campaigns, sales refresh and message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.ads import roas
from mercato.functions.dates import local_date_from_epoch
from mercato.operators import ads as aops
from mercato.operators import messages as mops
from mercato.operators import sales as sops
from mercato.operators import shop_orders as so
from mercato.operators.common import latest_per_key
from mercato.plans.sales import OMS_PART, OMS_PART_SCHEMA
from mercato.sinks import TableStore
from mercato.sources import read_chat_allow_list
from mercato.sources.landed import read_stream_landed
from mercato.streaming._common import run_available, shuffled, store_of, stream_root, within_range

__all__ = [
    "stream_campaign_refresh",
    "stream_daily_order_stats",
    "stream_message_intents",
    "stream_sales_refresh",
]

CURRENT_ORDERS = "current_orders"
CURRENT_ORDERS_SCHEMA = (
    "order_no string, fetched_at timestamp, page_id bigint, position int, order_time bigint, "
    "payment_amount bigint, counted boolean, day date, slot string"
)
DAILY_STATS_SCHEMA = (
    "date date, spend double, ad_roas double, ad_purchases double, ad_cpa double, clicks bigint, "
    "impressions bigint, ctr double, add_to_cart double, shop_order_count bigint, shop_revenue bigint, "
    "shop_aov double, shop_roas double, has_ads boolean, created_at timestamp"
)
NO_DATE = "none"


def _slots(df: DataFrame) -> list[str]:
    """Distinct partition values of a micro-batch (one per touched day or month: a short list)."""
    return sorted(r[0] for r in df.select("slot").distinct().collect() if r[0] is not None)


def stream_daily_order_stats(spark: SparkSession, data_dir: str, root: str | None = None,
                             store: TableStore | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Keep each day's real order count, revenue and AOV current as order pages land.

    State is the current version of every order (greatest fetched_at, then
    page_id), partitioned by the month of the order's local day and sorted by order
    number. A micro-batch looks up the stored versions of its orders in the range
    of their numbers, keeps the newest, recomputes the
    shop columns of daily_stats for the days involved, and then rewrites the
    months that gained or lost a version; a day left without orders or ads is
    removed. There is no watermark: a re-fetch arriving any
    time later still moves its order. Taking the newest version is idempotent, so
    replaying a micro-batch is harmless, and late re-fetches simply move an
    order between days. With the ``store`` of the batch jobs, their daily_stats
    table is the one kept current.
    """
    base = stream_root(spark, data_dir, "daily_order_stats", root)
    st = store_of(spark, base)
    tables = store or st
    newest = [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("position").desc()]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        entries = so.order_entries(batch).where(F.col("order_no").isNotNull())
        local_day = local_date_from_epoch(F.col("order_time"))
        incoming = st.materialize(latest_per_key(entries, ["order_no"], newest).select(
            "order_no", "fetched_at", "page_id", "position", "order_time", "payment_amount",
            F.coalesce((F.col("payment_amount") > 0) & (F.col("order_time") > 0), F.lit(False)).alias("counted"),
            local_day.alias("day"),
            F.coalesce(F.date_format(local_day, "yyyy-MM"), F.lit(NO_DATE)).alias("slot"),
        ))
        keys = incoming.select("order_no")
        # Every stored version of these orders, wherever it lies (a replay may find two).
        old = st.materialize(st.read(CURRENT_ORDERS, CURRENT_ORDERS_SCHEMA).where(within_range(keys, "order_no")).join(
            shuffled(keys), "order_no", "left_semi"))
        winners = st.materialize(latest_per_key(old.unionByName(incoming), ["order_no"], newest))
        touched = _slots(old.select("slot").unionByName(incoming.select("slot")))
        others = st.read_partitions(CURRENT_ORDERS, CURRENT_ORDERS_SCHEMA, "slot", touched).join(
            shuffled(keys), "order_no", "left_anti")
        state = others.unionByName(winners)
        months = [m for m in touched if m != NO_DATE]
        touched_dates = st.materialize(old.select("day").unionByName(incoming.select("day"))
                                       .where(F.col("day").isNotNull()).distinct().withColumnRenamed("day", "date"))
        counted = state.where(F.col("slot").isin(*months) & F.col("counted")) \
            .join(touched_dates.withColumnRenamed("date", "day"), "day", "left_semi")
        shop = so.daily_order_stats(counted.select("order_no", "order_time", "payment_amount"))
        existing = tables.read("daily_stats", DAILY_STATS_SCHEMA).join(touched_dates, "date", "left_semi")
        merged = touched_dates.join(existing.drop("shop_order_count", "shop_revenue", "shop_aov", "shop_roas",
                                                  "created_at"), "date", "left").join(shop, "date", "left")
        has_ads = F.coalesce("has_ads", F.lit(False))
        rows = merged.where(has_ads | F.col("order_count").isNotNull()).select(
            "date",
            *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in (
                ("spend", "double"), ("ad_roas", "double"), ("ad_purchases", "double"), ("ad_cpa", "double"),
                ("clicks", "bigint"), ("impressions", "bigint"), ("ctr", "double"), ("add_to_cart", "double"))],
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("shop_order_count"),
            F.coalesce("revenue", F.lit(0)).cast("bigint").alias("shop_revenue"),
            F.coalesce("aov", F.lit(0.0)).cast("double").alias("shop_aov"),
            roas(F.coalesce("revenue", F.lit(0)), F.coalesce("spend", F.lit(0.0))).alias("shop_roas"),
            has_ads.alias("has_ads"),
            F.current_timestamp().alias("created_at"),
        )
        if months:
            tables.replace_keys("daily_stats", rows, "date", touched_dates)
        # The state goes last: a replay after a stop in between still finds the days that orders have left.
        st.replace_partitions(CURRENT_ORDERS, state, "slot", touched, ["order_no"])

    q = (
        read_stream_landed(spark, data_dir, "order_pages", files_per_trigger).writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    run_available(q)
    stored = tables.read("daily_stats", DAILY_STATS_SCHEMA).where(F.col("shop_order_count") > 0)
    return stored.select("date", F.col("shop_order_count").alias("order_count"),
                         F.col("shop_revenue").alias("revenue"), F.col("shop_aov").alias("aov"))


LATEST_INSIGHTS = "campaign_insights_latest"
CAMPAIGNS = "campaigns"


def stream_campaign_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                            store: TableStore | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Keep the campaigns table current as campaign insights land.

    State is the latest fetch per (date_start, campaign_id), whatever the
    arrival order, partitioned by month. Each micro-batch merges its rows into
    the partitions of its months and replaces the campaigns of its days, in the
    campaigns table of ``store`` if one is given.
    """
    base = stream_root(spark, data_dir, "campaign_refresh", root)
    st = store_of(spark, base)
    tables = store or st
    from mercato.sources.schemas import AD_CAMPAIGN_INSIGHTS

    schema = f"{AD_CAMPAIGN_INSIGHTS}, slot string"
    keys = ["date_start", "campaign_id"]
    newest = [F.col("fetched_at").desc(), F.col("fetch_id").desc()]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        incoming = st.materialize(latest_per_key(batch, keys, newest).withColumn(
            "slot", F.substring("date_start", 1, 7)))
        touched = [t for t in _slots(incoming) if t is not None]
        stored = st.read_partitions(LATEST_INSIGHTS, schema, "slot", touched)
        old = stored.join(shuffled(incoming.select(*keys)), keys, "left_semi")
        winners = latest_per_key(old.unionByName(incoming), keys, newest)
        others = stored.join(shuffled(incoming.select(*keys)), keys, "left_anti")
        st.replace_partitions(LATEST_INSIGHTS, others.unionByName(winners), "slot", touched)
        rows = st.read_partitions(LATEST_INSIGHTS, schema, "slot", touched).join(
            incoming.select("date_start").distinct(), "date_start", "left_semi").drop("slot")
        perf = aops.campaign_performance(aops.scan_insights(None, rows))
        dates = incoming.select(F.try_to_date("date_start", "yyyy-MM-dd").alias("date")).distinct()
        tables.replace_keys(CAMPAIGNS, perf, "date", dates.where(F.col("date").isNotNull()))

    q = (
        read_stream_landed(spark, data_dir, "ad_campaign_insights", files_per_trigger).writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    run_available(q)
    return tables.read(CAMPAIGNS, ", ".join(
        ["date date", "campaign_id bigint", "campaign_name string", "spend double", "roas double",
         "purchases double", "cpa double", "clicks bigint", "impressions bigint", "ctr double"]))


def stream_sales_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                         store: TableStore | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Keep product_sales current as OMS snapshots land, each landed batch applied once, in landing order.

    The OMS part of product_sales, in ``store`` if one is given, holds the surviving
    lines with the batch that landed them. A micro-batch adds its lines to those of
    the same months and keeps the survivors of the landing-order rule (see
    ``apply_snapshots``), so a batch that lands late is ordered correctly and the
    split into micro-batches does not matter. An order document replaces the lines
    that it gave before, so a replay is harmless. Export lines are neither read nor
    written.
    """
    base = stream_root(spark, data_dir, "sales_refresh", root)
    st = store or store_of(spark, base)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        lines = st.materialize(sops.oms_sales_lines(batch))
        months = [row[0] for row in lines.select("yearmonth").distinct().collect()]
        if not months:
            return
        documents = lines.select("batch_id", "order_no").distinct()
        old = st.read_partitions(OMS_PART, OMS_PART_SCHEMA, "yearmonth", months).join(
            shuffled(documents), ["batch_id", "order_no"], "left_anti")
        st.replace_partitions(OMS_PART, sops.apply_snapshots(old.unionByName(lines)), "yearmonth", months)

    q = (
        read_stream_landed(spark, data_dir, "oms_orders", files_per_trigger).writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    )
    run_available(q)
    return st.read(OMS_PART, OMS_PART_SCHEMA).select(*sops.SALES_COLUMNS)


def stream_message_intents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Label allowed chat messages with intent, year and season as they arrive.

    Messages are appended to a Parquet message log (file sink, exactly once
    through its checkpoint) that other jobs and ad-hoc queries read.
    """
    base = stream_root(spark, data_dir, "message_intents", root)
    allow = read_chat_allow_list(spark, data_dir)
    msgs = mops.allowed_messages(read_stream_landed(spark, data_dir, "chat_messages"), allow)
    labelled = msgs.select(
        "msg_id", "received_at", "user_id", "utterance",
        mops.intent(F.col("utterance")).alias("intent"),
        mops.asked_year(F.col("utterance")).alias("year"),
        mops.asked_season(F.col("utterance")).alias("season"),
    )
    log_path = f"{base}/message_log"
    q = (
        labelled.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True).start(log_path)
    )
    run_available(q)
    return spark.read.schema(labelled.schema).parquet(log_path)
