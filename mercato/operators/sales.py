"""Sales lines: export ingestion, OMS snapshot refresh and product rankings.

Export files come in two layouts told apart by header width. Lines are parsed
with column expressions only, so the whole load is one scan, one small
aggregation for the per-file layout and one shuffle for deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import SEASON_MONTHS, canonical_season, iso_date_prefix, local_time_date, season_of_month
from mercato.functions.numbers import plain_int
from mercato.functions.text import options_text, product_code, utrim
from mercato.operators.common import latest_per_key, top_k_per_group

# 0-based cell positions of each export layout.
LEGACY_LAYOUT = {"order_no": 0, "status": 13, "order_date": 14, "product": 19, "option_name": 20, "price": 21, "qty": 22}
CURRENT_LAYOUT = {"order_no": 1, "status": 2, "qty": 16, "product": 17, "option_name": 18, "price": 19, "order_date": 36}
# A header this wide or wider is the legacy layout.
LEGACY_MIN_CELLS = 55
# Header labels expected at the layout positions.
HEADER_LABELS = {
    "order_no": "주문번호",
    "status": "주문상태",
    "order_date": "주문일",
    "product": "상품명",
    "option_name": "옵션명",
    "price": "판매가",
    "qty": "수량",
}

SALES_COLUMNS = [
    "order_no", "order_date", "year", "month", "yearmonth", "product", "product_code", "option_name",
    "qty", "price", "status",
]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: header cells, width and layout.

    Only line 0 is read (the filter reaches the Parquet scan); a file without a
    header line has no row here and is read as the current layout.
    """
    headers = lines.where(F.col("line_no") == 0).groupBy("file_name").agg(
        F.max(F.struct(F.size("cells").alias("n"), F.col("cells").alias("cells"))).alias("h")
    )
    return headers.select(
        "file_name",
        F.col("h.n").cast("int").alias("header_cells"),
        F.col("h.cells").alias("header"),
        F.when(F.col("h.n") >= LEGACY_MIN_CELLS, F.lit("legacy")).otherwise(F.lit("current")).alias("layout"),
    )


def _cell(pos_legacy: int, pos_current: int) -> Column:
    return F.when(F.col("layout") == "legacy", F.get(F.col("cells"), pos_legacy)).otherwise(
        F.get(F.col("cells"), pos_current)
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 0) mapped by their file's layout and cleaned.

    Adds ``valid``: a real order date and a non-empty trimmed product. The file
    table has one row per file and is broadcast, so the lines stay where they are.
    """
    headers = file_headers(lines).select("file_name", "layout")
    data = lines.where(F.col("line_no") > 0).join(F.broadcast(headers), "file_name", "left").fillna({"layout": "current"})
    raw = {k: _cell(LEGACY_LAYOUT[k], CURRENT_LAYOUT[k]) for k in LEGACY_LAYOUT}
    product = utrim(raw["product"])
    order_date = local_time_date(raw["order_date"])
    parsed = data.select(
        "file_name",
        "line_no",
        raw["order_no"].alias("order_no"),
        order_date.alias("order_date"),
        F.year(order_date).alias("year"),
        F.month(order_date).alias("month"),
        F.date_format(order_date, "yyyy-MM").alias("yearmonth"),
        product.alias("product"),
        product_code(product).alias("product_code"),
        raw["option_name"].alias("option_name"),
        plain_int(raw["qty"], 1).alias("qty"),
        plain_int(raw["price"], 0).alias("price"),
        raw["status"].alias("status"),
    )
    reason = F.when(F.col("order_date").isNull(), F.lit("bad_date")).when(
        F.col("product").isNull() | (F.col("product") == ""), F.lit("no_product")
    )
    return parsed.withColumn("drop_reason", reason)


DEDUP_KEY = ["order_no", "product", "option_name"]


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("drop_reason").isNull())


def first_of_key(parsed: DataFrame) -> DataFrame:
    """Per dedup key (nulls equal), the valid line that comes first by file_name, then line_no.

    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so every map task sends at most one line per key: a key repeated in
    a third of all lines is reduced before it reaches a single task.
    """
    return latest_per_key(_valid(parsed), DEDUP_KEY, [F.col("file_name").asc(), F.col("line_no").asc()])


def kept_lines(parsed: DataFrame) -> DataFrame:
    """Lines that the load keeps: valid and first of their key."""
    return first_of_key(parsed).select("file_name", "line_no", *SALES_COLUMNS)


def product_sales_from_exports(lines: DataFrame) -> DataFrame:
    """The cleaned, deduplicated export lines (file_name and line_no kept as the key)."""
    return kept_lines(parse_export_lines(lines))


def duplicate_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines that repeat the key of an earlier line (file_name, line_no).

    Joined back to the first line of their key with null-safe key equality;
    adaptive execution splits a key that holds very many copies.
    """
    first = first_of_key(parsed).select(*[F.col(k).alias(f"_f_{k}") for k in DEDUP_KEY],
                                        F.struct("file_name", "line_no").alias("_first"))
    cond = None
    for k in DEDUP_KEY:
        c = F.col(k).eqNullSafe(F.col(f"_f_{k}"))
        cond = c if cond is None else cond & c
    joined = _valid(parsed).join(first, cond)
    return joined.where(F.struct("file_name", "line_no") != F.col("_first")).select("file_name", "line_no")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every data line the load drops, with reason bad_date, no_product or duplicate."""
    parsed = parse_export_lines(lines)
    invalid = parsed.where(F.col("drop_reason").isNotNull()).select(
        "file_name", "line_no", F.col("drop_reason").alias("reason"))
    return invalid.unionByName(duplicate_lines(parsed).withColumn("reason", F.lit("duplicate")))


def load_audit(lines: DataFrame) -> DataFrame:
    """Merged, valid, duplicate and kept line counts, kept date range and whether data exists."""
    return audit_of(parse_export_lines(lines))


def audit_of(parsed: DataFrame) -> DataFrame:
    """The load audit of parsed lines, as one aggregation over all lines and the kept lines."""
    lines = parsed.select(F.lit(1).alias("_line"), F.col("drop_reason").isNull().alias("_valid"),
                          F.lit(0).alias("_kept"), F.lit(None).cast("date").alias("order_date"))
    kept = first_of_key(parsed).select(F.lit(0).alias("_line"), F.lit(False).alias("_valid"),
                                       F.lit(1).alias("_kept"), "order_date")
    agg = lines.unionByName(kept).agg(
        F.sum("_line").cast("bigint").alias("rows_merged"),
        F.count_if(F.col("_valid")).alias("rows_valid"),
        F.sum("_kept").cast("bigint").alias("rows_kept"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return agg.select(
        F.coalesce("rows_merged", F.lit(0)).cast("bigint").alias("rows_merged"),
        "rows_valid",
        (F.col("rows_valid") - F.coalesce("rows_kept", F.lit(0))).cast("bigint").alias("duplicates_removed"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
        "first_date", "last_date", (F.coalesce("rows_kept", F.lit(0)) > 0).alias("has_data"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: header width, layout, data lines, lines shorter than the header, header labels."""
    headers = file_headers(lines)
    files = lines.select("file_name").distinct()
    data = lines.where(F.col("line_no") > 0).join(headers.select("file_name", "header_cells"), "file_name", "left")
    stats = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.size("cells") < F.col("header_cells")).alias("short_lines"),
    )
    checks = [
        F.when(F.col("layout") == "legacy", F.get(F.col("header"), LEGACY_LAYOUT[k]))
        .otherwise(F.get(F.col("header"), CURRENT_LAYOUT[k])) == F.lit(label)
        for k, label in HEADER_LABELS.items()
    ]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return files.join(headers, "file_name", "left").join(stats, "file_name", "left").select(
        "file_name",
        "header_cells",
        F.when(F.col("header_cells") >= LEGACY_MIN_CELLS, F.lit("legacy")).otherwise(F.lit("current"))
        .alias("layout"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("short_lines", F.lit(0)).cast("bigint").alias("short_lines"),
        F.coalesce(ok, F.lit(False)).alias("header_ok"),
    )


# --- OMS snapshots -------------------------------------------------------------------------


def oms_item_lines(oms: DataFrame) -> DataFrame:
    """One row per item of every landed OMS row (sections, then items, 1-based indexes)."""
    sections = oms.select("*", F.posexplode("orderSectionList").alias("_s", "_section"))
    items = sections.select("*", F.posexplode("_section.orderSectionItemList").alias("_i", "item"))
    return items.withColumn("section_index", (F.col("_s") + 1).cast("int")).withColumn(
        "item_index", (F.col("_i") + 1).cast("int")
    ).drop("_s", "_section", "_i")


def oms_sales_lines(oms: DataFrame) -> DataFrame:
    """OMS item lines mapped to product_sales columns, with the batch they landed in."""
    order_date = iso_date_prefix(F.col("orderDate"))
    items = oms_item_lines(oms)
    return items.select(
        F.col("orderNo").alias("order_no"),
        order_date.alias("order_date"),
        F.year(order_date).alias("year"),
        F.month(order_date).alias("month"),
        F.date_format(order_date, "yyyy-MM").alias("yearmonth"),
        F.col("item.prodName").alias("product"),
        product_code(F.col("item.prodName")).alias("product_code"),
        options_text(F.col("item.optionInfo")).alias("option_name"),
        F.coalesce(F.col("item.qty"), F.lit(1)).cast("bigint").alias("qty"),
        F.coalesce(F.col("item.itemPrice"), F.lit(0)).cast("bigint").alias("price"),
        F.col("sectionStatusCd").alias("status"),
        "batch_id",
        "landed_at",
    )


def apply_snapshots(lines: DataFrame, batch_dates: DataFrame | None = None) -> DataFrame:
    """Final lines after applying every batch in landing order.

    A batch deletes stored lines of its dates whose status is non-empty, then
    appends its own lines. So a line survives when its status is null or empty,
    or when no later batch (landing time, then batch_id) carries its date. A
    batch's landing time is the latest landed_at of its rows (one small
    aggregate per batch). The latest batch per date comes from the distinct
    (date, batch) pairs, a hash aggregation that shrinks the lines to a few
    rows per date, reduced to one row per date and joined back; no sequential
    replay is needed. ``batch_dates`` (batch_id, landed_at, order_date) may give
    those pairs from order-level rows, sparing a second pass over the lines.
    """
    pairs = batch_dates if batch_dates is not None else lines.select("batch_id", "landed_at", "order_date")
    landed = pairs.groupBy("batch_id").agg(F.max("landed_at").alias("_landed"))
    keyed = lines.join(landed, "batch_id")
    batch_key = F.struct("_landed", "batch_id")
    batches = pairs.where(F.col("order_date").isNotNull()).select("order_date", "batch_id").distinct() \
        .join(landed, "batch_id")
    last = batches.groupBy("order_date").agg(F.max(batch_key).alias("_last"))
    joined = keyed.join(last, "order_date", "left")
    keep = (
        F.col("status").isNull()
        | (F.col("status") == "")
        | F.col("order_date").isNull()
        | (batch_key == F.col("_last"))
    )
    return joined.where(keep).drop("_last", "_landed").select(*lines.columns)


def item_count() -> Column:
    """Number of items over all sections of an OMS order (0 when none or null)."""
    total = F.aggregate(F.col("orderSectionList"), F.lit(0),
                        lambda acc, s: acc + F.coalesce(F.size(s["orderSectionItemList"]), F.lit(0)))
    return F.coalesce(total, F.lit(0))


def applied_snapshots(oms: DataFrame) -> DataFrame:
    """Final lines of all landed OMS snapshots, with the batch that landed each.

    Every item of an order carries the order's date, so the (batch, date) pairs
    come from the order rows that have items, without a second item explode.
    """
    pairs = oms.where(item_count() > 0).select(
        "batch_id", "landed_at", iso_date_prefix(F.col("orderDate")).alias("order_date"))
    return apply_snapshots(oms_sales_lines(oms), pairs)


def product_sales_from_oms(oms: DataFrame) -> DataFrame:
    """Final product_sales lines of all landed OMS snapshots."""
    return applied_snapshots(oms).select(*SALES_COLUMNS)


def lay_over(exports: DataFrame, oms_lines: DataFrame) -> DataFrame:
    """Export lines with the OMS lines over them, in the columns of ``exports``.

    On the dates of the OMS lines only export lines without a status stay.
    """
    dates = oms_lines.where(F.col("order_date").isNotNull()).select("order_date", "yearmonth").distinct()
    # With the month among the keys, a filter on it reaches both sides.
    marked = exports.join(dates.withColumn("_fresh", F.lit(True)), ["order_date", "yearmonth"], "left")
    kept = marked.where(F.col("_fresh").isNull() | (F.coalesce("status", F.lit("")) == ""))
    return kept.select(*exports.columns).unionByName(oms_lines.select(*SALES_COLUMNS), allowMissingColumns=True)


def sales_lines(exports: DataFrame, oms: DataFrame) -> DataFrame:
    """All product_sales lines: cleaned export lines together with the refreshed OMS lines."""
    return product_sales_from_exports(exports).select(*SALES_COLUMNS).unionByName(product_sales_from_oms(oms))


# --- Rankings and trends -------------------------------------------------------------------


def filter_year_season(lines: DataFrame, year: int | None = None, season: str | None = None) -> DataFrame:
    """Lines of one year and/or season; an unknown season is ignored."""
    out = lines
    if year is not None:
        # The stored table is partitioned by month, so the second condition prunes its other years.
        out = out.where((F.col("year") == year) & F.col("yearmonth").between(f"{year:04d}-01", f"{year:04d}-12"))
    s = canonical_season(season)
    if s is not None:
        out = out.where(F.col("month").isin(*SEASON_MONTHS[s]))
    return out


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product: units, distinct orders, revenue, first and last sale."""
    return lines.groupBy("product").agg(
        F.sum("qty").alias("total_qty"),
        F.count_distinct("order_no").alias("order_count"),
        F.sum(F.col("qty") * F.col("price")).alias("total_revenue"),
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    )


# Status texts of lines that brought no sale in the end, as exports and the order-management system write them.
CANCELLED_STATUSES = ("취소", "OSS06")
RETURNED_STATUSES = ("반품", "환불", "OSS08", "OSS09")


def net_sales(lines: DataFrame) -> DataFrame:
    """Per product: all units, those cancelled, returned and kept, the kept revenue and the share lost."""
    status = F.coalesce("status", F.lit(""))
    cancelled, returned = status.isin(*CANCELLED_STATUSES), status.isin(*RETURNED_STATUSES)

    def units(condition: Column, value: Column = F.col("qty")) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

    kept = ~cancelled & ~returned
    return lines.groupBy("product").agg(
        F.sum("qty").alias("total_qty"),
        units(cancelled).alias("cancelled_qty"),
        units(returned).alias("returned_qty"),
        units(kept).alias("net_qty"),
        units(kept, F.col("qty") * F.col("price")).alias("net_revenue"),
    ).withColumn("lost_share", F.try_divide(F.col("cancelled_qty") + F.col("returned_qty"), F.col("total_qty")))


def forecast_demand(lines: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """Expected units of each product for the ``months`` months from ``cutoff`` (the first of a month) on.

    The forecast is the product's monthly average over the twelve months before ``cutoff``: a whole year holds every
    season once, and single months are too noisy to be repeated. Beside it stand the units of the same month a year
    earlier and, once the month has begun in the data, its real units. Products without a line in those twelve months
    have no forecast.
    """
    start = F.lit(cutoff)
    month = F.trunc("order_date", "month")
    usable = lines.where(F.col("order_date").isNotNull() & F.col("product").isNotNull())
    before = (F.col("order_date") >= F.add_months(start, -12)) & (F.col("order_date") < start)

    def sold(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("qty"))), F.lit(0)).cast("bigint")

    totals = usable.where((F.col("order_date") >= F.add_months(start, -12))
                          & (F.col("order_date") < F.add_months(start, months))).groupBy("product").agg(
        F.count_if(before).alias("lines"), sold(before).alias("year_qty"),
        F.array(*[F.struct(F.add_months(start, k).alias("month"), sold(month == F.add_months(start, k - 12)).alias("earlier"),
                           sold(month == F.add_months(start, k)).alias("real")) for k in range(months)]).alias("months"))
    last_date = usable.agg(F.max("order_date")).scalar()
    return totals.where("lines > 0").select("product", "year_qty", F.explode("months").alias("m")).select(
        "product", F.date_format("m.month", "yyyy-MM").alias("yearmonth"),
        (F.greatest("year_qty", F.lit(0)) / 12).alias("predicted_qty"),
        F.col("m.earlier").alias("last_year_qty"),
        F.when(F.col("m.month") <= last_date, F.col("m.real")).alias("actual_qty"))


def top_products(lines: DataFrame, k: int = 20, year: int | None = None, season: str | None = None) -> DataFrame:
    """The k products with most units (ties by product), ranked 1..k."""
    from pyspark.sql import Window

    totals = product_totals(filter_year_season(lines, year, season))
    top = totals.orderBy(F.col("total_qty").desc(), F.col("product").asc()).limit(k)
    # At most k rows remain, so a single-partition window is bounded.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_qty").desc(), F.col("product").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "product", "total_qty", "order_count", "total_revenue",
        "first_sale", "last_sale",
    )


def top_products_per_year(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most units in each year, ranked."""
    per = lines.where(F.col("year").isNotNull()).groupBy("year", "product").agg(F.sum("qty").alias("total_qty"))
    ranked = top_k_per_group(per, ["year"], [F.col("total_qty").desc(), F.col("product").asc()], k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "product", "total_qty")


def season_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most units for every year and season, ranked, with distinct orders."""
    tagged = lines.where(F.col("year").isNotNull() & F.col("month").isNotNull()).withColumn(
        "season", season_of_month(F.col("month"))
    )
    per = tagged.groupBy("year", "season", "product").agg(
        F.sum("qty").alias("total_qty"), F.count_distinct("order_no").alias("order_count")
    )
    ranked = top_k_per_group(per, ["year", "season"], [F.col("total_qty").desc(), F.col("product").asc()], k)
    return ranked.select("year", "season", F.col("rank").cast("int").alias("rank"), "product", "total_qty",
                         "order_count")


def yearly_order_counts(lines: DataFrame) -> DataFrame:
    """Distinct orders per year."""
    return lines.where(F.col("year").isNotNull()).groupBy("year").agg(F.count_distinct("order_no").alias("orders"))


def monthly_quantity(lines: DataFrame) -> DataFrame:
    """One row per year, m1..m12 the units of each month (0 when none)."""
    pivoted = lines.where(F.col("year").isNotNull()).groupBy("year").pivot("month", list(range(1, 13))).agg(
        F.sum("qty")
    )
    return pivoted.select(
        "year", *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m}") for m in range(1, 13)]
    )


def like_pattern(keyword: str) -> str:
    """SQL LIKE pattern %keyword% keeping % and _ as wildcards; backslashes are literal."""
    return "%" + keyword.replace("\\", "\\\\") + "%"


def ascii_casefold(c: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def product_monthly_trend(lines: DataFrame, keyword: str | None = None) -> DataFrame:
    """Units and distinct orders per month, optionally for products matching ``%keyword%``."""
    out = lines
    if keyword:
        pattern = like_pattern(keyword.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                               "abcdefghijklmnopqrstuvwxyz")))
        out = out.where(ascii_casefold(F.col("product")).like(pattern))
    return out.groupBy("yearmonth").agg(F.sum("qty").alias("qty"), F.count_distinct("order_no").alias("orders"))


def sales_years(lines: DataFrame) -> DataFrame:
    """Distinct non-null years."""
    return lines.where(F.col("year").isNotNull()).select("year").distinct()


def approx_distinct_orders_by_product(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct orders and exact units per product.

    A sketch of 2^``sketch_bits`` counters has a standard error of 1.04 / 2^(``sketch_bits`` / 2), 0.8 % for 14. The
    sketches of products with few orders stay small and nearly exact.
    """
    return lines.groupBy("product").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_no", sketch_bits)).cast("double").alias("approx_orders"),
        F.sum("qty").alias("total_qty"),
    )

