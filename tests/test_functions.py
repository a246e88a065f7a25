"""Column functions on small hand-made rows, thresholds and odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.functions import ads, dates, labels, numbers, text


def one_col(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def collect(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_amount_tier_thresholds(spark):
    df = one_col(spark, [99_999, 100_000, 399_999, 400_000], "x bigint")
    assert collect(df, labels.amount_tier(F.col("x"))) == ["10만원미만", "10-20만원", "30-40만원", "40만원이상"]


def test_count_tier_thresholds(spark):
    df = one_col(spark, [1, 2, 3, 4, 5, 6], "x bigint")
    assert collect(df, labels.count_tier(F.col("x"))) == ["1회", "2회", "3회", "4-5회", "4-5회", "6회이상"]


def test_roas_band(spark):
    df = one_col(spark, [1.49, 1.5, 2.99, 3.0], "x double")
    assert collect(df, ads.roas_band(F.col("x"))) == ["위험", "주의", "주의", "양호"]


def test_roas_and_cpa_zero_guards(spark):
    df = spark.createDataFrame([(10.0, 0.0, 0.0), (10.0, 4.0, 3.0)], "v double, s double, n double")
    assert collect(df, ads.roas(F.col("v"), F.col("s"))) == [0.0, 2.5]
    assert collect(df, ads.cpa(F.col("s"), F.col("n"))) == [0.0, 1.0]


def test_funnel_counts_add_aliases_and_take_first_step(spark):
    df = spark.createDataFrame(
        [([("purchase", "2"), ("omni_purchase", "2"), ("add_to_cart", "1.5"), ("omni_add_to_cart", "x"),
           ("initiate_checkout", "3"), (None, "9"), ("link_click", "7")],),
         (None,)],
        "a array<struct<action_type: string, value: string>>",
    )
    rows = df.select(
        ads.funnel_count(F.col("a"), "purchase").alias("p"),
        ads.funnel_count(F.col("a"), "add_to_cart").alias("c"),
        ads.funnel_count(F.col("a"), "initiate_checkout").alias("i"),
        ads.purchase_value(F.col("a")).alias("v"),
    ).collect()
    assert tuple(rows[0]) == (4.0, 1.5, 3.0, 4.0)
    assert tuple(rows[1]) == (0.0, 0.0, 0.0, 0.0)


def test_product_code(spark):
    df = one_col(spark, ["x [AB12]", "x [A12]", "x [AB한글1]", "[AB1] and [CD2]", None])
    assert collect(df, text.product_code(F.col("x"))) == ["AB12", "", "AB한글1", "AB1", ""]


def test_unicode_trim(spark):
    # Padded with a tab, an ideographic space and a no-break space.
    df = one_col(spark, ["\t 상품　", " a b ", "", None])
    assert collect(df, text.utrim(F.col("x"))) == ["상품", "a b", "", None]


def test_plain_int(spark):
    df = one_col(spark, ["abc", "2.7", "1,290", "12900.0", None, " 7 ", "-2.9"])
    assert collect(df, numbers.plain_int(F.col("x"), 1)) == [1, 2, 1, 12900, 1, 7, -2]
    assert collect(df, numbers.plain_int(F.col("x"), 0)) == [0, 2, 0, 12900, 0, 7, -2]


def test_local_time_date(spark):
    df = one_col(spark, ["2024-07-01 10:00", "2024-07-01 10:00:59", "0000-00-00 00:00", "2022-02-30 10:00",
                         "미정", "", None, "2024-07-01 24:00", "2024-07-01"])
    assert collect(df, dates.local_time_date(F.col("x"))) == [
        dt.date(2024, 7, 1), dt.date(2024, 7, 1), None, None, None, None, None, None, None]


def test_local_date_from_epoch_uses_utc_plus_nine(spark):
    # 2024-01-01 15:00 UTC is 2024-01-02 00:00 in the shop's time zone.
    df = one_col(spark, [1704121200, 1704121199, 0, -5, None], "x bigint")
    assert collect(df, dates.local_date_from_epoch(F.col("x"))) == [
        dt.date(2024, 1, 2), dt.date(2024, 1, 1), None, None, None]


def test_week_start(spark):
    df = one_col(spark, [dt.date(2024, 1, 8), dt.date(2024, 1, 10)], "x date")
    assert collect(df, dates.week_start(F.col("x"))) == [dt.date(2024, 1, 7), dt.date(2024, 1, 8)]


def test_iso_date_prefix(spark):
    df = one_col(spark, ["2026-07-01T10:00:00", "2026/07/01 10:00", "2026-02-30T00:00:00", None])
    assert collect(df, dates.iso_date_prefix(F.col("x"))) == [dt.date(2026, 7, 1), None, None, None]


def test_format_phone(spark):
    df = one_col(spark, ["01000000000", "0200000000", "", "+82 10", None])
    assert collect(df, text.format_phone(F.col("x"))) == ["010-0000-0000", "020-000-0000", "-", "+82 10", "-"]


def test_short_product_name(spark):
    df = one_col(spark, ["  코트 [AB1] x", "[AB1]", None, "가" * 30])
    assert collect(df, text.short_product_name(F.col("x"))) == ["코트", "기타", "기타", "가" * 20]


def test_status_label(spark):
    df = one_col(spark, ["OSS02", "PARTIAL_RETURN", "ZZZ", None])
    assert collect(df, labels.status_label(F.col("x"))) == ["배송대기", "부분반품", "ZZZ", None]


def test_half_even_average(spark):
    df = spark.createDataFrame([(5, 2), (7, 2)], "r bigint, n bigint")
    assert collect(df, F.bround(F.col("r") / F.col("n"), 0)) == [2.0, 4.0]


def test_display_text(spark):
    df = spark.createDataFrame([(12900, "가" * 951), (0, "short")], "a bigint, t string")
    rows = df.select(text.won_text(F.col("a")), text.reply_text(F.col("t")), text.shorten(F.col("t"), 3)).collect()
    assert rows[0][0] == "12,900원" and rows[0][1] == "가" * 947 + "..." and rows[0][2] == "가가가..."
    assert tuple(rows[1]) == ("0원", "short", "sho...")


def test_json_list_round_trip_and_bad_text(spark):
    from mercato.functions.json import json_list, list_json

    ddl = "array<struct<name: string, reason: string>>"
    # Made-up analysis payloads for the test, one of them broken.
    df = spark.createDataFrame([('[{"name": "코트", "reason": "가격"}]',), ("not json",), ('{"a": 1}',), (None,)],
                               "t string")
    decoded = df.select(json_list(F.col("t"), ddl).alias("v"))
    rows = [[tuple(x) for x in r.v] for r in decoded.collect()]
    assert rows == [[("코트", "가격")], [], [], []]
    again = decoded.select(list_json(F.col("v")).alias("t")).select(json_list(F.col("t"), ddl).alias("v"))
    assert [[tuple(x) for x in r.v] for r in again.collect()] == rows


def test_round_half_even_uses_the_exact_binary_value(spark):
    from mercato.functions.numbers import round_half_even

    # 2.675 and 1.005 are stored slightly below the tie, 1.125 and 0.375 exactly on it.
    values = [2.675, 1.005, 1.125, 0.375, -2.675, 2.5, 10.0 / 3, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [2.67, 1.0, 1.12, 0.38, -2.67, 2.5, 3.33, None]


def test_numbers_are_cut_and_checked_as_text(spark):
    rows = spark.createDataFrame([("2.99999999999",), ("-2.9",), (".5",), ("12d",), ("0x1p3",), ("1.5e2",)], "t string")
    got = rows.select(numbers.plain_int(F.col("t"), 0), numbers.metric_double(F.col("t"))).collect()
    assert [r[0] for r in got] == [2, -2, 0, 0, 0, 0]
    assert [r[1] for r in got] == [2.99999999999, -2.9, 0.5, 0.0, 0.0, 150.0]
