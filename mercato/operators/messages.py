"""Chat messages: allowed questions, intent labels, year and season, product answers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.ads import roas_band
from mercato.functions.dates import SEASON_ALIASES, local_date_from_ts, season_of_month
from mercato.functions.json import parse_json_strict
from mercato.functions.text import reply_text, shorten, utrim
from mercato.operators.ads import roas_text
from mercato.operators.common import top_k_per_group

UNKNOWN_USER = "unknown"

# What a question asks for, checked in order: the first intent with a word that the message contains (case-sensitive).
# Shipping stands before orders because a question about unshipped orders names both.
INTENT_RULES = (
    ("ranking", ("팔리는", "팔린", "베스트", "인기", "순위", "best")),
    ("shipping", ("배송", "발송", "출고")),
    ("inventory", ("재고", "입고", "상품코드")),
    ("rivals", ("경쟁",)),
    ("advertising", ("광고", "캠페인", "클릭", "ROAS", "CPA")),
    ("revenue", ("매출", "주문", "객단가", "AOV")),
    ("summary", ("브리핑", "요약", "리포트")),
)
DEFAULT_INTENT = "ai"

# Season keywords in matching order, Korean before English.
SEASON_KEYWORDS = ("봄", "여름", "가을", "겨울", "spring", "summer", "fall", "winter")

YEAR_PATTERN = r"(20[0-9]{2})"


def parse_payloads(chat: DataFrame) -> DataFrame:
    """msg_id, received_at, user_id ('unknown' if missing) and trimmed utterance of every payload."""
    v = parse_json_strict(F.col("payload"))
    return chat.select(
        "msg_id",
        "received_at",
        F.coalesce(F.try_variant_get(v, "$.userRequest.user.id", "string"), F.lit(UNKNOWN_USER)).alias("user_id"),
        utrim(F.try_variant_get(v, "$.userRequest.utterance", "string")).alias("utterance"),
    )


def allowed_messages(chat: DataFrame, allow: DataFrame) -> DataFrame:
    """Messages of allow-listed users with non-empty text; retries stay separate messages.

    The allow list is joined as a semi join; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    parsed = parse_payloads(chat).where(F.col("utterance").isNotNull() & (F.col("utterance") != ""))
    return parsed.join(allow.select("user_id").distinct(), "user_id", "left_semi").select(
        "msg_id", "received_at", "user_id", "utterance"
    )


def intent(text: Column, rules=INTENT_RULES, default: str | None = DEFAULT_INTENT) -> Column:
    """The label of the first rule with a keyword contained in the text, else the default."""
    out = None
    for label, keywords in rules:
        hit = None
        for k in keywords:
            c = text.contains(k)
            hit = c if hit is None else (hit | c)
        out = (F.when if out is None else out.when)(F.coalesce(hit, F.lit(False)), F.lit(label))
    return out.otherwise(F.lit(default))


def asked_year(text: Column) -> Column:
    """The first 20xx number in the text, as an integer."""
    return F.nullif(F.regexp_extract(text, YEAR_PATTERN, 1), F.lit("")).cast("int")


def asked_season(text: Column) -> Column:
    """The season of the first season keyword in the text, in keyword order."""
    out = None
    for k in SEASON_KEYWORDS:
        out = (F.when if out is None else out.when)(text.contains(k), F.lit(SEASON_ALIASES.get(k, k)))
    return out


def classify(messages: DataFrame) -> DataFrame:
    """Messages with their intent label."""
    return messages.withColumn("intent", intent(F.col("utterance")))


def year_season(messages: DataFrame) -> DataFrame:
    """Per message, the year and season it asks about."""
    return messages.select("msg_id", asked_year(F.col("utterance")).alias("year"),
                           asked_season(F.col("utterance")).alias("season"))


def asked_top_products(filters: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The top k products under every (year, season) filter; null means no filter.

    Lines are first summed per year, season, product and order. Grouping sets then
    add these sums up with and without year and season, so products are aggregated
    once per filter, not once per message, and no raw line is multiplied.
    """
    filters = filters.select("year", "season").distinct()
    per_order = lines.groupBy("year", season_of_month(F.col("month")).alias("season"), "product", "order_no").agg(
        F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    sets = [["year", "season", "product"], ["year", "product"], ["season", "product"], ["product"]]
    per = per_order.groupingSets([[F.col(c) for c in columns] for columns in sets], "year", "season", "product").agg(
        F.sum("qty").alias("total_qty"), F.count_distinct("order_no").alias("order_count"),
        F.sum("revenue").alias("total_revenue"), F.grouping("year").alias("_any_year"), F.grouping("season").alias("_any_season"))
    # Lines without a date count only where no year and no season is asked for.
    dated = per.where((F.col("year").isNotNull() | (F.col("_any_year") == 1))
                      & (F.col("season").isNotNull() | (F.col("_any_season") == 1))).drop("_any_year", "_any_season")
    wanted = dated.alias("e").join(filters.alias("q"), _same_filter("e", "q"), "left_semi")
    return top_k_per_group(wanted, ["year", "season"], [F.col("total_qty").desc(), F.col("product").asc()], k)


def _same_filter(left: str, right: str) -> Column:
    return F.col(f"{left}.year").eqNullSafe(F.col(f"{right}.year")) & F.col(f"{left}.season").eqNullSafe(
        F.col(f"{right}.season"))


def answer_product_questions(asked: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """For every message (msg_id, year, season), the top k products under its filter."""
    top = asked_top_products(asked, lines, k)
    return asked.alias("m").join(top.alias("t"), _same_filter("m", "t")).select(
        "m.msg_id", F.col("t.rank").cast("int").alias("rank"), "t.product", "t.total_qty", "t.order_count")


# What stored data can answer, checked in order: the first topic with a word that the message contains (case-sensitive).
ANSWER_TOPICS = (
    ("delivery", ("대기", "미발송")),
    ("products", ("팔리는", "인기", "순위", "베스트셀러", "best")),
    ("orders", ("매출", "주문", "객단가", "AOV")),
    ("ads", ("광고", "ROAS", "CPA")),
)
# The answer where stored data has nothing on a topic.
NO_DATA = {
    "delivery": "현재 배송대기 주문이 없습니다.",
    "products": "해당 조건의 판매 데이터가 없습니다.",
    "orders": "수집된 주문 데이터가 없습니다.",
    "ads": "아직 수집된 광고 데이터가 없습니다.",
}
# Words of a request for a briefing; one about these subjects, or about a topic above, is none.
BRIEFING_WORDS = ("브리핑", "요약", "리포트", "현황")
OTHER_SUBJECTS = ("재고", "입고", "출고", "경쟁")
NO_BRIEFING = "아직 수집된 브리핑 데이터가 없습니다."
# Longest product name in an answer.
NAME_LIMIT = 55


def _whole(amount: Column) -> Column:
    """A number without its fraction, with comma separators."""
    return F.format_number(amount.cast("bigint"), 0)


def _listed(rows: DataFrame, line: Column, *group: str) -> DataFrame:
    """(group, text, rows): the rows' lines in the order of their rank, each after a line break. At most k rows each."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.concat(F.lit("\n"), line).alias("line"))))
    return rows.groupBy(*group).agg(F.array_join(ranked["line"], "").alias("text"), F.count(F.lit(1)).alias("rows"))


def _answers(rows: DataFrame, topic: str, answer: Column, year: Column | None = None, season: Column | None = None) -> DataFrame:
    return rows.select(
        F.lit(topic).alias("topic"), (F.lit(None) if year is None else year).cast("int").alias("year"),
        (F.lit(None) if season is None else season).cast("string").alias("season"), answer.alias("answer"))


def delivery_answer(counts: DataFrame, by_product: DataFrame) -> DataFrame:
    """How many lines wait for shipment, and of which products."""
    line = F.concat("short_name", F.lit(": "), F.col("qty").cast("string"), F.lit("개"))
    head = F.format_string("📦 배송대기 현황\n총 %d건 대기 중", "waiting_lines")
    return _answers(counts.where("waiting_lines > 0"), "delivery", F.concat(head, _listed(by_product, line).select("text").scalar()))


def product_answers(filters: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The best sellers under each asked (year, season)."""
    filters = filters.select("year", "season").distinct()
    line = F.concat(F.col("rank").cast("string"), F.lit(". "), shorten(F.coalesce("product", F.lit("")), NAME_LIMIT), F.lit("\n"),
                    _whole(F.col("total_qty")), F.lit("개 판매 / "), _whole(F.col("total_revenue")), F.lit("원"))
    found = filters.alias("q").join(
        _listed(asked_top_products(filters, lines, k), line, "year", "season").alias("t"), _same_filter("q", "t"))
    korean = F.coalesce(*[F.when(F.col("q.season") == SEASON_ALIASES[name], name) for name in SEASON_KEYWORDS[:4]])
    head = F.concat_ws(" ", F.lit("🏆"), F.concat(F.col("q.year").cast("string"), F.lit("년")), korean, F.lit("인기 상품 TOP"),
                       F.col("t.rows").cast("string"))
    return _answers(found, "products", F.concat(head, F.col("t.text")), F.col("q.year"), F.col("q.season"))


def orders_answer(stats: DataFrame) -> DataFrame:
    """Real orders and revenue of the latest day that has revenue."""
    day = stats.where("shop_revenue > 0").orderBy(F.desc("date")).limit(1)
    return _answers(day, "orders", F.concat(
        F.lit("📦 "), F.col("date").cast("string"), F.lit(" 주문/매출\n실제 주문: "), _whole(F.col("shop_order_count")),
        F.lit("건\n실제 매출: "), _whole(F.col("shop_revenue")), F.lit("원\n객단가: "), _whole(F.col("shop_aov")),
        F.lit("원\n실제 ROAS: "), roas_text(F.col("shop_roas")), F.lit("x")))


def ads_answer(stats: DataFrame) -> DataFrame:
    """Advertising results of the latest day."""
    day = stats.orderBy(F.col("date").desc_nulls_last()).limit(1)
    return _answers(day, "ads", F.concat(
        F.lit("📊 "), F.col("date").cast("string"), F.lit(" 광고 ROAS\nROAS: "), roas_text(F.col("ad_roas")), F.lit("x ("),
        roas_band(F.col("ad_roas")), F.lit(")\n광고비: "), _whole(F.col("spend")), F.lit("원\n전환: "),
        _whole(F.col("ad_purchases")), F.lit("건\nCPA: "), _whole(F.col("ad_cpa")), F.lit("원")))


def answerable(messages: DataFrame) -> DataFrame:
    """Messages with a topic that stored data can answer; product questions with their year and season."""
    product = F.col("topic") == "products"
    return messages.withColumn("topic", intent(F.col("utterance"), ANSWER_TOPICS, None)).where("topic is not null").select(
        "msg_id", "topic", F.when(product, asked_year(F.col("utterance"))).alias("year"),
        F.when(product, asked_season(F.col("utterance"))).alias("season"))


def answer_texts(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """The answer to every message of ``answerable``, whole and cut to a chat message; it says so where data is missing.

    An answer is written once per topic and filter, however many messages ask for it.
    """
    joined = asked.alias("m").join(answers.alias("a"), (F.col("m.topic") == F.col("a.topic")) & _same_filter("m", "a"), "left")
    missing = F.coalesce(*[F.when(F.col("m.topic") == topic, text) for topic, text in NO_DATA.items()])
    answer = F.coalesce("a.answer", missing)
    return joined.select("m.msg_id", "m.topic", answer.alias("answer"), reply_text(answer).alias("message"))


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return reduce(Column.__or__, [text.contains(word) for word in words])


def briefing_requests(messages: DataFrame) -> DataFrame:
    """Messages that ask for a briefing (msg_id), with the shop-local day on which they came."""
    text = F.col("utterance")
    elsewhere = [word for _, words in ANSWER_TOPICS for word in words] + list(OTHER_SUBJECTS)
    return messages.where(_contains_any(text, BRIEFING_WORDS) & ~_contains_any(text, elsewhere)).select(
        "msg_id", local_date_from_ts(F.col("received_at")).alias("day"))


def briefing_texts(kpis: DataFrame) -> DataFrame:
    """The briefing of every day (date, text) from its figures and assessment."""
    figure = lambda label, column, unit: F.concat(F.lit(label), _whole(F.col(column)), F.lit(unit))
    orders = F.concat(figure("주문 ", "shop_order_count", "건"), figure(" / 매출 ", "shop_revenue", "원"),
                      figure(" / 객단가 ", "shop_aov", "원"))
    # Lines that don't apply are null, and joining leaves them out.
    return kpis.where(F.col("date").isNotNull()).select("date", F.concat_ws(
        "\n", F.concat(F.lit("📊 "), F.col("date").cast("string"), F.lit(" 브리핑")),
        F.when(F.col("shop_revenue") > 0, orders),
        F.concat(figure("광고비 ", "spend", "원 / ROAS "), roas_text(F.col("ad_roas")), F.lit("x ("), F.col("roas_band"), F.lit(")")),
        F.concat(figure("전환 ", "ad_purchases", "건"), figure(" / CPA ", "ad_cpa", "원")),
        F.when(F.col("overall_assessment") != "", F.concat(F.lit("총평: "), F.col("overall_assessment"))),
    ).alias("text"))


def answer_briefings(requests: DataFrame, briefings: DataFrame) -> DataFrame:
    """The latest briefing from before the day of each request, with a note if it is two days old or more.

    The day before each day is found among the days alone, of which there are few.
    """
    days = requests.select("day").distinct().select("day", F.lit(None).cast("date").alias("date")).unionByName(
        briefings.select(F.col("date").alias("day"), "date"))
    earlier = F.last("date", ignorenulls=True).over(Window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1))
    latest = days.withColumn("data_date", earlier).where(F.col("date").isNull()).select("day", "data_date")
    found = requests.join(latest, "day", "left").join(briefings, F.col("data_date") == F.col("date"), "left")
    old = F.datediff("day", "data_date")
    note = F.when(old >= 2, F.concat(F.lit("⚠️ "), old.cast("string"), F.lit("일 전 데이터")))
    answer = F.when(F.col("data_date").isNull(), NO_BRIEFING).otherwise(F.concat_ws("\n", "text", note))
    return found.select("msg_id", "data_date", old.alias("days_old"), answer.alias("answer"), reply_text(answer).alias("message"))


def intent_volume_daily(labelled: DataFrame) -> DataFrame:
    """Allowed messages and distinct users per local day and intent."""
    return labelled.groupBy(local_date_from_ts(F.col("received_at")).alias("date"), "intent").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")
    )
