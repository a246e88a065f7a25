"""Stored language-model replies: recover the JSON object, repair cut-off replies, store analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.json import is_json_object, parse_json_strict
from mercato.functions.text import count_char, utrim
from mercato.operators.common import latest_per_key

FENCE = "```"


def reply_extract(raw: Column) -> Column:
    """Text between the first and second fence (minus a leading 'json'), or the whole reply; trimmed."""
    text = utrim(raw)
    fenced = F.regexp_replace(F.get(F.split(text, FENCE, -1), 1), r"^json", "")
    return utrim(F.when(text.contains(FENCE), fenced).otherwise(text))


def repair_cut_reply(text: Column) -> Column:
    """Cut after the last newline-plus-'}' and close open brackets, then braces; null without one."""
    cut = F.regexp_extract(text, r"(?s)^(.*\n\})", 1)
    brackets = F.greatest(count_char(cut, "[") - count_char(cut, "]"), F.lit(0))
    braces = F.greatest(count_char(cut, "{") - count_char(cut, "}"), F.lit(0))
    return F.when(text.contains("\n}"), F.concat(cut, F.repeat(F.lit("]"), brackets), F.repeat(F.lit("}"), braces)))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Per reply: parse_status ok, repaired or failed, and the recovered JSON text."""
    ex = responses.withColumn("_x", reply_extract(F.col("raw_text")))
    ex = ex.withColumn("_r", repair_cut_reply(F.col("_x")))
    ok = is_json_object(F.col("_x"))
    repaired = F.col("_r").isNotNull() & is_json_object(F.col("_r"))
    status = F.when(ok, "ok").when(repaired, "repaired").otherwise("failed")
    text = F.when(ok, F.col("_x")).when(repaired, F.col("_r"))
    return ex.select("response_id", "run_date", "kind", "created_at", status.alias("parse_status"),
                     text.alias("json_text"))


def _latest_of_kind(parsed: DataFrame, kind: str) -> DataFrame:
    rows = parsed.where(F.col("kind") == kind)
    return latest_per_key(rows, ["run_date"], [F.col("created_at").desc(), F.col("response_id").desc()])


def _list_field(v: Column, path: str, ddl: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, ddl), F.array().cast(ddl))


WEEKLY_TRENDS = "array<struct<rank: int, title: string, description: string>>"
ACTION_ITEMS = "array<struct<priority: int, action: string, reason: string>>"
SUGGESTIONS = "array<string>"
BENCHMARK_PRODUCTS = "array<struct<name: string, reason: string>>"


def briefing_analysis(parsed: DataFrame) -> DataFrame:
    """Latest parsed briefing reply per run date, as the briefing_analysis row."""
    usable = parsed.where(F.col("parse_status") != "failed")
    latest = _latest_of_kind(usable, "briefing").withColumn("_v", parse_json_strict(F.col("json_text")))
    v = F.col("_v")
    return latest.select(
        F.col("run_date").alias("date"),
        F.try_variant_get(v, "$.overall_assessment", "string").alias("overall_assessment"),
        _list_field(v, "$.weekly_trends", WEEKLY_TRENDS).alias("weekly_trends"),
        _list_field(v, "$.action_items", ACTION_ITEMS).alias("action_items"),
        _list_field(v, "$.optimization_suggestions", SUGGESTIONS).alias("optimization_suggestions"),
    )


# Record stored when a competitor reply cannot be parsed: highlight "analysis data missing",
# strength "analysis failed", empty gap and action, no benchmark products.
COMPETITOR_FALLBACK = {
    "competitor_highlight": "분석 데이터 부족",
    "strength": "분석 실패",
    "gap": "",
    "immediate_action": "",
}


def competitor_analysis(parsed: DataFrame) -> DataFrame:
    """Latest competitor reply per run date; a failed one gives the fallback record."""
    latest = _latest_of_kind(parsed, "competitor").withColumn("_v", parse_json_strict(F.col("json_text")))
    failed = F.col("parse_status") == "failed"
    v = F.col("_v")

    def field(name: str) -> Column:
        return F.when(failed, F.lit(COMPETITOR_FALLBACK[name])).otherwise(
            F.try_variant_get(v, f"$.{name}", "string")
        ).alias(name)

    return latest.select(
        F.col("run_date").alias("date"),
        field("competitor_highlight"),
        field("strength"),
        field("gap"),
        field("immediate_action"),
        F.when(failed, F.array().cast(BENCHMARK_PRODUCTS)).otherwise(
            _list_field(v, "$.benchmark_products", BENCHMARK_PRODUCTS)
        ).alias("benchmark_products"),
    )
