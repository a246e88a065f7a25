r"""Format conversations as training text with a loss mask, in Spark expressions only.

A conversation's turns are collected as structs and sorted; adjacent turns of
one role merge into one message, whose texts an array aggregation joins:

    <|turn|>user<|text|>first text<|next|>second text<|end|><|turn|>assistant<|text|>...<|end|>

Control strings inside roles and texts (these markers, and the begin, end and
instruction marks of common chat models) are escaped with one backslash after
their first character, and one more where backslashes already stand there, so
``unescape`` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with every control string defused; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("loss"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conversation``, ``formatted`` text and its ``segments``.

    ``segments`` cuts ``formatted`` into pieces of (text, loss): loss is true for the escaped texts of the trained
    role and false for everything else. Turns sort by number; ties by role, then text; null numbers come first.
    Repeated rows are turns of their own. Null roles and texts count as empty, null conversation ids as one
    conversation. Other columns are ignored. A conversation's row is as large as its texts.
    """
    entry = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conversation).alias("conversation")).agg(
        F.array_sort(F.collect_list(entry)).alias("turns")
    )
    positions = F.sequence(F.lit(1), F.size("turns"))
    starts = F.filter(positions, lambda i: (i == 1) | (
        F.element_at("turns", i).role != F.element_at("turns", F.greatest(i - 1, F.lit(1))).role))
    merged = F.transform("starts", lambda start, k: F.struct(
        F.element_at("turns", start).role.alias("role"),
        F.slice("turns", start, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start).text.alias("texts"),
    ))

    def pieces(message: Column) -> Column:
        plain, trained = F.lit(False), message.role == trained_role
        head = _segment(F.concat(F.lit(TURN), escape(message.role), F.lit(TEXT)), plain)
        texts = F.flatten(F.transform(message.texts, lambda t, i: F.array(
            _segment(F.when(i == 0, "").otherwise(NEXT), plain), _segment(escape(t), trained))))
        return F.concat(F.array(head), texts, F.array(_segment(F.lit(END), plain)))

    return (
        sorted_turns.withColumn("starts", starts)
        .select("conversation", merged.alias("messages"))
        .select("conversation", F.flatten(F.transform("messages", pieces)).alias("segments"))
        .select("conversation", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order, texts restored."""
    messages = F.filter(F.split(formatted, r"<\|turn\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        texts = F.split(F.regexp_replace(F.get(parts, F.lit(1)), r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, restored, with nothing between the pieces."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests read back from formatted conversations, to compare them with their source."""
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = formatted.select("conversation", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            trained_text(F.col("segments")).alias("trained"))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listing.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
