"""Text columns: Unicode-aware trimming, product codes and names, phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"


def utrim(c: Column) -> Column:
    """Strip Unicode white space (tabs, ideographic and no-break spaces too) from both ends."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def non_empty(c: Column) -> Column:
    """The trimmed text, or null when it is null or empty after trimming."""
    t = utrim(c)
    return F.when(t != "", t)


# A product code is capital letters (two or more) then word characters, in brackets.
PRODUCT_CODE_PATTERN = r"(?U)\[([A-Z]{2,}[\d\w]*)\]"


def product_code(product: Column) -> Column:
    """First bracketed product code in a product name, '' when there is none."""
    return F.coalesce(F.regexp_extract(product, PRODUCT_CODE_PATTERN, 1), F.lit(""))


def short_product_name(product: Column, width: int = 20, other: str = "기타") -> Column:
    """Text before the first '[', trimmed and cut to ``width`` characters; ``other`` if empty."""
    head = F.substring(utrim(F.substring_index(product, "[", 1)), 1, width)
    return F.when(product.isNull() | (head == ""), F.lit(other)).otherwise(head)


def format_phone(phone: Column) -> Column:
    """Digits only, as 3-4-4 for 11 digits and 3-3-4 for 10; others as given; '-' when empty."""
    d = F.regexp_replace(F.coalesce(phone, F.lit("")), r"[^0-9]", "")
    return (
        F.when(F.coalesce(phone, F.lit("")) == "", F.lit("-"))
        .when(F.length(d) == 11, F.concat_ws("-", F.substring(d, 1, 3), F.substring(d, 4, 4), F.substring(d, 8, 4)))
        .when(F.length(d) == 10, F.concat_ws("-", F.substring(d, 1, 3), F.substring(d, 4, 3), F.substring(d, 7, 4)))
        .otherwise(phone)
    )


def options_text(options: Column, pair_sep: str = ":", item_sep: str = ", ") -> Column:
    """Join an ordered array of {key, value} options as 'k:v, k:v' ('' when none)."""
    joined = F.array_join(
        F.transform(options, lambda o: F.concat(F.coalesce(o["key"], F.lit("")), F.lit(pair_sep),
                                                F.coalesce(o["value"], F.lit("")))),
        item_sep,
    )
    return F.coalesce(joined, F.lit(""))


def count_char(c: Column, ch: str) -> Column:
    """Occurrences of one character in a text."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def won(amount: Column) -> Column:
    """Whole number with comma thousands separators (half-even rounding)."""
    return F.format_number(F.bround(amount.cast("double"), 0), 0)


def won_text(amount: Column) -> Column:
    """Money for display: thousands separators and the won suffix, e.g. '12,900원'."""
    return F.concat(won(amount), F.lit("원"))


# Chat replies are cut to fit the messenger's limit: over 950 characters become 947 plus "...".
REPLY_LIMIT = 950
REPLY_KEEP = 947


def shorten(text: Column, limit: int, keep: int | None = None, tail: str = "...") -> Column:
    """Text longer than ``limit`` characters cut to ``keep`` (default ``limit``) plus ``tail``."""
    k = limit if keep is None else keep
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, k), F.lit(tail))).otherwise(text)


def reply_text(text: Column) -> Column:
    """A chat reply within the messenger's length limit."""
    return shorten(text, REPLY_LIMIT, REPLY_KEEP)
