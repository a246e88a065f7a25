"""Numbers read from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction (no grouping, no exponent).
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# The same with an optional exponent.
METRIC = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def plain_int(text: Column, default: int | None) -> Column:
    """A plain decimal number truncated toward zero, else ``default``."""
    whole = F.regexp_extract(text, r"^\s*([+-]?[0-9]*)", 1)
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    v = F.when(text.rlike(PLAIN_DECIMAL), digits.try_cast("bigint"))
    return F.coalesce(v, F.lit(default).cast("bigint")) if default is not None else v


def metric_double(text: Column) -> Column:
    """A number from API text; null, empty, non-numeric, NaN or infinite give 0."""
    d = F.when(text.rlike(METRIC), F.trim(text).try_cast("double"))
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == float("inf"))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def metric_long(text: Column) -> Column:
    """A number from API text truncated to an integer; bad values give 0."""
    d = metric_double(text)
    return F.when(F.abs(d) < 9.2e18, d.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two halves of at most 26 bits


def round_half_even(x: Column, digits: int) -> Column:
    """Half-even rounding of a double's exact binary value to ``digits`` decimals.

    ``bround`` rounds the shortest decimal form of a double (2.675 gives 2.68);
    rounding the exact binary value, as Python's ``round`` does, gives 2.67.
    The scaled value ``x * 10**digits`` is formed with its rounding error
    recovered exactly (Dekker's two-product), and the tie is decided by the
    sign of that exact remainder.
    """
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    t = x * F.lit(_SPLIT)
    hi = t - (t - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p).cast("double")
    diff = (p - f - F.lit(0.5)) + err
    n = F.when(diff > 0, f + 1).when(diff < 0, f).otherwise(
        F.when(F.pmod(f, F.lit(2.0)) == 0, f).otherwise(f + 1))
    exact = F.when(F.isnan(x) | (F.abs(x) > F.lit(1e15)), F.bround(x, digits)).otherwise(n / F.lit(scale))
    return F.when(x.isNotNull(), exact)
