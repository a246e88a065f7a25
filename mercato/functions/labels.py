"""Customer tiers and order status labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spend tiers by lifetime amount in won: upper bounds (exclusive) and labels, then the top label.
AMOUNT_TIERS = ((100_000, "10만원미만"), (200_000, "10-20만원"), (300_000, "20-30만원"), (400_000, "30-40만원"))
AMOUNT_TIER_TOP = "40만원이상"

# Frequency tiers by order count: upper bounds (inclusive) and labels, then the top label.
COUNT_TIERS = ((1, "1회"), (2, "2회"), (3, "3회"), (5, "4-5회"))
COUNT_TIER_TOP = "6회이상"

TOP_CUSTOMER_AMOUNT = 400_000


def amount_tier_labels() -> list[str]:
    """The spend tier labels, lowest first."""
    return [label for _, label in AMOUNT_TIERS] + [AMOUNT_TIER_TOP]


def count_tier_labels() -> list[str]:
    """The frequency tier labels, lowest first."""
    return [label for _, label in COUNT_TIERS] + [COUNT_TIER_TOP]


def amount_tier(total: Column) -> Column:
    """The spend tier of a lifetime amount."""
    out = None
    for bound, label in AMOUNT_TIERS:
        out = (F.when if out is None else out.when)(total < bound, F.lit(label))
    return out.otherwise(F.lit(AMOUNT_TIER_TOP))


def count_tier(n: Column) -> Column:
    """The frequency tier of an order count."""
    out = None
    for bound, label in COUNT_TIERS:
        out = (F.when if out is None else out.when)(n <= bound, F.lit(label))
    return out.otherwise(F.lit(COUNT_TIER_TOP))


# Order-management status codes and their Korean labels.
STATUS_LABELS = {
    "OSS01": "상품준비중",
    "OSS02": "배송대기",
    "OSS03": "배송중",
    "OSS04": "배송완료",
    "OSS05": "구매확정",
    "OSS06": "취소",
    "OSS07": "교환",
    "OSS08": "반품",
    "OSS09": "환불",
    "PARTIAL_SHIPPED": "부분배송",
    "SHIPPED": "배송중",
    "PARTIAL_CANCEL": "부분취소",
    "PARTIAL_EXCHANGE": "부분교환",
    "PARTIAL_CANCEL_RETURN": "부분취소반품",
    "PARTIAL_RETURN": "부분반품",
}

WAITING_FOR_SHIPMENT = "OSS02"


def status_label(code: Column) -> Column:
    """Korean label of a status code; unknown codes pass through, null stays null."""
    m = F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(m, code), code)
