"""Ad metrics: funnel counts from action lists, ROAS, CPA and ROAS bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.numbers import metric_double, round_half_even

# Funnel steps in matching order: an action counts for the first step its type contains.
FUNNEL_STEPS = ("purchase", "add_to_cart", "initiate_checkout")

# ROAS bands, checked from the top: 3 or more is good (양호), 1.5 or more caution (주의),
# anything lower danger (위험).
ROAS_BANDS = ((3.0, "양호"), (1.5, "주의"))
ROAS_BAND_LOW = "위험"


def _sum_values(actions: Column, keep) -> Column:
    total = F.aggregate(F.filter(actions, keep), F.lit(0.0), lambda acc, a: acc + metric_double(a["value"]))
    return F.coalesce(total, F.lit(0.0))


def funnel_count(actions: Column, step: str, steps: tuple[str, ...] = FUNNEL_STEPS) -> Column:
    """Sum of action values whose type contains ``step`` and no earlier step."""
    earlier = steps[: steps.index(step)]

    def keep(a: Column) -> Column:
        cond = a["action_type"].contains(step)
        for e in earlier:
            cond = cond & ~a["action_type"].contains(e)
        return F.coalesce(cond, F.lit(False))

    return _sum_values(actions, keep)


def purchase_value(action_values: Column, pattern: str = "purchase") -> Column:
    """Sum of action values whose type contains ``pattern``."""
    return _sum_values(action_values, lambda a: F.coalesce(a["action_type"].contains(pattern), F.lit(False)))


def roas(value: Column, spend: Column) -> Column:
    """value / spend rounded half to even to 2 decimals (exact binary value); 0 unless spend is positive."""
    ratio = F.try_divide(value.cast("double"), spend.cast("double"))
    return F.when(spend > 0, round_half_even(ratio, 2)).otherwise(F.lit(0.0))


def cpa(spend: Column, count: Column) -> Column:
    """spend / count rounded half to even to a whole number; 0 unless count is positive."""
    return F.when(count > 0, F.bround(F.try_divide(spend.cast("double"), count.cast("double")), 0)).otherwise(
        F.lit(0.0))


def roas_band(r: Column) -> Column:
    """The band label of a rounded ROAS."""
    out = None
    for threshold, label in ROAS_BANDS:
        out = (F.when if out is None else out.when)(r >= threshold, F.lit(label))
    return out.otherwise(F.lit(ROAS_BAND_LOW))
