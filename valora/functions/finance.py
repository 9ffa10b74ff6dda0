"""Money and return formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cost model of an auction purchase: acquisition costs are 10.5% of the bid
# plus a fixed 5,300 BRL; capital is remunerated at 14.5% a year for ten
# months; selling costs 6% of the resale value; the return hurdle is 14.5 + 5.
ACQUISITION_RATE = 1.105
ACQUISITION_FIXED = 5300.0
ANNUAL_RATE = 0.145
HOLDING_MONTHS = 10
SALE_COST_RATE = 0.06
ROI_HURDLE = 14.5 + 5.0


def opportunity_cost_rate() -> float:
    return (1.0 + ANNUAL_RATE) ** (HOLDING_MONTHS / 12.0) - 1.0


def investment(price: Column) -> Column:
    return price * F.lit(ACQUISITION_RATE) + F.lit(ACQUISITION_FIXED)


def adjusted_roi(price: Column, resale: Column) -> Column:
    """Cost-adjusted return in percent: 100 * (V - I - 0.06 V - I s) / I.

    Not clamped; null when either input is null or I is 0.
    """
    inv = investment(price)
    net = resale - inv - F.lit(SALE_COST_RATE) * resale - inv * F.lit(opportunity_cost_rate())
    return F.try_divide(F.lit(100.0) * net, inv)


def adjusted_roi_clamped(price: Column, resale: Column) -> Column:
    """Variant used by the earlier ranking: 0 when I <= 0, else max(ROI, 0)."""
    inv = investment(price)
    roi = adjusted_roi(price, resale)
    return F.when(inv <= 0, F.lit(0.0)).otherwise(F.greatest(roi, F.lit(0.0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is null or 0 (no ANSI division error)."""
    return F.try_divide(num, den)
