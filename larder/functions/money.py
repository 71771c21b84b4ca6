"""Exact decimal money arithmetic and the courier payout tiers.

Python float literals would turn decimal expressions into doubles, so every
constant here is a ``Decimal``. Sums stay unrounded until the final cast to
``decimal(14,2)``, which rounds half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schemas import MONEY

# Share of an order's total kept by the platform as processing fee.
PROCESSING_FEE = Decimal("0.25")
# Share of tips passed on to the courier.
TIP_SHARE = Decimal("0.95")
# Courier payout tiers by mean rating: (rating below, share of order sums,
# minimum payout per month). The last tier has no upper bound.
RATING_TIERS = (
    (Decimal("4.0"), Decimal("0.05"), Decimal("100")),
    (Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    (None, Decimal("0.10"), Decimal("200")),
)


def money(c: Column) -> Column:
    """Round to cents, half away from zero; fails on overflow under ANSI mode."""
    return c.cast(MONEY)


def dec(value: str | Decimal) -> Column:
    return F.lit(Decimal(value))


def tier_value(rating: Column, pick: int, tiers=RATING_TIERS) -> Column:
    """The share (pick=1) or minimum (pick=2) of the tier ``rating`` falls in."""
    expr = None
    for bound, share, minimum in tiers:
        value = F.lit(share if pick == 1 else minimum)
        if bound is None:
            expr = value if expr is None else expr.otherwise(value)
        else:
            cond = rating < F.lit(bound)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def payout(order_sum: Column, rating: Column, tiers=RATING_TIERS) -> Column:
    """Greater of the tier's share of the order sums and the tier's minimum."""
    return F.greatest(order_sum * tier_value(rating, 1, tiers), tier_value(rating, 2, tiers))
