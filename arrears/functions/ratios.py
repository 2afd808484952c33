"""Ratios of repaid money to debt, with explicit handling of null and zero debt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capped_share(paid: Column, debt: Column) -> Column:
    """min(paid / debt, 1); 0 when the debt is 0 or null. No lower bound.

    Null is handled before capping: ``least(NULL, 1)`` would be 1.
    """
    share = F.try_divide(paid.cast("double"), debt.cast("double"))
    return F.when(debt.isNull() | (debt == 0), F.lit(0.0)).otherwise(F.least(share, F.lit(1.0)))


def repayment_target(paid: Column, debt: Column) -> Column:
    """paid / debt clipped to [0, 1]; 0 when the debt is 0 or null."""
    share = F.try_divide(paid.cast("double"), debt.cast("double"))
    clipped = F.greatest(F.lit(0.0), F.least(share, F.lit(1.0)))
    return F.when(debt.isNull() | (debt == 0), F.lit(0.0)).otherwise(clipped)
