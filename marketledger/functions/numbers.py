"""Numeric helpers for measures where missing values count as 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(amount: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching the optional ``condition``, or return 0 if none match."""
    if condition is not None:
        amount = F.when(condition, F.col(amount) if isinstance(amount, str) else amount)
    return or_zero(F.sum(amount))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. The result is exact for any 64-bit value."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
