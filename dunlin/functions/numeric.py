"""Numeric helpers: null-safe ratios and the 32-bit running sum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def int32_running_sum(terms: str | Column, value_field: str = "p") -> Column:
    """Fold an ordered array of structs into a 32-bit integer sum.

    After every term the running sum ``s + p`` is truncated toward zero,
    clamped to the 32-bit range, and NaN becomes 0, as Java does when a
    double is added to an ``int`` variable. The fold is not associative, so
    the caller sorts the terms first.
    """
    arr = F.col(terms) if isinstance(terms, str) else terms

    def step(acc: Column, x: Column) -> Column:
        total = acc.cast("double") + x[value_field]
        clamped = F.greatest(F.lit(float(INT32_MIN)), F.least(F.lit(float(INT32_MAX)), F.nanvl(total, F.lit(0.0))))
        return clamped.cast("int")

    return F.aggregate(arr, F.lit(0).cast("int"), step)
