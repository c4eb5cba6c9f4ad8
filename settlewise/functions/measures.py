"""Exact percentages and other measures shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_1dp(num: Column, den: Column) -> Column:
    """100 * num / den rounded half away from zero to one decimal, as decimal(4,1).

    Computed with exact integral division, (2000|n| + |d|) div 2|d| tenths, so
    no intermediate rounding can move a value across a half. NULL when the
    denominator is 0 or either side is NULL.
    """
    n, d = F.abs(num), F.abs(den)
    tenths = F.call_function("div", n * F.lit(2000) + d, d * F.lit(2))
    signed = F.when((num < 0) != (den < 0), -tenths).otherwise(tenths)
    return F.when((den != 0) & num.isNotNull(), (signed / F.lit(10)).try_cast("decimal(4,1)"))


def count_where(pred: Column) -> Column:
    """Rows where the predicate is true; NULL counts as not true."""
    return F.count_if(F.coalesce(pred, F.lit(False)))
