"""Attainment arithmetic.

Money is summed as decimal and only the finished sums are turned into doubles,
so the percentage is the ratio of sums, never a mean of ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attainment_pct(actual_sum: Column, target_sum: Column) -> Column:
    """``100 * actual / target`` as double; 0 when the target is 0, NULL when a sum is NULL."""
    return F.when(target_sum == 0, F.lit(0.0)).otherwise(
        actual_sum.cast("double") / target_sum.cast("double") * F.lit(100.0)
    )


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as double, NULL when ``whole`` is 0 or NULL."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def whole_percent(count: Column, total: Column) -> Column:
    """``100 * count / total`` rounded half up to a whole number in exact integer arithmetic; 0 when total is 0."""
    c = count.cast("long")
    t = total.cast("long")
    return F.when(t > 0, F.floor((c * 200 + t) / (t * 2)).cast("long")).otherwise(F.lit(0).cast("long"))


def money_sum(col: str) -> Column:
    """Sum of a ``decimal(18,2)`` column kept as ``decimal(28,2)``."""
    return F.sum(col).cast("decimal(28,2)")
