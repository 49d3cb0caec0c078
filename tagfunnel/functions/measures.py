"""Measure helpers: NULL-safe ratios, money sums and rounded shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def nz(value: Column) -> Column:
    """NULL when the value is 0."""
    return F.nullif(value, F.lit(0))


def money_sum(col: Column) -> Column:
    """Sum of a money column as a double, whatever the size of the amounts; NULL when all are NULL."""
    return F.sum(col.cast("double"))


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places, NULL when whole is 0 or NULL.

    Computed on integers: the number of hundredths is floor((20000 p + w) / 2w),
    taken as an exact division of a multiple, so no binary rounding enters.
    """
    p = part.cast("long")
    w = F.nullif(whole.cast("long"), F.lit(0))
    scaled = p * 20000 + w
    hundredths = (scaled - scaled % (w * 2)) / (w * 2)
    return hundredths / 100.0
