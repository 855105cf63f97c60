"""0/1 flags and exactly rounded rates.

Flags are integers that are never NULL, so they can be summed and averaged.
Rates and means are rounded half-up to two places from the exact fraction with
integer arithmetic on the aggregated sum and count.  Rounding a decimal
quotient that Spark already rounded to six places, or a double, can land on
the wrong side of a half-cent once counts reach the billions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """1 when the predicate is true, 0 when it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def exact_ratio(numerator: Column, denominator: Column, multiplier: int = 1, places: int = 2) -> Column:
    """``round(multiplier * numerator / denominator, places)`` half away from zero, as a double.

    Both inputs are integral aggregates (sums and counts).  The quotient is
    formed as ``(2 * |n| * m * 10^p + d) div (2 * d)`` in exact long
    arithmetic; a zero or NULL denominator gives NULL.
    """
    scale = multiplier * (10 ** places)
    n = numerator.cast("long")
    d = F.nullif(denominator.cast("long"), F.lit(0).cast("long"))
    scaled = F.abs(n) * F.lit(2 * scale) + d
    quotient = F.call_function("div", scaled, d * F.lit(2))
    return (F.signum(n).cast("long") * quotient).cast("double") / F.lit(float(10 ** places))


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator rounded half-up to 2 places (23 of 160 gives 14.38)."""
    return exact_ratio(numerator, denominator, multiplier=100)


def mean2(total: Column, count: Column) -> Column:
    """Mean rounded half-up to 2 places from the exact fraction (152 / 101 gives 1.50)."""
    return exact_ratio(total, count, multiplier=1)
