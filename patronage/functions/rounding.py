"""Exact rounding of ratios of integers.

Reports round shares and means to a few decimals.  Rounding a floating-point
quotient can land on the wrong side of a half (100 * 201 / 20000 is 1.005 but
its double is slightly smaller), so these expressions round the exact
fraction ``num / den`` with integer arithmetic and only then produce a double.
``num`` and ``den`` must be integer-valued columns and ``den`` positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def floor_div(a, b) -> Column:
    """floor(a / b) for integer columns, exact (b > 0)."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return F.call_function("div", a - F.pmod(a, b), b)


def ratio_half_up(num, den, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as double;
    NULL when den is 0."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    scale = 10 ** places
    safe_den = F.when(den > 0, den)
    magnitude = floor_div(F.abs(num) * (2 * scale) + safe_den, safe_den * 2)
    return (F.signum(num) * magnitude / F.lit(float(scale))).cast("double")


def ratio_half_even(num, den, places: int = 1) -> Column:
    """num / den rounded half to even to ``places`` decimals, as double (num >= 0)."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    den = F.when(den > 0, den)
    scaled = num * (10 ** places)
    q = floor_div(scaled, den)
    twice_rem = (scaled - q * den) * 2
    up = (twice_rem > den) | ((twice_rem == den) & (F.pmod(q, F.lit(2)) == 1))
    return ((q + F.when(up, 1).otherwise(0)) / F.lit(float(10 ** places))).cast("double")


def percent_half_up(count, total, places: int = 2) -> Column:
    """100 * count / total rounded half away from zero."""
    return ratio_half_up(_col(count).cast("long") * 100, total, places)


def percent_half_even(count, total, places: int = 1) -> Column:
    """100 * count / total rounded half to even."""
    return ratio_half_even(_col(count).cast("long") * 100, total, places)


def money_mean_half_up(total_money, count, places: int = 2) -> Column:
    """Mean of DECIMAL(18,2) amounts, given their sum and count, rounded half
    away from zero; exact because the sum is a whole number of cents."""
    cents = (_col(total_money) * 100).cast("long")
    return ratio_half_up(cents, _col(count).cast("long") * 100, places)


def mean_double(total, count) -> Column:
    """sum / count as a double, NULL when the count is 0."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))
