"""Exact rounding of ratios and means.

Reports round to a few decimals, half away from zero (or half to even) on the exact value.
Rounding a floating-point mean gets ties wrong (4.115 is stored just below itself), so
these helpers keep the numerator exact - a decimal or integer sum - and do the rounding in
integer arithmetic on ``numerator * 10^scale / denominator``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT = DecimalType(38, 6)


def exact(col: Column) -> Column:
    """A value as an exact decimal with six decimals (ratings, money and counts all fit)."""
    return col.cast(EXACT)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0, b > 0 decimals, computed without rounding."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    NULL when ``num`` is NULL or ``den`` is NULL or 0. ``den`` must be a count.
    """
    x = exact(num) * F.lit(10 ** scale)
    d = den.cast("decimal(38,0)")
    q = _floor_div(F.abs(x) * 2 + d, d * 2)
    value = (F.signum(x) * q.cast("double")) / F.lit(float(10 ** scale))
    return F.when(d > 0, value)


def ratio_half_even(num: Column, den: Column, scale: int = 0) -> Column:
    """``num / den`` (both >= 0) rounded half to even to ``scale`` decimals, as a double."""
    x = exact(num) * F.lit(10 ** scale)
    d = den.cast("decimal(38,0)")
    q = _floor_div(x, d)
    twice_rest = (x - q * d) * 2
    bump = (F.when(twice_rest > d, 1)
            .when((twice_rest == d) & (F.pmod(q, F.lit(2)) == 1), 1)
            .otherwise(0))
    return F.when(d > 0, (q + bump).cast("double") / F.lit(float(10 ** scale)))


def whole_half_up(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, rounded half away from zero to a whole number."""
    x, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    return F.when(d > 0, F.signum(x).cast("decimal(1,0)") * _floor_div(F.abs(x) * 2 + d, d * 2))


def mean_half_up(total: Column, count: Column, scale: int = 0) -> Column:
    """Mean from an exact sum and a count, half away from zero; NULL when count is 0."""
    return ratio_half_up(total, count, scale)


def round_half_up(value: Column, scale: int = 0) -> Column:
    """An exact (decimal or integer) value rounded half away from zero, as a double."""
    return F.round(exact(value), scale).cast("double")


def half_up_sql(x: str, d: str, k: int) -> str:
    """SQL text for ``x / d`` rounded half away from zero to ``k`` decimals, where ``x`` is
    an integer expression and ``d`` a positive count; used by the reference statements."""
    scale = 10 ** k
    return (f"(CASE WHEN ({d}) > 0 THEN CAST(sign({x}) * ((2 * abs({x}) * {scale} + ({d}))"
            f" // (2 * ({d}))) AS DOUBLE) / {scale} END)")
