"""Measures with exact, engine-independent rounding.

Means of integer values are computed from integer sums and counts, so a mean
such as 4.025 rounds half up to 4.03 instead of depending on binary floating
point. Ratio means use each ratio in fixed-point units of 1e-12, which keeps
sums reproducible whatever order the partitions are combined in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale for per-review ratios inside ratio means.
RATIO_UNITS = 10 ** 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for decimal integers ``a`` and positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def half_up_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """``total / count`` rounded half up to ``places`` decimals, as a double.

    ``total`` is a non-negative integer sum. NULL when ``count`` is 0.
    """
    scale = 10 ** places
    s = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    units = floor_div(s * (2 * scale) + n, n * 2)
    return F.when(_col(count) > 0, units.cast("double") / F.lit(float(scale)))


def rounded_ratio_units(num: Column | str, den: Column | str, units: int) -> Column:
    """``num / den`` rounded half up to a whole number of ``1/units``.

    Exact integer arithmetic for non-negative ``num`` and positive ``den``.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    return floor_div(n * (2 * units) + d, d * 2)


def half_up_ratio_mean(ratio_units_sum: Column | str, count: Column | str, units: int,
                       places: int) -> Column:
    """Mean of ratios held as integer ``units``, rounded half up to ``places`` decimals."""
    scale = 10 ** places
    s = _col(ratio_units_sum).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    # floor((s / (n * units)) * scale + 1/2) with integers only.
    value = floor_div(s * (2 * scale) + n * units, n * (2 * units))
    return F.when(_col(count) > 0, value.cast("double") / F.lit(float(scale)))


def helpful_ratio(helpful: Column | str, total: Column | str) -> Column:
    """Helpful over total votes when any vote was cast, else NULL; not clamped at 1."""
    t = _col(total)
    return F.when(t > 0, _col(helpful).cast("double") / t.cast("double"))


def date_key(d: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
