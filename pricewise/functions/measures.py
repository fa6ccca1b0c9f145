"""Shared measures with exact decimal semantics.

Every rounded figure is rounded half away from zero on the exact value. Means
are exact decimal sums divided by counts, shares are ratios of exact sums, and
percentiles are interpolated in double and then snapped back to the decimal
grid they must lie on, so no figure carries a binary rounding error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: float | int | str | Decimal) -> Column:
    """An exact decimal literal; floats go through their shortest text form."""
    return F.lit(Decimal(str(value)))


def rounded(c: Column | str, scale: int, precision: int = 10) -> Column:
    """Round half away from zero to ``scale`` decimals and fix the type."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def mean_of(c: Column | str, scale: int = 2) -> Column:
    """Exact unweighted mean of a decimal column, rounded to ``scale`` decimals."""
    c = col_(c)
    return rounded(F.try_divide(F.sum(c), F.count(c)), scale)


def exact_mean(c: Column | str) -> Column:
    """Exact unweighted mean of a decimal column (38 digits, 20 decimals)."""
    c = col_(c)
    return F.try_divide(F.sum(c), F.count(c))


def ratio_pct(part: Column | str, whole: Column | str, scale: int = 1, precision: int = 5) -> Column:
    """100 x part / whole rounded to ``scale`` decimals; NULL when whole is 0 or NULL."""
    p = col_(part).cast("decimal(20,2)") * F.lit(100).cast("decimal(3,0)")
    w = col_(whole).cast("decimal(20,2)")
    return rounded(F.try_divide(p, w), scale, precision)


def per_unit(amount: Column | str, units: Column | str, scale: int = 2) -> Column:
    """amount / units rounded to ``scale`` decimals; NULL when units is 0."""
    return rounded(
        F.try_divide(col_(amount).cast("decimal(20,2)"), col_(units).cast("decimal(20,0)")), scale
    )


def snap(c: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Round a double that stands for a short decimal, via four exact decimals."""
    return rounded(col_(c).cast("decimal(22,4)"), scale, precision)


def units_sum(c: Column | str = "quantity") -> Column:
    return F.sum(col_(c)).cast("bigint")


def orders_count(c: Column | str = "order_id") -> Column:
    """Distinct non-NULL order ids."""
    return F.count_distinct(col_(c))


def whole_rounded(c: Column | str, precision: int = 22) -> Column:
    """A sum rounded to whole currency units."""
    return rounded(c, 0, precision)
