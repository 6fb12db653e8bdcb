"""Aggregate expressions with exact, partition-independent results.

Means are the exact sum (integer or decimal) divided by the count of non-NULL
values, so they do not depend on how rows are split into partitions. Rounded
means are rounded half away from zero from the exact rational value, in
integer arithmetic. Divisions by zero give NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions._col import as_col


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double; NULL when there are none."""
    x = as_col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def exact_mean_decimal(c: str | Column) -> Column:
    """Mean of a decimal or integer column as a high-scale decimal, for exact ordering."""
    x = as_col(c)
    return F.try_divide(F.sum(x).cast("decimal(28,2)"), F.count(x))


def rounded_mean(c: str | Column, dp: int = 2) -> Column:
    """Mean rounded to ``dp`` decimals, halves away from zero, from the exact mean.

    With ``s`` the exact sum scaled by ``10**dp`` and ``n`` the count, the
    rounded value is ``sign(s) * ((2|s| + n) div 2n) / 10**dp``.
    """
    x = as_col(c)
    scale = 10**dp
    scaled = F.sum(x) * F.lit(scale)
    n = F.count(x)
    units = F.call_function("div", F.abs(scaled) * 2 + n, n * 2)
    signed = F.when(scaled < 0, -units).otherwise(units)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL with fewer than two pairs or a constant variable (a zero denominator),
    where ``corr`` would give NaN or raise.
    """
    xd, yd = as_col(x).cast("double"), as_col(y).cast("double")
    return F.try_divide(
        F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd))
    )


def rate(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double; NULL when the denominator is 0."""
    num = numerator.cast("double")
    if scale != 1.0:
        num = num * F.lit(scale)
    return F.try_divide(num, denominator.cast("double"))
