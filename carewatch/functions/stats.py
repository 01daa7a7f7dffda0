"""NULL-safe statistics as aggregate Column expressions.

``F.corr`` raises a division-by-zero error under ANSI mode when one side is
constant (a facility with a steady census does this).  The expressions here
return NULL instead and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair_only(col: Column, other: Column) -> Column:
    return F.when(other.isNotNull(), col)


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both sides are non-NULL.

    NULL when fewer than two such rows exist or either side is constant;
    otherwise clamped to [-1, 1] against rounding.
    """
    xs, ys = _pair_only(x, y), _pair_only(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies & (F.regr_count(y, x) >= 2), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def regression_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x; NULL when x or y is constant or n < 2."""
    xs, ys = _pair_only(x, y), _pair_only(y, x)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies & (F.regr_count(y, x) >= 2), F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)))


def regression_intercept(y: Column, x: Column) -> Column:
    """Least-squares intercept of y on x, under the same NULL rules as the slope."""
    slope = regression_slope(y, x)
    return F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, NULL unless the denominator is > 0."""
    return F.when(denominator > 0, numerator / denominator * 100)
