"""Correlation and linear regression aggregates. Rows where either value is null are ignored.

Spark's ``corr`` raises on a constant column in ANSI mode, and merging partial moments can leave
a constant column with a variance just above zero. Comparing min and max detects constants exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(column: Column, other: Column) -> Column:
    paired = F.when(other.isNotNull(), column)
    return F.min(paired) < F.max(paired)


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def correlation(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Return Pearson's r, or null if there are too few pairs or either column is constant."""
    is_defined = (
        (pair_count(x, y) >= min_pairs) & _has_variance(x, y) & _has_variance(y, x)
    )
    denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    return F.when(is_defined, F.try_divide(F.regr_sxy(y, x), denominator))


def slope(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Return the least-squares slope of y on x; null with too few pairs or constant x."""
    return F.when(
        (pair_count(x, y) >= min_pairs) & _has_variance(x, y), F.regr_slope(y, x)
    )


def intercept(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Return the intercept of the line fitted by :func:`slope`."""
    return F.when(
        (pair_count(x, y) >= min_pairs) & _has_variance(x, y), F.regr_intercept(y, x)
    )
