"""Helpers for reusing a result without recomputing it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however often the column is referenced.

    The optimizer inlines a projected expression into each filter and field access that uses it.
    A generator that yields exactly one row acts as an optimization barrier.
    """
    return F.explode_outer(F.array(expr))


def as_scalar_struct(single_row_df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery, usable without a join."""
    return single_row_df.select(F.struct("*")).scalar()
