"""Frequency tables: distinct rows with a count, used in place of a much larger table.

The statistics in this package accept both raw rows and frequency tables. A report can therefore
scan a large table once, keep a small frequency table, and compute many results from it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import sum_or_zero

WEIGHT = "row_weight"


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of original rows that each row represents."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def count_combinations(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Build a frequency table with one row per distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(F.sum(get_row_weight(df)).alias(WEIGHT))


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_as: str,
    value_as: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, retaining the ``keep`` columns and row weight."""
    id_cols = [name for name in df.columns if name in keep or name == WEIGHT]
    return df.unpivot(id_cols, list(columns), name_as, value_as)


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted row count, optionally filtered by ``condition``."""
    return sum_or_zero(
        get_row_weight(df)
        if condition is None
        else F.when(condition, get_row_weight(df))
    )


def total(df: DataFrame, value: Column) -> Column:
    """Return an aggregate for the weighted sum of ``value``."""
    return F.sum(value * F.col(WEIGHT) if WEIGHT in df.columns else value)


def mean(df: DataFrame, column: str, condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted mean of non-null values, with an optional filter."""
    value = F.col(column) if condition is None else F.when(condition, F.col(column))
    return mean_from_sum(
        df, column, total(df, value), count_rows(df, value.isNotNull())
    )


def mean_from_sum(
    df: DataFrame, column: str, column_sum: Column, count: Column
) -> Column:
    """Compute a column's mean from its sum and count, rounding only once.

    ``avg`` limits a decimal mean to a few places, and a sum of doubles depends on row order.
    Scaling to integers before dividing gives equal means the same double, so rankings detect ties.
    """
    scale_factor = 10 ** getattr(df.schema[column].dataType, "scale", 0)
    return F.try_divide(
        (column_sum * scale_factor).cast("double"), count.cast("double") * scale_factor
    )
