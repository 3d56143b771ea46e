"""Counts, shares, means and rankings per category.

Window functions run only on aggregated data, with one row per category. Every ordering has a
tie-breaker, so results do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions.numbers import percent
from cistern.operators.cleaning import drop_missing
from cistern.operators.tally import (
    WEIGHT,
    count_rows,
    mean,
    unpivot_columns,
    count_combinations,
)


def with_rank(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``rank`` column to aggregated rows, numbered within each group."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.select(rank.alias("rank"), "*")


def top_k_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank. Each task emits only its local top ``k``."""
    return with_rank(df.orderBy(*order_by).limit(k), order_by)


def top_k_by_count(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their ``rank`` and count ``n``."""
    counts = drop_missing(df, [column]).groupBy(column).agg(count_rows(df).alias("n"))
    return top_k_rows(counts, [F.desc("n"), F.asc(column)], k)


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_null: Sequence[str] = ()
) -> DataFrame:
    """Count the values of several columns in one scan.

    Returns ``rank``, ``dimension``, ``label`` and ``n``. Nulls are counted only for the columns
    in ``keep_null``.
    """
    counts = (
        unpivot_columns(count_combinations(df, *columns), columns, "dimension", "label")
        .filter(F.col("label").isNotNull() | F.col("dimension").isin(*keep_null))
        .groupBy("dimension", "label")
        .agg(F.sum(WEIGHT).alias("n"))
    )
    return with_rank(counts, [F.desc("n"), F.asc_nulls_last("label")], by=["dimension"])


def category_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` plus ``share_pct``, a percentage of the column's non-nulls."""
    non_null_count = F.sum("n").over(Window.partitionBy("dimension"))
    return value_counts(df, columns).withColumn(
        "share_pct", percent(F.col("n"), non_null_count)
    )


def dominant_category(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's non-null mode and its count ``n``, breaking ties by lowest value."""
    return (
        count_combinations(drop_missing(df, [column]), *by, column)
        .groupBy(*by)
        .agg(
            F.min_by(column, F.struct(-F.col(WEIGHT), column)).alias(column),
            F.max(WEIGHT).alias("n"),
        )
    )


def group_mean(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Return the non-null count ``n`` and ``mean`` for each non-null key and ``measure``."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            count_rows(df, F.isnotnull(name)).alias("n"),
            mean(df, name).alias("mean"),
        )
        for name in measures
    ]
    return drop_missing(df, [key]).groupBy(key).agg(F.inline(F.array(*summaries)))


def top_k_by_mean(
    df: DataFrame, key: str, measures: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` rows of :func:`group_mean` with the highest mean, ranked per measure."""
    order_by = [F.desc_nulls_last("mean"), F.asc(key)]
    return with_rank(group_mean(df, key, measures), order_by, by=["measure"]).filter(
        F.col("rank") <= k
    )
