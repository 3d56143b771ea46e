"""Deduplicate by key using an explicit ordering, independent of physical row order.

Deduplication runs as an aggregation, so it benefits from map-side partial aggregation. Even a
heavily skewed key, such as a placeholder value, shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_first(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep each key's row with the lowest ``order_by``; ``count_as`` adds the key's row count."""
    return _deduplicate_by_key(df, key, order_by, F.min_by, count_as)


def dedup_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep each key's row with the highest ``order_by``; ``count_as`` adds the key's row count."""
    return _deduplicate_by_key(df, key, order_by, F.max_by, count_as)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    row = F.struct(*(name for name in df.columns if name not in key))
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    deduped = df.groupBy(*key).agg(
        agg_fn(row, sort_key).alias("_row"), F.count("*").alias("_rows")
    )
    columns = [
        name if name in key else F.col("_row")[name].alias(name) for name in df.columns
    ]
    count_cols = [F.col("_rows").alias(count_as)] if count_as else []
    return deduped.select(*columns, *count_cols)
