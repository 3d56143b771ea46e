"""Exact and approximate quantiles, and quantile-based trimming."""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions.sharing import as_scalar_struct
from cistern.operators.cleaning import drop_missing
from cistern.operators.tally import (
    WEIGHT,
    count_rows,
    mean,
    mean_from_sum,
    unpivot_columns,
    count_combinations,
    total,
)

# The rank error of an approximate quantile is at most 1 / ACCURACY of the row count.
ACCURACY = 10_000

_BUCKETS_PER_LOG = 1024


def distribution_stats(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``mean``, ``minimum``, ``maximum`` and the named exact quantiles per group.

    Quantiles are interpolated linearly, in decimal arithmetic unless the column is a double.
    Rows with a null value or key are excluded.

    Spark's ``percentile`` holds all distinct values of a group in a single task's memory.
    This instead counts values in log-scale buckets about 0.1% wide (fewer than 40,000 for a
    decimal(10,2) column). Cumulative counts identify the buckets that contain the quantile
    positions, and only those are sorted.
    """
    value = F.col(column)
    magnitude = F.least(F.abs(value.cast("double")), F.lit(1e308))
    bucket = F.floor(F.signum(value) * F.log1p(magnitude) * _BUCKETS_PER_LOG)
    counts = count_combinations(
        drop_missing(df, [*by, column]), *by, column
    ).withColumn("bucket", F.coalesce(bucket, F.lit(0)))
    positions = {
        name: (F.col("n") - 1) * Decimal(str(q)) for name, q in quantiles.items()
    }

    window = Window.partitionBy(*by)
    buckets = (
        counts.groupBy(*by, "bucket")
        .agg(
            count_rows(counts).alias("rows"),
            total(counts, value).alias("sum"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )
        .withColumns(
            {
                "start": F.sum("rows").over(window.orderBy("bucket")) - F.col("rows"),
                "n": F.sum("rows").over(window),
                "sum": F.sum("sum").over(window),
                "minimum": F.min("minimum").over(window),
                "maximum": F.max("maximum").over(window),
            }
        )
    )
    start = F.col("start")
    end = F.col("start") + F.col("rows")
    has_quantile = reduce(
        operator.or_, [(p > start - 1) & (p < end) for p in positions.values()]
    )
    cum_n = start + F.sum(WEIGHT).over(Window.partitionBy(*by, "bucket").orderBy(value))
    ranked = counts.join(buckets.filter(has_quantile), [*by, "bucket"]).withColumn(
        "passed", cum_n
    )

    return ranked.groupBy(*by).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        mean_from_sum(df, column, F.max("sum"), F.max("n")).alias("mean"),
        F.max("minimum").alias("minimum"),
        *(
            _interpolate(value, position).alias(name)
            for name, position in positions.items()
        ),
        F.max("maximum").alias("maximum"),
    )


def _interpolate(value: Column, position: Column) -> Column:
    lower = F.min(F.when(F.col("passed") > F.floor(position), value))
    upper = F.min(F.when(F.col("passed") > F.ceil(position), value))
    return F.when(upper == lower, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def approx_distribution_stats(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`distribution_stats` in one sketch aggregation. Requires raw rows."""
    if WEIGHT in df.columns:
        raise ValueError(
            "Quantile sketches cannot weigh rows; pass the rows, not their tally"
        )
    estimates = F.percentile_approx(column, list(quantiles.values()), ACCURACY)
    return (
        drop_missing(df, [*by, column])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            mean(df, column).alias("mean"),
            F.min(column).alias("minimum"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(column).alias("maximum"),
        )
    )


def quantile_thresholds(
    df: DataFrame, columns: Sequence[str], q: float, approximate: bool = False
) -> DataFrame:
    """Return one row with each column's ``q`` quantile, over rows with no nulls in ``columns``."""
    complete = drop_missing(df, columns)
    if approximate:
        return complete.agg(
            *(F.percentile_approx(c, q, ACCURACY).alias(c) for c in columns)
        )
    unpivoted = unpivot_columns(complete, columns, "measure", "value")
    stats = distribution_stats(unpivoted, "value", {"cut": q}, by=["measure"])
    return stats.agg(
        *(F.max(F.when(F.col("measure") == c, F.col("cut"))).alias(c) for c in columns)
    )


def within_thresholds(thresholds: DataFrame) -> Column:
    """Check whether a row is at or below every threshold from :func:`quantile_thresholds`."""
    limits = as_scalar_struct(thresholds)
    return reduce(
        operator.and_, [F.col(name) <= limits[name] for name in thresholds.columns]
    )


def quantile_trim(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keep rows where every column in ``thresholds`` is non-null and at or below its threshold."""
    return df.filter(within_thresholds(thresholds))
