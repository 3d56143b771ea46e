"""Per-group box plot statistics and IQR-based outlier detection."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.operators.cleaning import drop_missing
from cistern.operators.lookup import lookup_join
from cistern.operators.quantiles import approx_distribution_stats, distribution_stats
from cistern.operators.tally import count_rows, count_combinations
from cistern.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Distance of the Tukey fences from Q1 and Q3, as a multiple of the interquartile range.
IQR_MULTIPLIER = Decimal("1.5")


def box_fences(
    df: DataFrame, key: str, column: str, approximate: bool = False
) -> DataFrame:
    """Compute and checkpoint distribution statistics, ``low_fence`` and ``high_fence`` per key."""
    stats_fn = approx_distribution_stats if approximate else distribution_stats
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    fences = {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    return checkpoint(stats_fn(df, column, QUARTILES, by=[key]).withColumns(fences))


def _is_within_fences(value: Column) -> Column:
    return value.between(F.col("low_fence"), F.col("high_fence"))


def box_stats(df: DataFrame, key: str, column: str, fences: DataFrame) -> DataFrame:
    """Return ``n``, quartiles, whiskers and the ``outliers`` count for each non-null key.

    A whisker ends at the most extreme value within its fence, but never inside the box. Keys
    with no values get zero counts and null statistics.
    """
    value = F.col(column)
    inlier = F.when(_is_within_fences(value), value)
    joined = lookup_join(
        drop_missing(df, [key]), fences, [key], spread_by=column, how="left"
    )
    return joined.groupBy(key).agg(
        count_rows(df, value.isNotNull()).alias("n"),
        *(F.max(name).cast("double").alias(name) for name in QUARTILES),
        F.least(F.min(inlier), F.max("q1")).cast("double").alias("whisker_low"),
        F.greatest(F.max(inlier), F.max("q3")).cast("double").alias("whisker_high"),
        count_rows(df, ~_is_within_fences(value)).alias("outliers"),
    )


def find_outliers(
    df: DataFrame, key: str, column: str, fences: DataFrame, id_col: str
) -> DataFrame:
    """Return rows strictly outside their key's fences, with the ``side`` and ``fence`` crossed."""
    value = F.col(column)
    is_low = value < F.col("low_fence")
    crossed_fence = F.when(is_low, F.col("low_fence")).otherwise(F.col("high_fence"))
    return (
        lookup_join(
            df, fences.select(key, "low_fence", "high_fence"), [key], spread_by=id_col
        )
        .filter(~_is_within_fences(value))
        .select(
            *df.columns,
            F.when(is_low, "low").otherwise("high").alias("side"),
            crossed_fence.cast("double").alias("fence"),
        )
    )


def trim_outliers_iteratively(df: DataFrame, key: str, column: str) -> DataFrame:
    """Iteratively remove each key's outliers until none remain.

    Returns the initial value count ``n``, the number of ``rounds`` that removed outliers, and the
    count (``kept``), ``minimum``, ``maximum`` and ``mean`` of the remaining values.

    The input is scanned once to build a frequency table. A key's remaining values always form an
    interval, so each iteration is one distributed pass over the frequency table that only narrows
    the lower and upper bounds of keys that have not converged.
    """
    counts = checkpoint(
        count_combinations(drop_missing(df, [key, column]), key, column)
    )
    is_converged = _is_within_fences(F.col("minimum")) & _is_within_fences(
        F.col("maximum")
    )
    remaining, converged = counts, []
    while True:
        fences = box_fences(remaining, key, column)
        converged.append(
            fences.filter(is_converged).withColumn("rounds", F.lit(len(converged)))
        )
        bounds = fences.filter(~is_converged).select(
            key,
            F.greatest("low_fence", "minimum").alias("low_fence"),
            F.least("high_fence", "maximum").alias("high_fence"),
        )
        if bounds.isEmpty():
            break
        joined = lookup_join(counts, bounds, [key], spread_by=column)
        remaining = joined.filter(_is_within_fences(F.col(column))).select(
            counts.columns
        )
    trimmed_stats = reduce(DataFrame.unionByName, converged).select(
        key,
        "rounds",
        F.col("n").alias("kept"),
        *(F.col(name).cast("double") for name in ("minimum", "maximum", "mean")),
    )
    return (
        counts.groupBy(key).agg(count_rows(counts).alias("n")).join(trimmed_stats, key)
    )
