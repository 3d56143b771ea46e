"""Row-wise cleaning steps. Each is a projection or a filter, so none requires a shuffle."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cistern.functions.sharing import evaluate_once
from cistern.functions.text import truncate


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to Parquet."""
    return (
        df.filter(reduce(operator.and_, map(F.isnotnull, columns))) if columns else df
    )


def map_columns(
    df: DataFrame, columns: Sequence[str], function: Callable[[Column], Column]
) -> DataFrame:
    """Apply one function to several columns of the same type.

    The function is planned once and applied over an array. Inlining a parser for a dozen columns
    would make Spark's codegen produce a method too large for the JVM to compile.
    """
    if not columns:
        return df
    results = F.transform(F.array(*columns), lambda value: function(value))
    return (
        df.withColumn("_results", evaluate_once(results))
        .withColumns(
            {name: F.get("_results", index) for index, name in enumerate(columns)}
        )
        .drop("_results")
    )


def validate_bbox(
    df: DataFrame,
    x_col: str,
    y_col: str,
    x_range: tuple[float, float],
    y_range: tuple[float, float],
    inside_as: str,
    outside_as: str,
) -> DataFrame:
    """Flag points as strictly inside or outside a bounding box, and null out those outside.

    A null or zero coordinate means that no position was recorded. Such points are neither inside
    nor outside, and their coordinates are left unchanged.
    """
    x, y = F.col(x_col), F.col(y_col)
    has_coords = F.coalesce((x != 0) & (y != 0), F.lit(False))
    in_bbox = (x > x_range[0]) & (x < x_range[1]) & (y > y_range[0]) & (y < y_range[1])
    flagged = df.withColumns(
        {inside_as: has_coords & in_bbox, outside_as: has_coords & ~in_bbox}
    )
    return flagged.withColumns(
        {c: F.when(~F.col(outside_as), F.col(c)) for c in (x_col, y_col)}
    )


def add_presence_flags(df: DataFrame, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a boolean column per flag that is true if any of its source columns is non-null."""
    return df.withColumns(
        {
            flag: reduce(operator.or_, map(F.isnotnull, columns))
            for flag, columns in flags.items()
        }
    )


def truncate_strings(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Truncate string columns to their maximum lengths, skipping columns not in ``df``."""
    present = [name for name in max_lengths if name in df.columns]
    return df.withColumns(
        {name: truncate(F.col(name), max_lengths[name]) for name in present}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column defaults, skipping columns not in ``df``."""
    present = {name: value for name, value in defaults.items() if name in df.columns}
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in present.items()}
    )


def completeness_score(weights: Mapping[str, int], max_score: int = 100) -> Column:
    """Sum the weights of the non-null columns, capped at ``max_score``."""
    scores = [
        F.when(F.isnotnull(name), weight).otherwise(0)
        for name, weight in weights.items()
    ]
    return F.least(reduce(operator.add, scores), F.lit(max_score))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``; missing columns and failed casts become null.

    Double-to-decimal casts round half away from zero, using the shortest decimal representation.
    """

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))
