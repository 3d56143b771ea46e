"""Period-over-period growth, running totals and linear trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions import regression
from cistern.functions.numbers import percent_change
from cistern.operators.cleaning import drop_missing

# Two points always fit a line exactly, so they are not enough to establish a trend.
MIN_TREND_PAIRS = 3


def period_growth(
    df: DataFrame, period_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous_value`` and ``growth_pct`` to series that have one row per period.

    Only consecutive periods are compared, so both columns are null after a gap.
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    is_consecutive = (
        F.col(period_col).cast("bigint") - F.lag(period_col).over(window) == 1
    )
    lagged_df = df.withColumn(
        "previous_value", F.when(is_consecutive, F.lag(value_col).over(window))
    )
    return lagged_df.withColumn(
        "growth_pct", percent_change(F.col(value_col), F.col("previous_value"))
    )


def running_total(value: Column, period_col: str, by: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of a series that has one row per period."""
    return F.sum(value).over(Window.partitionBy(*by).orderBy(period_col))


def linear_trend(df: DataFrame, x: str, y: str, points: int) -> DataFrame:
    """Evaluate the least-squares line at evenly spaced points from the minimum to the maximum x.

    Returns ``point_no``, ``x``, ``fitted``, ``slope`` and ``intercept``, or no rows if the fit is
    undefined.
    """
    fit_exprs = line_fit(F.col(x).cast("double"), F.col(y).cast("double"))
    return line_points(drop_missing(df, [x, y]).agg(*fit_exprs), points)


def line_fit(x: Column, y: Column) -> list[Column]:
    """Return aggregates for ``slope``, ``intercept`` and the x range (``first``, ``last``).

    The caller must filter out rows with a missing ``y``.
    """
    return [
        regression.slope(x, y, MIN_TREND_PAIRS).alias("slope"),
        regression.intercept(x, y, MIN_TREND_PAIRS).alias("intercept"),
        F.min(x).alias("first"),
        F.max(x).alias("last"),
    ]


def line_points(fit_df: DataFrame, points: int) -> DataFrame:
    """Expand a row of :func:`line_fit` aggregates into the output of :func:`linear_trend`."""
    fraction = F.col("point_no") / (points - 1)
    x = F.col("first") * (1 - fraction) + F.col("last") * fraction
    fitted = F.col("intercept") + F.col("slope") * x
    return (
        fit_df.filter(F.col("slope").isNotNull())
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .select("point_no", x.alias("x"), fitted.alias("fitted"), "slope", "intercept")
    )
