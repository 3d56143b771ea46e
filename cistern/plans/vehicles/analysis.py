"""Adoption and range of electric vehicles by model year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions.numbers import is_finite, percent_change
from cistern.operators.trends import period_growth, running_total

# The model years compared in the headline metrics.
BASE_YEAR, LATEST_YEAR = 2018, 2023


def adoption_growth(mart_df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return the vehicle count, cumulative fleet size and growth for each model year.

    Growth is measured both year over year and relative to ``base_year``.
    """
    yearly_counts_df = mart_df.groupBy("model_year").agg(F.count("*").alias("vehicles"))
    vehicle_count = F.col("vehicles")
    count_if_base_year = F.when(F.col("model_year") == base_year, vehicle_count)
    base_count = F.max(count_if_base_year).over(Window.orderBy("model_year"))
    return period_growth(yearly_counts_df, "model_year", "vehicles").select(
        "model_year",
        "vehicles",
        running_total(vehicle_count, "model_year").alias("fleet"),
        "growth_pct",
        percent_change(vehicle_count, base_count).alias(
            f"growth_since_{base_year}_pct"
        ),
    )


def range_by_year(mart_df: DataFrame) -> DataFrame:
    """Return the mean range per model year, with and without unrated vehicles (stored as 0)."""
    electric_range = F.col("electric_range")
    finite_range = F.when(is_finite(electric_range), electric_range)
    rated_range = F.when(electric_range > 0, finite_range)
    return mart_df.groupBy("model_year").agg(
        F.count("*").alias("vehicles"),
        F.count(rated_range).alias("rated"),
        F.avg(rated_range).alias("mean_rated_range"),
        F.avg(finite_range).alias("mean_range"),
    )
