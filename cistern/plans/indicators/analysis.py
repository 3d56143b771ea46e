"""Indicator growth and correlation. ``mart_df`` has one value per country, indicator and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.regression import correlation
from cistern.operators.cleaning import drop_missing
from cistern.operators.correlation import pairwise_correlation
from cistern.operators.trends import period_growth

OUTPUT, POPULATION = "GDP.TOTAL", "POP.TOTAL"
DEFAULT_YEAR_RANGE = (2015, 2023)


def indicator_growth(mart_df: DataFrame) -> DataFrame:
    """Return each value with the previous year's value and the year-over-year percent change."""
    values_df = mart_df.select("country", "indicator", "year", "value")
    return period_growth(values_df, "year", "value", by=["country", "indicator"])


def indicator_correlation(
    mart_df: DataFrame,
    indicator_a: str = OUTPUT,
    indicator_b: str = POPULATION,
    year_range: tuple[int, int] = DEFAULT_YEAR_RANGE,
) -> DataFrame:
    """Compute the Pearson correlation between two indicators.

    Returns one row: ``pairs`` (country-years with both values), their distinct ``countries`` count
    and ``r``.
    """

    def get_indicator_value(indicator: str) -> Column:
        return F.max(F.when(F.col("indicator") == indicator, F.col("value")))

    country_years_df = (
        mart_df.filter(
            F.col("indicator").isin(indicator_a, indicator_b)
            & F.col("year").between(*year_range)
        )
        .groupBy("country", "year")
        .agg(
            get_indicator_value(indicator_a).alias("x"),
            get_indicator_value(indicator_b).alias("y"),
        )
    )
    return drop_missing(country_years_df, ["x", "y"]).agg(
        F.count("*").alias("pairs"),
        F.count_distinct("country").alias("countries"),
        correlation(F.col("x"), F.col("y")).alias("r"),
    )


def correlation_matrix(
    mart_df: DataFrame, year_range: tuple[int, int] = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Compute :func:`indicator_correlation` for each indicator pair sharing a country and year."""
    panel_df = mart_df.filter(F.col("year").between(*year_range))
    matrix_df = pairwise_correlation(panel_df, "country", "year", "indicator", "value")
    return matrix_df.withColumnsRenamed(
        {
            "variable_a": "indicator_a",
            "variable_b": "indicator_b",
            "entities": "countries",
        }
    )
