"""Development indicator jobs: staging, mart load, growth and correlations."""

from pyspark.sql import DataFrame, SparkSession

from cistern.plans.indicators import analysis, mart, staging
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_for_parsing, read_table


def _read_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.get_latest_observations(read_table(spark, data_dir, "indicator_values"))


def stage_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the entries from all usable API responses and return the staging table."""
    responses = read_for_parsing(spark, data_dir, "indicator_pages")
    return staging.stage_indicators(responses, create_empty_warehouse(spark)).read()


def load_indicator_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty mart with the latest valid value per country, indicator and year."""
    observations = read_table(spark, data_dir, "indicator_values")
    load_result = mart.load_indicator_mart(observations, create_empty_warehouse(spark))
    return load_result.target.read().drop(*mart.TIE_BREAKERS)


def gdp_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between GDP and population across countries from 2015 to 2023."""
    return analysis.indicator_correlation(_read_latest_observations(spark, data_dir))


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations across countries from 2015 to 2023."""
    return analysis.correlation_matrix(_read_latest_observations(spark, data_dir))


def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year change for each indicator and country."""
    return analysis.indicator_growth(_read_latest_observations(spark, data_dir))
