"""Well mart statistics queries: the individual report tables and the full report."""

from pyspark.sql import DataFrame, SparkSession

from cistern.plans.wells import analysis
from cistern.plans.wells.report import publish_well_report
from cistern.plans.wells.yield_model import publish_yield_estimates
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_with_inferred_schema, read_table


def _read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "well_mart")


def well_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables for the five charts and return the key insights as sentences."""
    mart = read_with_inferred_schema(spark, data_dir, "well_mart")
    return publish_well_report(mart, create_empty_warehouse(spark)).read("insights")


def extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the well report for the loosely typed extract and return its key insights."""
    wells = analysis.conform_extract_to_mart(
        read_with_inferred_schema(spark, data_dir, "well_extracts")
    )
    return publish_well_report(
        wells, create_empty_warehouse(spark), "well_extract"
    ).read("insights")


def prepare_analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loosely typed extract's measures to numbers and add depth and yield bands."""
    df = analysis.normalize_extract(
        read_with_inferred_schema(spark, data_dir, "well_extracts")
    )
    coordinate_columns = [
        name for name in ("latitude", "longitude") if name in df.columns
    ]
    return df.select(*df.drop(*coordinate_columns).columns, *coordinate_columns)


def field_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each important extract field, graded green, orange or red."""
    return analysis.field_availability(
        read_with_inferred_schema(spark, data_dir, "well_extracts")
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct counties and source types, and average depth, yield and completeness."""
    return analysis.summary_statistics(_read_mart(spark, data_dir))


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 counties by well count."""
    return analysis.top_counties(_read_mart(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the well count, share and rank of each source type and yield category."""
    return analysis.category_shares(_read_mart(spark, data_dir))


def top_counties_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 counties by mean depth and the top 10 by mean yield."""
    return analysis.top_counties_by_mean(_read_mart(spark, data_dir))


def yield_by_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yield per source type, ranked in ascending order."""
    return analysis.yield_by_source_type(_read_mart(spark, data_dir))


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact mean, median, 95th percentile, min and max of depth, yield and completeness."""
    return analysis.distribution_stats(_read_mart(spark, data_dir))


def approx_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize depth and yield per county, with an approximate median and 95th percentile."""
    return analysis.approx_county_distributions(_read_mart(spark, data_dir))


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin depth histogram, with the mean and median."""
    return analysis.depth_histogram(_read_mart(spark, data_dir))


def yield_trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin yield histogram trimmed at the 95th percentile, with the untrimmed mean."""
    return analysis.yield_trimmed_histogram(_read_mart(spark, data_dir))


def completeness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of completeness scores, with the mean."""
    return analysis.completeness_histogram(_read_mart(spark, data_dir))


def depth_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells per depth band, including empty bands."""
    return analysis.depth_band_counts(_read_mart(spark, data_dir))


def yield_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yield by depth band and source type, including empty combinations."""
    return analysis.yield_heatmap(_read_mart(spark, data_dir))


def depth_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth quartiles, whiskers and outlier counts per source type."""
    mart = _read_mart(spark, data_dir)
    return analysis.depth_box_stats(mart, analysis.depth_fences(mart))


def approx_depth_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute depth box plot statistics from approximate quartiles for source types with depths."""
    mart = _read_mart(spark, data_dir)
    fences = analysis.depth_fences(mart, approximate=True)
    return analysis.depth_box_stats(mart, fences).filter("n > 0")


def depth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wells whose depth is an outlier for their source type."""
    mart = _read_mart(spark, data_dir)
    return analysis.depth_outliers(mart, analysis.depth_fences(mart))


def depth_outlier_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source type's depth range after iteratively removing all outliers."""
    return analysis.depth_ranges_without_outliers(_read_mart(spark, data_dir))


def depth_yield_trimmed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depth-yield scatter points, trimmed at the 95th percentile of each measure."""
    mart = _read_mart(spark, data_dir)
    return analysis.trimmed_points(mart, analysis.compute_trim_thresholds(mart))


def _pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = _read_mart(spark, data_dir)
    return analysis.pair_statistics(mart, analysis.compute_trim_thresholds(mart))


def depth_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the depth-yield correlation before and after trimming."""
    return analysis.depth_yield_correlation(_pair_statistics(spark, data_dir))


def depth_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress yield on depth over the trimmed pairs and evaluate the trend line at 100 depths."""
    return analysis.depth_yield_trend(_pair_statistics(spark, data_dir))


def approx_trimmed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield-on-depth linear fit and correlation, trimmed at approximate 95th percentiles."""
    mart = _read_mart(spark, data_dir)
    return analysis.trimmed_fit(
        mart, analysis.compute_trim_thresholds(mart, approximate=True)
    )


def county_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-county statistics, showing how much zero-filled missing values lower the means."""
    return analysis.county_profile(_read_mart(spark, data_dir))


def drilling_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new well counts, growth and mean depth per county and drilling year."""
    return analysis.drilling_by_year(_read_mart(spark, data_dir))


def estimate_well_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-well yield estimates and the model's holdout error, and return the estimates."""
    return publish_yield_estimates(
        _read_mart(spark, data_dir), create_empty_warehouse(spark)
    ).read("estimates")
