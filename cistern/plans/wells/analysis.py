"""Aggregations and statistics for the charts in the well report.

``wells`` is either the mart or a frequency table of it with the required columns. Functions on
depth-yield pairs or individual wells need the row-level mart. The mart stores missing measures
as 0, and those zeros are included unless a function states otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions import regression
from cistern.functions.bands import cut_bins
from cistern.functions.numbers import coerce_number, is_finite, nan_to_null
from cistern.functions.sharing import as_scalar_struct
from cistern.operators import boxplot, profiling, quantiles, ranking, trends
from cistern.operators.cleaning import drop_missing
from cistern.operators.histogram import band_counts, histogram, pivot_mean
from cistern.operators.tally import (
    WEIGHT,
    count_rows,
    mean,
    mean_from_sum,
    unpivot_columns,
    count_combinations,
    total,
)
from cistern.plans.wells import rules
from cistern.sources.workspace import checkpoint

DEPTH = "hole_depth_m"
YIELD = "yield_m3_day"
SCORE = "data_completeness_score"
COUNTY = "county"
TYPE = "source_type"
CATEGORY = "yield_category"

# Charts exclude values above this quantile so that outliers do not dominate the axis scale.
TRIM_QUANTILE = 0.95
# Report a correlation only when there are more than ten pairs.
MIN_CORRELATION_PAIRS = 11

IMPORTANT_FIELDS = ("well_id", COUNTY, TYPE, "depth_m", YIELD, "latitude", "longitude")
MEAN_ALIASES = {
    DEPTH: "avg_depth_m",
    YIELD: "avg_yield_m3_day",
    SCORE: "avg_completeness",
}

_MEASURE_RENAMES = {DEPTH: "depth_m", SCORE: "completeness_score"}
_SUMMARY_QUANTILES = {"median": 0.5, "p95": 0.95}
_STATISTICS = ("mean", "minimum", "median", "p95", "maximum")


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def normalize_extract(extract: DataFrame) -> DataFrame:
    """Rename an extract's measures, coerce them to numbers and add any missing band columns."""
    df = extract.withColumnsRenamed(_MEASURE_RENAMES)
    dtypes = dict(df.dtypes)
    df = df.withColumns(
        {
            name: (
                coerce_number(F.col(name))
                if dtypes[name] == "string"
                else nan_to_null(_as_double(name))
            )
            for name in (
                "depth_m",
                YIELD,
                "completeness_score",
                "latitude",
                "longitude",
            )
            if name in dtypes
        }
    )
    band_specs = {
        "depth_category": ("depth_m", rules.DEPTH_BANDS),
        CATEGORY: (YIELD, rules.YIELD_BANDS),
    }
    return df.withColumns(
        {
            name: cut_bins(F.col(measure), bands)
            for name, (measure, bands) in band_specs.items()
            if measure in dtypes and name not in dtypes
        }
    )


def conform_extract_to_mart(extract: DataFrame) -> DataFrame:
    """Conform an extract to the report's input schema, replacing infinite measures with null."""
    df = normalize_extract(extract).withColumnsRenamed(
        {new: old for old, new in _MEASURE_RENAMES.items()}
    )
    measures = [name for name in (DEPTH, YIELD, SCORE) if name in df.columns]
    finite_measures = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in measures
    }
    return df.withColumns(finite_measures)


def field_availability(extract: DataFrame) -> DataFrame:
    """Return the fill rate of each important field in an extract or the mart."""
    return profiling.field_availability(normalize_extract(extract), IMPORTANT_FIELDS)


def summary_statistics(mart: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Missing columns give 0 for counts and null for means.

    Pre-aggregating by county and type reduces the input of both distinct counts to a few
    hundred rows.
    """
    count_aliases = {COUNTY: "unique_counties", TYPE: "unique_source_types"}
    missing_columns = [
        name for name in (*count_aliases, *MEAN_ALIASES) if name not in mart.columns
    ]
    wells = mart.withColumns(
        {name: F.lit(None).cast("int") for name in missing_columns}
    )
    grouped_df = wells.groupBy(*count_aliases).agg(
        count_rows(wells).alias(WEIGHT),
        *(total(wells, F.col(name)).alias(f"sum_{name}") for name in MEAN_ALIASES),
        *(
            count_rows(wells, F.isnotnull(name)).alias(f"n_{name}")
            for name in MEAN_ALIASES
        ),
    )
    return grouped_df.agg(
        count_rows(grouped_df).alias("total_records"),
        *(F.count_distinct(name).alias(alias) for name, alias in count_aliases.items()),
        *(
            mean_from_sum(wells, name, F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
                alias
            )
            for name, alias in MEAN_ALIASES.items()
        ),
    )


def top_counties(wells: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` counties by well count."""
    return ranking.top_k_by_count(wells, COUNTY, k).withColumnRenamed("n", "wells")


def category_shares(
    wells: DataFrame, dimensions: Sequence[str] = (TYPE, CATEGORY)
) -> DataFrame:
    """Return the count, share and rank of each source type and yield category."""
    return ranking.category_share(wells, dimensions).select(
        "dimension", "label", F.col("n").alias("wells"), "share_pct", "rank"
    )


def top_counties_by_mean(
    wells: DataFrame, measures: Sequence[str] = (DEPTH, YIELD), k: int = 10
) -> DataFrame:
    """Return the top ``k`` counties by the mean of each measure (depth and yield by default)."""
    top_df = ranking.top_k_by_mean(wells, COUNTY, measures, k)
    return top_df.select("measure", "rank", COUNTY, "n", "mean")


def yield_by_source_type(wells: DataFrame) -> DataFrame:
    """Return the mean yield per source type, ranked in ascending order."""
    means_df = ranking.group_mean(wells, TYPE, [YIELD])
    ranked_df = ranking.with_rank(
        means_df, [F.asc_nulls_last("mean"), F.asc(TYPE)], by=["measure"]
    )
    return ranked_df.select(TYPE, "n", F.col("mean").alias("mean_yield"), "rank")


def distribution_stats(wells: DataFrame) -> DataFrame:
    """Compute the exact mean, min, max, median and 95th percentile of each available measure."""
    measures = [name for name in (DEPTH, YIELD, SCORE) if name in wells.columns]
    unpivoted_df = unpivot_columns(wells, measures, "measure", "value")
    stats = quantiles.distribution_stats(
        unpivoted_df, "value", _SUMMARY_QUANTILES, by=["measure"]
    )
    measures_df = wells.sparkSession.tvf.explode(F.lit(measures)).toDF("measure")
    return (
        measures_df.join(stats, "measure", "left")
        .fillna({"n": 0})
        .select("measure", "n", *map(_as_double, _STATISTICS))
    )


def approx_county_distributions(mart: DataFrame) -> DataFrame:
    """Compute depth and yield stats per county in one pass, with approximate median and p95."""
    unpivoted_df = unpivot_columns(
        mart, [DEPTH, YIELD], "measure", "value", keep=[COUNTY]
    )
    group_keys = [COUNTY, "measure"]
    stats = quantiles.approx_distribution_stats(
        unpivoted_df, "value", _SUMMARY_QUANTILES, group_keys
    )
    return stats.select(*group_keys, "n", *map(_as_double, _STATISTICS))


def _checkpoint_value_counts(wells: DataFrame, measure: str) -> DataFrame:
    """Checkpoint a measure's value counts so that all histogram passes share one scan."""
    return checkpoint(count_combinations(drop_missing(wells, [measure]), measure))


def overall_mean(df: DataFrame, measure: str) -> Column:
    """Return the mean of a measure as a scalar subquery."""
    return df.agg(mean(df, measure)).scalar()


def _well_histogram(
    df: DataFrame, measure: str, bins: int, **reference_lines: Column
) -> DataFrame:
    return (
        histogram(df, measure, bins)
        .withColumnRenamed("n", "wells")
        .withColumns(reference_lines)
    )


def depth_histogram(wells: DataFrame, bins: int = 50) -> DataFrame:
    """Count wells per depth bin, with the mean and median as reference lines."""
    depth_counts = _checkpoint_value_counts(wells, DEPTH)
    median_df = quantiles.distribution_stats(depth_counts, DEPTH, {"median": 0.5})
    return _well_histogram(
        depth_counts,
        DEPTH,
        bins,
        mean_depth_m=overall_mean(depth_counts, DEPTH),
        median_depth_m=median_df.select(_as_double("median")).scalar(),
    )


def yield_trimmed_histogram(wells: DataFrame, bins: int = 50) -> DataFrame:
    """Count wells per trimmed yield bin, with the trim threshold and the *untrimmed* mean."""
    yield_counts = _checkpoint_value_counts(wells, YIELD)
    threshold = checkpoint(
        quantiles.quantile_thresholds(yield_counts, [YIELD], TRIM_QUANTILE)
    )
    return _well_histogram(
        quantiles.quantile_trim(yield_counts, threshold),
        YIELD,
        bins,
        yield_cut=threshold.scalar().cast("double"),
        mean_yield=overall_mean(yield_counts, YIELD),
    )


def completeness_histogram(wells: DataFrame, bins: int = 20) -> DataFrame:
    """Count wells per completeness score bin, with the mean score as a reference line."""
    score_counts = _checkpoint_value_counts(wells, SCORE)
    return _well_histogram(
        score_counts, SCORE, bins, mean_score=overall_mean(score_counts, SCORE)
    )


def depth_band_counts(wells: DataFrame) -> DataFrame:
    """Count wells per depth band. A depth of 0 falls outside all bands."""
    counts = band_counts(wells, DEPTH, rules.DEPTH_BANDS)
    return counts.withColumnsRenamed({"band": "depth_category", "n": "wells"})


def yield_heatmap(wells: DataFrame) -> DataFrame:
    """Return the mean yield for each depth band and source type present in the data."""
    heatmap_df = pivot_mean(wells, DEPTH, rules.DEPTH_BANDS, TYPE, YIELD)
    return heatmap_df.withColumnsRenamed(
        {"band": "depth_category", "n": "wells", "mean": "mean_yield"}
    )


def depth_fences(wells: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute depth quartiles and outlier fences per source type."""
    return boxplot.box_fences(wells, TYPE, DEPTH, approximate)


def depth_box_stats(wells: DataFrame, fences: DataFrame) -> DataFrame:
    """Compute depth box plot statistics per source type."""
    return boxplot.box_stats(
        count_combinations(wells, TYPE, DEPTH), TYPE, DEPTH, fences
    )


def depth_outliers(mart: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the wells whose depth is an outlier for their source type."""
    return boxplot.find_outliers(
        mart.select("well_id", TYPE, DEPTH), TYPE, DEPTH, fences, "well_id"
    )


def depth_ranges_without_outliers(wells: DataFrame) -> DataFrame:
    """Summarize positive depths per source type after iteratively removing all outliers."""
    trimmed_stats = boxplot.trim_outliers_iteratively(
        wells.filter(F.col(DEPTH) > 0), TYPE, DEPTH
    )
    return trimmed_stats.withColumnsRenamed(
        {
            "n": "wells",
            "minimum": "min_depth_m",
            "maximum": "max_depth_m",
            "mean": "mean_depth_m",
        }
    )


def compute_trim_thresholds(mart: DataFrame, approximate: bool = False) -> DataFrame:
    """Return one row with the upper depth and yield thresholds for the scatter plot.

    The result is checkpointed so that all consumers see the same values, even when approximate.
    """
    return checkpoint(
        quantiles.quantile_thresholds(mart, [DEPTH, YIELD], TRIM_QUANTILE, approximate)
    )


def trimmed_points(mart: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return all yield vs. depth scatter plot points within the trim thresholds."""
    return quantiles.quantile_trim(mart, thresholds).select(
        "well_id", _as_double(DEPTH).alias("depth_m"), _as_double(YIELD)
    )


def _depth_yield_pairs(mart: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return wells with both measures. ``trimmed_depth`` is null above either threshold."""
    trimmed_depth = F.when(quantiles.within_thresholds(thresholds), _as_double(DEPTH))
    return drop_missing(mart, [DEPTH, YIELD]).withColumn("trimmed_depth", trimmed_depth)


def pair_statistics(mart: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute one row for :func:`depth_yield_correlation` and :func:`depth_yield_trend` in one scan."""

    def correlation_struct(scope: str, depth: Column, min_pairs: int = 2) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            regression.pair_count(depth, _as_double(YIELD)).alias("pairs"),
            regression.correlation(depth, _as_double(YIELD), min_pairs).alias("r"),
        )

    scopes = F.array(
        correlation_struct("all", _as_double(DEPTH), MIN_CORRELATION_PAIRS),
        correlation_struct("trimmed", F.col("trimmed_depth")),
    )
    fit_exprs = trends.line_fit(F.col("trimmed_depth"), _as_double(YIELD))
    return _depth_yield_pairs(mart, thresholds).agg(scopes.alias("scopes"), *fit_exprs)


def depth_yield_correlation(pair_stats: DataFrame) -> DataFrame:
    """Return the depth-yield correlation for the ``all`` and ``trimmed`` scopes."""
    return pair_stats.select(F.inline_outer("scopes"))


def depth_yield_trend(pair_stats: DataFrame, num_points: int = 100) -> DataFrame:
    """Return points on the regression line of yield on depth, fitted to the trimmed pairs."""
    trend_df = trends.line_points(pair_stats, num_points)
    return trend_df.withColumnsRenamed({"x": "depth_m", "fitted": "fitted_yield"})


def trimmed_fit(mart: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row with the thresholds and the trimmed pairs' linear fit and correlation."""
    trimmed_pair = (F.col("trimmed_depth"), _as_double(YIELD))
    fit_df = _depth_yield_pairs(mart, thresholds).agg(
        F.count("*").alias("pairs"),
        regression.pair_count(*trimmed_pair).alias("kept"),
        regression.slope(*trimmed_pair, trends.MIN_TREND_PAIRS).alias("slope"),
        regression.intercept(*trimmed_pair, trends.MIN_TREND_PAIRS).alias("intercept"),
        regression.correlation(*trimmed_pair, trends.MIN_TREND_PAIRS).alias("r"),
    )
    threshold_struct = as_scalar_struct(thresholds)
    return fit_df.select(
        "pairs",
        threshold_struct[DEPTH].cast("double").alias("depth_cut"),
        threshold_struct[YIELD].cast("double").alias("yield_cut"),
        *fit_df.columns[1:],
    )


def county_profile(mart: DataFrame) -> DataFrame:
    """Profile each county: well count, top source type, means with and without default zeros."""
    wells = drop_missing(mart, [COUNTY])
    has_depth = F.col(DEPTH) > 0
    has_yield = F.col("has_yield_data")
    measured_pair = (
        F.when(has_depth, _as_double(DEPTH)),
        F.when(has_yield, _as_double(YIELD)),
    )
    profile_df = wells.groupBy(COUNTY).agg(
        F.count("*").alias("wells"),
        mean(wells, DEPTH).alias("mean_depth_m"),
        mean(wells, YIELD).alias("mean_yield"),
        mean(wells, DEPTH, has_depth).alias("measured_depth_m"),
        mean(wells, YIELD, has_yield).alias("measured_yield"),
        regression.pair_count(*measured_pair).alias("pairs"),
        regression.correlation(*measured_pair, MIN_CORRELATION_PAIRS).alias("r"),
        regression.slope(*measured_pair, MIN_CORRELATION_PAIRS).alias("slope"),
    )
    dominant_types = ranking.dominant_category(wells, TYPE, by=[COUNTY])
    return profile_df.join(dominant_types, COUNTY, "left").select(
        COUNTY, "wells", F.col(TYPE).alias("dominant_type"), *profile_df.columns[2:]
    )


def drilling_by_year(mart: DataFrame) -> DataFrame:
    """Return new wells, running total, growth and mean measured depth per county and year."""
    yearly_df = (
        drop_missing(mart, [COUNTY, "drill_year"])
        .groupBy(COUNTY, "drill_year")
        .agg(
            F.count("*").alias("wells"),
            mean(mart, DEPTH, F.col(DEPTH) > 0).alias("mean_depth_m"),
        )
    )
    return trends.period_growth(yearly_df, "drill_year", "wells", by=[COUNTY]).select(
        COUNTY,
        "drill_year",
        "wells",
        trends.running_total(F.col("wells"), "drill_year", by=[COUNTY]).alias(
            "wells_to_date"
        ),
        "growth_pct",
        "mean_depth_m",
    )
