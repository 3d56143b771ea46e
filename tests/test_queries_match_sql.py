"""Compare each query with its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cistern.queries import (
    indicators,
    indicators_sql,
    overall,
    overall_sql,
    streams,
    streams_sql,
    vehicles,
    vehicles_sql,
    well_analysis,
    well_analysis_sql,
    well_cleaning,
    well_cleaning_sql,
    well_mart,
    well_mart_sql,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    well_cleaning.resolve_aliases: well_cleaning_sql.RESOLVE_ALIASES,
    well_cleaning.clean_text_fields: well_cleaning_sql.CLEAN_TEXT_FIELDS,
    well_cleaning.clean_measures: well_cleaning_sql.CLEAN_MEASURES,
    well_cleaning.drill_years: well_cleaning_sql.DRILL_YEARS,
    well_cleaning.validate_coordinates: well_cleaning_sql.VALIDATE_COORDINATES,
    well_cleaning.dedup_first_well: well_cleaning_sql.DEDUP_FIRST_WELL,
    well_cleaning.completeness_scores: well_cleaning_sql.COMPLETENESS_SCORES,
    well_cleaning.rejected_documents: well_cleaning_sql.REJECTED_DOCUMENTS,
    well_cleaning.build_well_records: well_cleaning_sql.BUILD_WELL_RECORDS,
    well_cleaning.transform_stats: well_cleaning_sql.TRANSFORM_STATS,
    well_cleaning.feed_quality: well_cleaning_sql.FEED_QUALITY,
    well_cleaning.duplicate_well_audit: well_cleaning_sql.DUPLICATE_WELL_AUDIT,
    well_cleaning.top_counties_from_staging: well_cleaning_sql.TOP_COUNTIES_FROM_STAGING,
    well_mart.conform_well_records: well_mart_sql.CONFORM_WELL_RECORDS,
    well_mart.scheduled_well_loads: well_mart_sql.SCHEDULED_WELL_LOADS,
    well_mart.well_load_changes: well_mart_sql.WELL_LOAD_CHANGES,
    well_mart.verify_well_mart: well_mart_sql.VERIFY_WELL_MART,
    well_mart.well_record_violations: well_mart_sql.WELL_RECORD_VIOLATIONS,
    well_mart.mart_quality_summary: well_mart_sql.MART_QUALITY_SUMMARY,
    well_mart.most_complete_wells: well_mart_sql.MOST_COMPLETE_WELLS,
    well_analysis.well_report: well_analysis_sql.WELL_INSIGHTS,
    well_analysis.prepare_analysis_frame: well_analysis_sql.PREPARE_ANALYSIS_FRAME,
    well_analysis.field_availability: well_analysis_sql.FIELD_AVAILABILITY,
    well_analysis.summary_statistics: well_analysis_sql.SUMMARY_STATISTICS,
    well_analysis.top_counties: well_analysis_sql.TOP_COUNTIES,
    well_analysis.category_shares: well_analysis_sql.CATEGORY_SHARES,
    well_analysis.top_counties_by_mean: well_analysis_sql.TOP_COUNTIES_BY_MEAN,
    well_analysis.yield_by_source_type: well_analysis_sql.YIELD_BY_SOURCE_TYPE,
    well_analysis.distribution_stats: well_analysis_sql.DISTRIBUTION_STATS,
    well_analysis.depth_histogram: well_analysis_sql.DEPTH_HISTOGRAM,
    well_analysis.yield_trimmed_histogram: well_analysis_sql.YIELD_TRIMMED_HISTOGRAM,
    well_analysis.completeness_histogram: well_analysis_sql.COMPLETENESS_HISTOGRAM,
    well_analysis.depth_band_counts: well_analysis_sql.DEPTH_BAND_COUNTS,
    well_analysis.yield_heatmap: well_analysis_sql.YIELD_HEATMAP,
    well_analysis.depth_box_stats: well_analysis_sql.DEPTH_BOX_STATS,
    well_analysis.depth_outliers: well_analysis_sql.DEPTH_OUTLIERS,
    well_analysis.depth_outlier_rounds: well_analysis_sql.DEPTH_OUTLIER_ROUNDS,
    well_analysis.depth_yield_trimmed_points: well_analysis_sql.DEPTH_YIELD_TRIMMED_POINTS,
    well_analysis.depth_yield_correlation: well_analysis_sql.DEPTH_YIELD_CORRELATION,
    well_analysis.depth_yield_trend: well_analysis_sql.DEPTH_YIELD_TREND,
    well_analysis.county_profile: well_analysis_sql.COUNTY_PROFILE,
    well_analysis.drilling_by_year: well_analysis_sql.DRILLING_BY_YEAR,
    vehicles.load_vehicle_mart: vehicles_sql.LOAD_VEHICLE_MART,
    vehicles.load_vehicles_incremental: vehicles_sql.LOAD_VEHICLES_INCREMENTAL,
    vehicles.vehicle_late_changes: vehicles_sql.VEHICLE_LATE_CHANGES,
    vehicles.vehicle_adoption_growth: vehicles_sql.VEHICLE_ADOPTION_GROWTH,
    vehicles.vehicle_range_by_year: vehicles_sql.VEHICLE_RANGE_BY_YEAR,
    indicators.load_indicator_mart: indicators_sql.LOAD_INDICATOR_MART,
    indicators.gdp_population_correlation: indicators_sql.GDP_POPULATION_CORRELATION,
    indicators.indicator_correlation_matrix: indicators_sql.INDICATOR_CORRELATION_MATRIX,
    indicators.indicator_growth: indicators_sql.INDICATOR_GROWTH,
    overall.bi_report: overall_sql.HEADLINE_FIGURES,
    overall.reconcile_layers: overall_sql.RECONCILE_LAYERS,
    overall.quality_rate: overall_sql.QUALITY_RATE,
    streams.stream_well_records: well_cleaning_sql.BUILD_WELL_RECORDS,
    streams.stream_daily_quality: streams_sql.DAILY_QUALITY,
    streams.stream_vehicle_changes: streams_sql.CURRENT_VEHICLES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Return a completed comparison future for each selected query.

    Comparisons run concurrently because running them serially would leave most cores idle.
    """

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
