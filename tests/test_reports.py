import numpy as np
import pytest
from pyspark.sql import functions as F

from cistern.plans import dimensional
from cistern.plans.bi import publish_bi_report
from cistern.plans.indicators.mart import TIE_BREAKERS, get_latest_observations
from cistern.plans.wells import analysis
from cistern.plans.wells.report import publish_well_report
from cistern.queries import overall, vehicles_sql, well_analysis
from cistern.queries import well_analysis_sql as sql
from cistern.sources.tables import read_table, table_path
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
)

SQL_BY_PANEL = {
    ("summary_statistics",): sql.SUMMARY_STATISTICS,
    ("distribution_stats",): sql.DISTRIBUTION_STATS,
    ("top_counties",): sql.TOP_COUNTIES,
    ("source_type_shares", "yield_category_shares"): sql.CATEGORY_SHARES,
    ("depth_histogram",): sql.DEPTH_HISTOGRAM,
    ("depth_box_stats",): sql.DEPTH_BOX_STATS,
    ("depth_outliers",): sql.DEPTH_OUTLIERS,
    ("depth_band_counts",): sql.DEPTH_BAND_COUNTS,
    ("top_counties_by_depth", "top_counties_by_yield"): sql.TOP_COUNTIES_BY_MEAN,
    ("yield_trimmed_histogram",): sql.YIELD_TRIMMED_HISTOGRAM,
    ("yield_by_source_type",): sql.YIELD_BY_SOURCE_TYPE,
    ("depth_yield_trimmed_points",): sql.DEPTH_YIELD_TRIMMED_POINTS,
    ("depth_yield_trend",): sql.DEPTH_YIELD_TREND,
    ("depth_yield_correlation",): sql.DEPTH_YIELD_CORRELATION,
    ("yield_heatmap",): sql.YIELD_HEATMAP,
    ("completeness_histogram",): sql.COMPLETENESS_HISTOGRAM,
    ("insights",): sql.WELL_INSIGHTS,
}


@pytest.fixture
def marts(spark, hostile_dir):
    return {
        "wells": read_table(spark, hostile_dir, "well_mart"),
        "vehicles": read_table(spark, hostile_dir, "vehicle_mart"),
        "indicators": get_latest_observations(
            read_table(spark, hostile_dir, "indicator_values")
        ),
    }


def test_published_tables_match_sql(marts, warehouse, hostile_dir):
    report = publish_bi_report(*marts.values(), warehouse)
    for names, expected in SQL_BY_PANEL.items():
        first, *others = (report.read(f"wells/{name}") for name in names)
        assert_matches_sql(
            first.union(*others) if others else first, expected, hostile_dir
        )
    fields = {row.field for row in report.read("wells/field_availability").collect()}
    assert fields == {"well_id", "county", "source_type", "depth_m", "yield_m3_day"}
    growth = report.read("vehicles/adoption_growth")
    ranges = report.read("vehicles/range_by_year")
    assert_matches_sql(growth, vehicles_sql.VEHICLE_ADOPTION_GROWTH, hostile_dir)
    assert_matches_sql(ranges, vehicles_sql.VEHICLE_RANGE_BY_YEAR, hostile_dir)


def test_report_skips_tables_with_missing_columns(marts, warehouse):
    report = publish_well_report(
        marts["wells"].select("well_id", "hole_depth_m"), warehouse
    )
    assert set(report.names()) == {
        "summary_statistics",
        "distribution_stats",
        "depth_histogram",
        "depth_band_counts",
        "field_availability",
        "insights",
    }
    summary = report.read("summary_statistics").first()
    assert (summary.unique_counties, summary.avg_yield_m3_day) == (0, None)
    assert collect_sorted_tuples(report.read("insights").select("line_no")) == [
        (1,),
        (4,),
    ]


@pytest.mark.parametrize(
    "wells, last",
    [
        (10, "Average yield: 2.0 m³/day"),
        (1100, "Depth-Yield correlation: nan (negative)"),
    ],
)
def test_insight_text(spark, warehouse, wells, last):
    mart = spark.range(wells).select(
        F.lit(0).alias("hole_depth_m"), F.lit(2).alias("yield_m3_day")
    )
    insights = dict(
        collect_sorted_tuples(publish_well_report(mart, warehouse).read("insights"))
    )
    assert insights[1] == f"Dataset contains {wells:,} groundwater source records"
    assert insights[max(insights)] == last and 4 not in insights


def test_extract_insights_match_sql(spark, small_dir):
    insights = well_analysis.extract_report(spark, small_dir)
    assert_matches_sql(insights, sql.EXTRACT_INSIGHTS, small_dir)


def test_extract_report_tables_match_pandas(spark, hostile_dir, warehouse):
    extract = read_table(spark, hostile_dir, "well_extracts")
    report = publish_well_report(analysis.conform_extract_to_mart(extract), warehouse)
    prepared = run_sql(sql.PREPARE_ANALYSIS_FRAME, hostile_dir).to_pandas()
    measures = prepared[["depth_m", "yield_m3_day"]].replace([np.inf, -np.inf], np.nan)

    pairs = measures.dropna()
    trimmed = pairs[(pairs <= pairs.quantile(0.95)).all(axis=1)]
    scopes = {"all": pairs, "trimmed": trimmed}
    expected = [
        (scope, len(pdf), pdf.corr().iloc[0, 1]) for scope, pdf in scopes.items()
    ]
    assert_same_rows(report.read("depth_yield_correlation"), expected)
    bins = report.read("depth_histogram").orderBy("bin_no").collect()
    assert [row.wells for row in bins] == list(
        np.histogram(measures.depth_m.dropna(), 50)[0]
    )
    assert bins[0].median_depth_m == measures.depth_m.median()


def test_extract_allows_missing_measures_and_preserves_existing_bands(spark, tmp_path):
    extract = spark.createDataFrame(
        [("12", "given")], "yield_m3_day string, yield_category string"
    )
    extract.write.parquet(table_path(tmp_path, "well_extracts"))
    prepared = well_analysis.prepare_analysis_frame(spark, str(tmp_path)).first()
    assert prepared.asDict() == {"yield_m3_day": 12.0, "yield_category": "given"}
    availability = well_analysis.field_availability(spark, str(tmp_path))
    assert collect_sorted_tuples(availability) == [("yield_m3_day", 1, 100.0, "green")]


def test_growth_when_target_model_year_has_no_vehicles(marts, warehouse):
    marts["vehicles"] = marts["vehicles"].where("model_year <> 2023")
    metrics = publish_bi_report(*marts.values(), warehouse).read("headline_figures")
    values = dict(
        collect_sorted_tuples(metrics.where("dataset = 'vehicles'").drop("dataset"))
    )
    assert (values["growth_pct"], values["mean_range_2023"]) == (-100, None)


def test_star_schema_joins_reconstruct_marts(marts, warehouse):
    star_schema = dimensional.publish_dimensional_mart(*marts.values(), warehouse)
    for name, fact in dimensional.FACTS.items():
        joined = star_schema.read(f"fact_{name}")
        for dimension in fact.dimensions:
            joined = joined.join(
                star_schema.read(f"dim_{dimension}"), f"{dimension}_key"
            )
        mart = marts[name].drop("id", "processed_at", "obs_id", *TIE_BREAKERS)
        mart = mart.withColumnsRenamed({"drill_year": "year", "model_year": "year"})
        assert_same_rows(joined.select(mart.columns), mart)


def test_catalog_lists_all_star_schema_tables(spark, data_dir):
    catalog = overall.dimensional_mart(spark, data_dir)
    row_counts = dict(collect_sorted_tuples(catalog.select("table_name", "row_count")))
    assert len(row_counts) == len(dimensional.FACTS) + len(dimensional.DIMENSIONS)
    assert row_counts["fact_wells"] == read_table(spark, data_dir, "well_mart").count()
