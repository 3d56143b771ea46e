"""Tests for physical plan properties that the jobs need to scale to large, skewed data."""

import re
from unittest import mock

import pytest

from cistern.operators.merge import MergeRule, get_changed_rows
from cistern.plans.indicators.staging import parse_indicator_responses
from cistern.plans.vehicles.staging import parse_lines
from cistern.plans.wells import analysis, transform
from cistern.plans.wells.report import publish_well_report
from cistern.plans.wells.staging import stage_wells
from cistern.plans.wells.verify import mart_counts
from cistern.queries import vehicles, well_analysis, well_cleaning, well_mart
from cistern.sources.tables import read_table
from cistern.sources.warehouse import Table
from cistern.sources.workspace import checkpoint
from tests.support.compare import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_tables_were_large(configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_transform_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    spark, small_dir
):
    docs = read_table(spark, small_dir, "well_docs")
    plan = get_physical_plan(transform.to_records(transform.get_first_documents(docs)))
    assert get_scanned_columns(plan) == [{"ingest_seq", "attrs", "geometry"}]
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )


@pytest.mark.parametrize(
    "query",
    [
        well_cleaning.build_well_records,
        well_cleaning.dedup_first_well,
        well_cleaning.transform_stats,
        well_cleaning.feed_quality,
        well_cleaning.duplicate_well_audit,
        well_cleaning.top_counties_from_staging,
    ],
)
def test_documents_are_parsed_once_in_jvm(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert plan.count("regexp_replace(attrs") == 1
    assert not re.search("Python|Arrow|Join", plan)


def test_codegen_methods_stay_under_jit_size_limit(spark, small_dir):
    for parsed in (
        transform.clean_and_validate(read_table(spark, small_dir, "well_docs")),
        parse_indicator_responses(read_table(spark, small_dir, "indicator_pages")),
        parse_lines(read_table(spark, small_dir, "vehicle_csv_lines")),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(parsed, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_exact_quantiles_scan_mart_once(spark, small_dir, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    assert (
        len(
            get_scanned_columns(
                get_physical_plan(well_analysis.distribution_stats(spark, small_dir))
            )
        )
        == 1
    )


def test_documents_are_not_joined_on_well_id(spark, small_dir):
    docs = read_table(spark, small_dir, "well_docs")
    plan = get_physical_plan(
        transform.get_rejected_documents(docs, transform.get_first_documents(docs))
    )
    assert re.findall(r"Join \[(\w+)#", plan) == ["ingest_seq"]


def test_raw_documents_are_filtered_before_shuffle(spark, small_dir):
    docs = read_table(spark, small_dir, "well_docs")
    plan = get_physical_plan(
        transform.get_rejected_documents(
            docs, checkpoint(transform.get_first_documents(docs))
        )
    )
    assert re.search(
        r"hashpartitioning\(ingest_seq.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_staging_skips_superseded_pages_and_avoids_document_shuffle(
    spark, hostile_dir, warehouse
):
    pages, feeds = (
        read_table(spark, hostile_dir, name) for name in ("well_pages", "well_feeds")
    )
    original_replace, calls = Table.replace, []

    def spy_replace(table, df):
        parsed_page_count = (
            spark.read.parquet(*df.inputFiles()).select("page_id").distinct().count()
        )
        calls.append(
            (parsed_page_count, "Exchange hashpartitioning" in get_physical_plan(df))
        )
        return original_replace(table, df)

    with mock.patch.object(Table, "replace", spy_replace):
        stage_wells(pages, feeds, warehouse)
    offsets = pages.filter("format <> 'geojson'").select(
        "feed", "format", "page_offset"
    )
    assert calls == [(offsets.distinct().count(), False)] != [(offsets.count(), False)]


def test_report_scans_mart_at_most_eight_times(spark, small_dir, warehouse):
    mart = read_table(spark, small_dir, "well_mart")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    publish_well_report(mart.mapInArrow(count_rows, mart.schema), warehouse)
    assert rows_read.value <= 8 * mart.count()


def test_verification_counts_share_one_scan(spark, small_dir, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    assert (
        len(
            get_scanned_columns(
                get_physical_plan(
                    mart_counts(read_table(spark, small_dir, "well_mart"))
                )
            )
        )
        == 1
    )


def test_get_changed_rows_scans_only_mart_key_columns(spark, small_dir):
    mart = read_table(spark, small_dir, "well_mart")
    source = spark.createDataFrame(mart.limit(3).toArrow(), mart.schema).drop("id")
    plan = get_physical_plan(
        get_changed_rows(mart, source, ["well_id"], MergeRule(surrogate="id"))
    )
    assert set().union(*get_scanned_columns(plan)) == {"id", "well_id"}


@pytest.mark.parametrize(
    "query, columns",
    [
        (well_analysis.top_counties, {"county"}),
        (well_analysis.depth_band_counts, {"hole_depth_m"}),
        (well_analysis.category_shares, {"source_type", "yield_category"}),
        (well_analysis.yield_heatmap, {"source_type", "hole_depth_m", "yield_m3_day"}),
        (vehicles.vehicle_adoption_growth, {"model_year"}),
    ],
)
def test_query_uses_one_scan_with_column_pruning(spark, small_dir, query, columns):
    assert get_scanned_columns(get_physical_plan(query(spark, small_dir))) == [columns]


def test_top_k_avoids_full_sort(spark, small_dir):
    plan = get_physical_plan(well_mart.most_complete_wells(spark, small_dir))
    assert (
        "TakeOrderedAndProject" in plan and "PushedFilters: [IsNotNull(county)]" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        well_analysis.distribution_stats,
        well_analysis.depth_histogram,
        well_analysis.yield_trimmed_histogram,
        well_analysis.depth_yield_correlation,
        vehicles.vehicle_late_changes,
    ],
)
def test_statistics_avoid_cross_joins_and_unbounded_aggregation_buffers(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(r"Cartesian|NestedLoop|percentile\(|collect_", plan)


def test_outlier_detection_does_not_shuffle_mart(spark, small_dir):
    mart = read_table(spark, small_dir, "well_mart")
    plan = get_physical_plan(analysis.depth_outliers(mart, analysis.depth_fences(mart)))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
