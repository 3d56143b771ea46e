"""Jobs that span layers or datasets: the scheduled ETL run, its steps and cross-dataset checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.plans import dimensional, etl, quality, refresh
from cistern.plans.bi import publish_bi_report
from cistern.plans.indicators.mart import load_indicator_mart
from cistern.plans.wells.mart import load_well_mart
from cistern.plans.wells.staging import read_documents, stage_all_wells, stage_wells
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_for_parsing, read_table
from cistern.sources.warehouse import Warehouse


def wells_pages_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the landed well pages, then return the mart with each row's load outcome."""
    warehouse = create_empty_warehouse(spark)
    pages = read_for_parsing(spark, data_dir, "well_pages")
    staging_table = stage_wells(
        pages, read_table(spark, data_dir, "well_feeds"), warehouse
    )
    initial = read_table(spark, data_dir, "well_mart")
    return (
        load_well_mart(read_documents(staging_table), warehouse, initial)
        .rows()
        .drop("record_seq")
    )


def geojson_wells_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load XML, JSON and GeoJSON wells and return the mart with each written row's feed and format."""
    warehouse = create_empty_warehouse(spark)
    pages = read_for_parsing(spark, data_dir, "well_pages")
    staging_tables = stage_all_wells(
        pages, read_table(spark, data_dir, "well_feeds"), warehouse
    )
    initial = read_table(spark, data_dir, "well_mart")
    origins = warehouse.log("well_origins")
    load_result = load_well_mart(
        read_documents(*staging_tables), warehouse, initial, origins=origins
    )
    wells = load_result.rows().drop("record_seq")
    with_lineage = wells.join(origins.read(), "well_id", "left")
    return with_lineage.select(*wells.columns, "ingest_seq.feed", "ingest_seq.format")


def _get_layer_steps(run: etl.RunResult, layer: str, *count_columns: str) -> DataFrame:
    status = F.when(F.col("status") == etl.OK, etl.OK).otherwise(etl.FAILED)
    return run.log.filter(F.col("layer") == layer).select(
        "dataset", status.alias("status"), *count_columns
    )


def run_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three datasets and return the status and row counts of each."""
    run = etl.run_etl(data_dir, create_empty_warehouse(spark), etl.STAGING)
    return _get_layer_steps(run, etl.STAGING, "input_rows", "staged_rows")


def run_mart_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three datasets, load their marts and return the status and row counts of each."""
    run = etl.run_layers(
        data_dir, create_empty_warehouse(spark), [etl.STAGING, etl.MART]
    )
    return _get_layer_steps(
        run, etl.MART, "staged_rows", "valid_rows", "inserted", "mart_rows"
    )


def run_full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers, from landed data to the BI report, and return the headline figures."""
    warehouse = create_empty_warehouse(spark)
    etl.run_etl(data_dir, warehouse).raise_if_failed()
    return warehouse.report("bi").read("headline_figures")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers, load pending records into the same marts and return the updated figures."""
    warehouse = create_empty_warehouse(spark)
    etl.run_etl(data_dir, warehouse).raise_if_failed()
    pending_table_names = ("well_loads", "vehicle_changes", "indicator_values")
    tables = (read_table(spark, data_dir, name) for name in pending_table_names)
    return refresh.refresh_warehouse(*tables, warehouse)


def _prepare_marts(
    data_dir: str, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame, DataFrame]:
    spark = warehouse.spark
    load_result = load_indicator_mart(
        read_table(spark, data_dir, "indicator_values"), warehouse
    )
    wells = read_table(spark, data_dir, "well_mart")
    return wells, read_table(spark, data_dir, "vehicle_mart"), load_result.target.read()


def bi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the BI report from the input marts and observations and return its headline figures."""
    warehouse = create_empty_warehouse(spark)
    return publish_bi_report(*_prepare_marts(data_dir, warehouse), warehouse).read(
        "headline_figures"
    )


def dimensional_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish wells, vehicles and indicators as a star schema and return its table catalog."""
    warehouse = create_empty_warehouse(spark)
    star_schema = dimensional.publish_dimensional_mart(
        *_prepare_marts(data_dir, warehouse), warehouse
    )
    return dimensional.build_table_catalog(star_schema)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the well and vehicle marts, returning row and unmatched key counts."""
    table_names = ("well_mart", "vehicle_changes", "vehicle_mart")
    docs = read_for_parsing(spark, data_dir, "well_docs")
    return quality.reconcile_layers(
        docs, *(read_table(spark, data_dir, name) for name in table_names)
    )


def quality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of staged rows that pass validation, per dataset and overall."""
    table_names = ("vehicle_changes", "indicator_values")
    docs = read_for_parsing(spark, data_dir, "well_docs")
    return quality.quality_rate(
        docs, *(read_table(spark, data_dir, name) for name in table_names)
    )
