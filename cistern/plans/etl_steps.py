"""Steps and source configuration for the scheduled ETL pipeline."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cistern.operators.validation import valid_rows
from cistern.parallel import run_concurrently
from cistern.plans.bi import VEHICLE_COLUMNS, WELL_COLUMNS, publish_bi_report
from cistern.plans.indicators import mart as indicator_loading
from cistern.plans.indicators import staging as indicator_staging
from cistern.plans.vehicles import mart as vehicle_loading
from cistern.plans.vehicles import staging as vehicle_staging
from cistern.plans.vehicles.deliveries import load_deliveries
from cistern.plans.wells import mart as well_loading
from cistern.plans.wells import staging as well_staging
from cistern.sources import landing
from cistern.sources.keyed import KeyedTable, Load
from cistern.sources.tables import (
    read_raw_table,
    read_optional_table,
    read_table,
    table_path,
)
from cistern.sources.warehouse import NotPublishedError, Table, Warehouse
from cistern.sources.workspace import scratch_table

Counts = dict[str, int]

_MART_FACTORIES = {
    "wells": well_loading.well_mart,
    "vehicles": vehicle_loading.vehicle_mart,
    "indicators": indicator_loading.indicator_mart,
}


@dataclass(frozen=True)
class SourceConfig:
    """Input locations and options for a pipeline run.

    ``input_dir`` contains ``well_feeds`` and, by default, the landed tables. If it also contains
    ``well_mart`` or ``vehicle_mart``, these seed any mart that does not exist yet. ``wells``,
    ``vehicles`` and ``indicators`` override the location of the landed data: a table if the path
    ends in ``.parquet``, otherwise a folder of files (see :mod:`cistern.sources.landing`).

    ``with_geojson`` adds the GeoJSON registers to the wells. With ``incremental_vehicles``, the
    mart layer stages and incrementally loads each new delivery in the vehicle folder, and the
    staging layer skips vehicles.
    """

    input_dir: str
    wells: str | None = None
    vehicles: str | None = None
    indicators: str | None = None
    with_geojson: bool = False
    incremental_vehicles: bool = False

    def __post_init__(self) -> None:
        if self.incremental_vehicles and not _is_folder(self.vehicles):
            raise ValueError("Incremental vehicle loads need a folder of vehicle files")


def stage_wells(sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Stage the well pages."""
    spark = warehouse.spark
    if _is_folder(sources.wells) and not landing.has_listing(spark, sources.wells):
        pages_context = nullcontext(landing.read_page_files(spark, sources.wells))
    else:
        pages_context = _open_landed_table(spark, sources, sources.wells, "well_pages")
    feeds_df = read_table(spark, sources.input_dir, "well_feeds")
    with pages_context as pages_df:
        if sources.with_geojson:
            return _staging_counts(
                pages_df, *well_staging.stage_all_wells(pages_df, feeds_df, warehouse)
            )
        return _staging_counts(
            pages_df, well_staging.stage_wells(pages_df, feeds_df, warehouse)
        )


def stage_vehicles(sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Stage the vehicle registrations. For a folder source, ``input_rows`` is the file count."""
    if _is_folder(sources.vehicles):
        files_df = landing.list_landed_files(
            warehouse.spark, sources.vehicles, vehicle_staging.CSV_GLOB
        )
        staging_table = vehicle_staging.stage_vehicle_files(sources.vehicles, warehouse)
        return _staging_counts(files_df, staging_table)
    with _open_landed_table(
        warehouse.spark, sources, sources.vehicles, "vehicle_csv_lines"
    ) as lines_df:
        return _staging_counts(
            lines_df, vehicle_staging.stage_vehicles(lines_df, warehouse)
        )


def stage_indicators(sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Stage the indicator API responses."""
    with _open_landed_table(
        warehouse.spark, sources, sources.indicators, "indicator_pages"
    ) as responses_df:
        return _staging_counts(
            responses_df, indicator_staging.stage_indicators(responses_df, warehouse)
        )


def load_wells(sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Load the well mart from staging."""
    table_names = ["wells", "geojson_wells"] if sources.with_geojson else ["wells"]
    docs_df = well_staging.read_documents(*map(warehouse.staging, table_names))
    initial_df = read_optional_table(warehouse.spark, sources.input_dir, "well_mart")
    load_result = well_loading.load_well_mart(docs_df, warehouse, initial_df)
    return _mart_counts(
        docs_df,
        load_result,
        lambda: warehouse.log("well_transform").read().first().valid,
    )


def load_vehicles(sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Load the vehicle mart from staging."""
    changes_df = vehicle_staging.to_changes(warehouse.staging("vehicles").read())
    initial_df = read_optional_table(warehouse.spark, sources.input_dir, "vehicle_mart")
    load_result = vehicle_loading.load_vehicle_mart(changes_df, warehouse, initial_df)
    return _mart_counts(
        changes_df,
        load_result,
        valid_rows(vehicle_loading.validate_changes(changes_df)).count,
    )


def load_vehicle_deliveries(sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Stage and load the new deliveries. The log ``vehicle_deliveries`` has the counts of each."""
    initial_df = read_optional_table(warehouse.spark, sources.input_dir, "vehicle_mart")
    load_deliveries(sources.vehicles, warehouse, initial_df)
    return {"mart_rows": read_mart(warehouse, "vehicles").count()}


def load_indicators(_sources: SourceConfig, warehouse: Warehouse) -> Counts:
    """Load the indicator mart from staging."""
    observations_df = indicator_staging.to_observations(
        warehouse.staging("indicators").read()
    )
    load_result = indicator_loading.load_indicator_mart(observations_df, warehouse)
    valid_df = valid_rows(indicator_loading.validate_observations(observations_df))
    return _mart_counts(observations_df, load_result, valid_df.count)


def report(warehouse: Warehouse) -> Counts:
    """Publish the BI report from the three marts."""
    marts = {
        dataset: _get_loaded_mart(warehouse, dataset) for dataset in _MART_FACTORIES
    }
    with (
        marts["wells"].snapshot(WELL_COLUMNS) as wells_df,
        marts["vehicles"].snapshot(VEHICLE_COLUMNS) as vehicles_df,
    ):
        publish_bi_report(wells_df, vehicles_df, marts["indicators"].read(), warehouse)
    return {}


def read_mart(warehouse: Warehouse, dataset: str) -> DataFrame:
    """Read a dataset's mart, raising ``NotPublishedError`` if it has not been loaded."""
    return _get_loaded_mart(warehouse, dataset).read()


def _get_loaded_mart(warehouse: Warehouse, dataset: str) -> KeyedTable:
    mart = _MART_FACTORIES[dataset](warehouse)
    if mart.table.current() is None:
        raise NotPublishedError(f"The mart at {mart.table.path} has not been loaded")
    return mart


def _is_folder(location: str | None) -> bool:
    return location is not None and not location.rstrip("/").endswith(".parquet")


def _open_landed_table(
    spark: SparkSession, sources: SourceConfig, location: str | None, name: str
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields a landed table.

    Folder sources are materialized so that each file is opened only once across repeated reads.
    """
    if _is_folder(location):
        return scratch_table(landing.read_listed_files(spark, location, name))
    path = location or table_path(sources.input_dir, name)
    return nullcontext(read_raw_table(spark, path, name))


def _staging_counts(landed_df: DataFrame, *staging_tables: Table) -> Counts:
    count_actions = (table.read().count for table in staging_tables)
    input_count, *staged_counts = run_concurrently(
        landed_df.sparkSession, landed_df.count, *count_actions
    )
    return {"input_rows": input_count, "staged_rows": sum(staged_counts)}


def _mart_counts(
    staged_df: DataFrame, load_result: Load, count_valid: Callable[[], int]
) -> Counts:
    staged_count, valid_count, load_counts = run_concurrently(
        staged_df.sparkSession, staged_df.count, count_valid, load_result.counts().first
    )
    return {
        "staged_rows": staged_count,
        "valid_rows": valid_count,
        **load_counts.asDict(),
    }
