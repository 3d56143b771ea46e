"""Electric vehicle queries: staging, loading a copy of the mart, and trends by model year."""

from pyspark.sql import DataFrame, SparkSession

from cistern.plans.vehicles import analysis, mart, staging
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_for_parsing, read_table


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_changes")


def _read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_mart")


def stage_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the registration files and return staged rows plus quarantined lines as ``corrupt``."""
    warehouse = create_empty_warehouse(spark)
    staging.stage_vehicles(
        read_for_parsing(spark, data_dir, "vehicle_csv_lines"), warehouse
    )
    return staging.read_staged_and_corrupt_rows(warehouse)


def load_vehicle_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each vehicle's latest valid change and return the mart with each row's outcome."""
    changes = _read_changes(spark, data_dir)
    initial_mart = _read_mart(spark, data_dir)
    return (
        mart.load_vehicle_mart(changes, create_empty_warehouse(spark), initial_mart)
        .rows()
        .drop("change_id")
    )


def load_vehicles_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes since the high-water mark and return the mart with each row's outcome."""
    changes = _read_changes(spark, data_dir)
    initial_mart = _read_mart(spark, data_dir)
    return (
        mart.incremental_load(changes, create_empty_warehouse(spark), initial_mart)
        .rows()
        .drop("change_id")
    )


def vehicle_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with late-arriving changes that the incremental load misses."""
    return mart.find_late_changes(
        _read_changes(spark, data_dir), _read_mart(spark, data_dir)
    )


def vehicle_adoption_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per model year, with year-over-year growth and growth since 2018."""
    return analysis.adoption_growth(_read_mart(spark, data_dir))


def vehicle_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean electric range per model year, including and excluding unrated vehicles."""
    return analysis.range_by_year(_read_mart(spark, data_dir))
