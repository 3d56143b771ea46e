"""Well mart queries: loading a copy of the mart and verifying its contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.plans.wells import mart, schedule, verify
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_for_parsing, read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "well_loads")


def _read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "well_mart")


def load_well_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert the staged documents, then return the mart with each row's outcome."""
    docs = read_for_parsing(spark, data_dir, "well_docs")
    result = mart.load_well_mart(
        docs, create_empty_warehouse(spark), _read_mart(spark, data_dir)
    )
    return result.rows().drop("record_seq")


def conform_well_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast pending records to the mart schema, quarantining those that fail validation."""
    validated = mart.validate_records(_read_records(spark, data_dir))
    mart.quarantine_records(validated, create_empty_warehouse(spark))
    return mart.conform_records(validated).distinct()


def upsert_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending records in one batch and return the mart with each row's outcome."""
    records = _read_records(spark, data_dir)
    initial_mart = _read_mart(spark, data_dir)
    return (
        mart.upsert_wells(records, create_empty_warehouse(spark), initial_mart)
        .rows()
        .drop("record_seq")
    )


def well_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which stored values the pending records would change or erase, without loading them."""
    return mart.preview_changes(
        _read_records(spark, data_dir), _read_mart(spark, data_dir)
    )


def scheduled_well_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the weekly batches of pending records sequentially and return the load log."""
    records = _read_records(spark, data_dir)
    initial_mart = _read_mart(spark, data_dir)
    return schedule.apply_scheduled_loads(
        records, create_empty_warehouse(spark), initial_mart
    )


def verify_well_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the verification report and return counts overall and by county, type and category."""
    report = verify.publish_verification(
        _read_mart(spark, data_dir), create_empty_warehouse(spark)
    )
    return report.read("counts")


def well_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each validation rule in the mart and in the pending records."""
    mart_violations, pending_violations = (
        verify.record_violations(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("well_mart", "well_loads")
    )
    return mart_violations.union(pending_violations)


def mart_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's mean completeness and its yield, depth and location data coverage."""
    return verify.quality_summary(_read_mart(spark, data_dir))


def most_complete_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 wells by completeness score."""
    return verify.most_complete_wells(_read_mart(spark, data_dir))
