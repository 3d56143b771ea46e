"""Streaming jobs. Each runs until it has processed all available data in its input table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.functions.documents import fields_of
from cistern.plans.vehicles.mart import vehicle_mart
from cistern.plans.wells.mart import well_mart
from cistern.plans.wells.staging import LINEAGE_COLUMNS
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_table, stream_table
from cistern.streaming import vehicles, wells

_BYTES_PER_CORE_AND_BATCH = 256 << 20


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    batch_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE_AND_BATCH
    return stream_table(
        spark, data_dir, table_name, maxBytesPerTrigger=str(batch_bytes)
    )


def stream_stage_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each JSON page's features to staging once and return each document's field names."""
    warehouse = create_empty_warehouse(spark)
    pages = _read_stream(spark, data_dir, "well_pages")
    read_feeds = partial(read_table, spark, data_dir, "well_feeds")
    wells.stage_json_pages(pages, read_feeds, warehouse).awaitTermination()
    return (
        wells.get_streamed_documents_table(warehouse)
        .read()
        .select(
            "ingest_seq.*",
            "feed",
            "page_offset",
            F.array_join(F.sort_array(fields_of(F.col("attrs"))["key"]), ",").alias(
                "field_names"
            ),
            F.isnotnull("geometry").alias("has_geometry"),
            *LINEAGE_COLUMNS,
        )
    )


def stream_well_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and validate incoming documents and return the valid records."""
    warehouse = create_empty_warehouse(spark)
    wells.maintain_well_records(
        _read_stream(spark, data_dir, "well_docs"), warehouse
    ).awaitTermination()
    return wells.read_current_well_records(warehouse)


def stream_well_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into a copy of the well mart and return the result."""
    warehouse = create_empty_warehouse(spark)
    initial = read_table(spark, data_dir, "well_mart")
    records = _read_stream(spark, data_dir, "well_loads")
    wells.upsert_wells(records, warehouse, initial).awaitTermination()
    return well_mart(warehouse, initial).read().drop("record_seq")


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming documents and their data quality issues per feed and fetch date."""
    warehouse = create_empty_warehouse(spark)
    wells.monitor_quality(
        _read_stream(spark, data_dir, "well_docs"), warehouse
    ).awaitTermination()
    return wells.get_daily_quality_table(warehouse).read()


def stream_vehicle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes, including late arrivals, into a copy of the vehicle mart and return the result."""
    warehouse = create_empty_warehouse(spark)
    initial = read_table(spark, data_dir, "vehicle_mart")
    changes = _read_stream(spark, data_dir, "vehicle_changes")
    vehicles.apply_changes(changes, warehouse, initial).awaitTermination()
    return vehicle_mart(warehouse, initial).read().drop("change_id")


def stream_vehicle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine lines from incoming registration files and return the per-file ingestion log."""
    warehouse = create_empty_warehouse(spark)
    lines = _read_stream(spark, data_dir, "vehicle_csv_lines")
    vehicles.ingest_files(lines, warehouse).awaitTermination()
    return vehicles.get_ingestion_log_table(warehouse).read()
