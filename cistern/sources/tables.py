"""Schemas and batch and streaming readers for the input tables."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cistern.operators.cleaning import conform_schema
from cistern.sources import files

SCHEMAS = {
    "well_feeds": """
        feed string, source string, source_url string, started_at timestamp,
        declared_count bigint""",
    "well_pages": """
        page_id bigint, feed string, format string, page_offset bigint, page_size int,
        landed_at timestamp, body string""",
    "well_docs": """
        ingest_seq bigint, feed string, attrs string, geometry string, fetched_at timestamp,
        source string, source_url string""",
    "well_loads": """
        record_seq bigint, run_at timestamp_ntz, well_id string, source_name string,
        source_type string, county string, townland string, hole_depth_m double,
        depth_to_bedrock_m double, drill_year int, yield_m3_day double, yield_category string,
        abstraction_purpose string, coord_x double, coord_y double, location_accuracy string,
        data_completeness_score int, has_yield_data boolean, has_depth_data boolean,
        has_location_data boolean""",
    "well_mart": """
        id bigint, well_id string, source_name string, source_type string, county string,
        townland string, hole_depth_m decimal(8,2), depth_to_bedrock_m decimal(8,2),
        drill_year int, yield_m3_day decimal(10,2), yield_category string,
        abstraction_purpose string, coord_x decimal(12,4), coord_y decimal(12,4),
        location_accuracy string, data_completeness_score int, has_yield_data boolean,
        has_depth_data boolean, has_location_data boolean, processed_at timestamp_ntz""",
    "well_extracts": """
        well_id string, county string, source_type string, hole_depth_m string,
        yield_m3_day string, data_completeness_score string, latitude double, longitude double""",
    "vehicle_csv_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "vehicle_files": "file_id bigint, landed_at timestamp, body string",
    "vehicle_changes": """
        change_id bigint, vehicle_id string, make string, model string, ev_type string,
        county string, model_year int, electric_range double, modified_at timestamp,
        staged_at timestamp""",
    "vehicle_mart": """
        vehicle_id string, make string, model string, ev_type string, county string,
        model_year int, electric_range double, modified_at timestamp""",
    "indicator_pages": """
        response_id bigint, request_id bigint, page_no int, fetched_at timestamp, body string""",
    "indicator_values": """
        obs_id bigint, country string, indicator string, year int, value double,
        fetched_at timestamp""",
}

# Tables that are far more expensive to parse than to read, mapped to their unique key column.
_PARSED_TABLES = {
    "well_pages": "page_id",
    "well_docs": "ingest_seq",
    "vehicle_csv_lines": "line_id",
    "indicator_pages": "response_id",
}
_BYTES_PER_SPLIT = 128 << 20


def schema_of(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw text table from ``path`` and apply :func:`repartition_if_small`."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[name]).parquet(path), _PARSED_TABLES[name]
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with schema inference, for jobs that adapt to the available columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table with :func:`read_table`, or return ``None`` if it does not exist."""
    table_exists = files.exists(spark, table_path(data_dir, name))
    return read_table(spark, data_dir, name) if table_exists else None


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table from ``data_dir`` and apply :func:`repartition_if_small`."""
    return read_raw_table(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so match a single file by glob.
        path = table_path(data_dir, f"{{{name}}}")
    stream_df = spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
    if name in _PARSED_TABLES and _has_too_few_splits(
        read_table(spark, data_dir, name)
    ):
        return stream_df.repartition(
            spark.sparkContext.defaultParallelism, _PARSED_TABLES[name]
        )
    return stream_df


def repartition_if_small(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition to the default parallelism if the input is too small for one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_column) if _has_too_few_splits(df) else df
    )


def _has_too_few_splits(df: DataFrame) -> bool:
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < parallelism:
        return False
    total_bytes = sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
    return total_bytes < parallelism * _BYTES_PER_SPLIT


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).where(F.lit(False))


def cast_or_empty(
    spark: SparkSession, df: DataFrame | None, schema: StructType
) -> DataFrame:
    """Cast ``df`` to ``schema``, or return an empty DataFrame with that schema for ``None``."""
    return create_empty_df(spark, schema) if df is None else conform_schema(df, schema)


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, such as a run log. Keys not in the schema are ignored."""
    spark_schema = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, spark_schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
