"""Vehicle staging: parse lines from registration CSV files into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.parallel import run_concurrently
from cistern.sources.csv_lines import CORRUPT, SOUND, STATUS_COLUMN, scan_csv
from cistern.sources.landing import FileNames, numbered_lines
from cistern.sources.tables import schema_of
from cistern.sources.warehouse import Table, Warehouse
from cistern.sources.workspace import scratch_table

CSV_GLOB = "*.csv"

_POSITION_COLUMNS = ("line_id", "file_name", "line_no")
_LINE_KEY_COLUMNS = ("file_name", "line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns and a ``status``, keeping raw text only for corrupt lines."""
    corrupt_text = F.when(F.col(STATUS_COLUMN) == CORRUPT, F.col("line_text"))
    return scan_csv(lines, schema_of("vehicle_mart")).withColumn(
        "line_text", corrupt_text
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed registrations with their source file positions."""
    return parsed_df.filter(F.col(STATUS_COLUMN) == SOUND).drop(
        STATUS_COLUMN, "line_text"
    )


def get_corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source file positions."""
    return parsed_df.filter(F.col(STATUS_COLUMN) == CORRUPT).select(
        *_POSITION_COLUMNS, "line_text"
    )


def stage_vehicles(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite staging table ``vehicles`` and quarantine corrupt lines in ``vehicle_lines``."""
    staging_table = warehouse.staging("vehicles")
    quarantine_table = warehouse.quarantine("vehicle_lines")
    with scratch_table(parse_lines(lines)) as parsed_df:
        run_concurrently(
            warehouse.spark,
            lambda: staging_table.replace(get_valid_rows(parsed_df)),
            lambda: quarantine_table.append_new(
                get_corrupt_lines(parsed_df), _LINE_KEY_COLUMNS
            ),
        )
    return staging_table


def stage_vehicle_files(
    folder: str, warehouse: Warehouse, file_names: FileNames | None = None
) -> Table:
    """Run :func:`stage_vehicles` on all CSV files in ``folder``, or only on ``file_names``."""
    with numbered_lines(warehouse.spark, folder, CSV_GLOB, file_names) as lines:
        return stage_vehicles(lines, warehouse)


def read_staged_and_corrupt_rows(warehouse: Warehouse) -> DataFrame:
    """Union staged and quarantined rows, with file name, line number and a ``corrupt`` flag."""
    staged_df = warehouse.staging("vehicles").read().withColumn("corrupt", F.lit(False))
    corrupt_df = (
        warehouse.quarantine("vehicle_lines").read().withColumn("corrupt", F.lit(True))
    )
    return staged_df.unionByName(corrupt_df, allowMissingColumns=True).drop(
        "line_id", "line_text"
    )


def to_changes(staged_df: DataFrame) -> DataFrame:
    """Convert staged registrations to change records whose ids follow ingestion order."""
    return staged_df.withColumnRenamed("line_id", "change_id")
