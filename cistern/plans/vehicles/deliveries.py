"""Incrementally load a folder of registration files, with one run per landing date.

Progress is tracked in three tables. New files are first assigned to runs in the
``vehicle_delivery_files`` log. Each run then records its metadata in the commit that updates the
mart and its high-water mark, and its row in the ``vehicle_deliveries`` log is derived from that
commit. A job interrupted between any two of these writes resumes where it left off.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cistern.functions.dates import utc_date
from cistern.functions.numbers import is_finite
from cistern.operators.cleaning import conform_schema
from cistern.operators.merge import INSERTED, OUTCOME, UPDATED
from cistern.operators.validation import is_valid
from cistern.plans.vehicles import mart as loading
from cistern.plans.vehicles.staging import CSV_GLOB, to_changes, stage_vehicle_files
from cistern.sources.keyed import KeyedTable, Load
from cistern.sources.landing import list_landed_files
from cistern.sources.tables import create_empty_df
from cistern.sources.warehouse import Table, Version, Warehouse

_LOG_SCHEMA = """
    run_date date, files bigint, staged_rows bigint, ignored bigint, rejected bigint,
    inserted bigint, updated bigint, mart_rows bigint, new_mark timestamp, mean_range double"""


def load_deliveries(
    folder: str, warehouse: Warehouse, initial_df: DataFrame | None = None
) -> DataFrame:
    """Stage and load each UTC day's new files in order, and return the log of all runs so far.

    Each run reads only its assigned files. Of its ``staged_rows``, those modified before the
    high-water mark are ``ignored`` and any remaining invalid rows are ``rejected``. A file that
    arrives after its day's run was planned gets an additional run with the same date.
    """
    mart = loading.vehicle_mart(warehouse, initial_df)
    log = warehouse.log("vehicle_deliveries")
    assigned_df = _assign_files_to_deliveries(
        folder, warehouse.log("vehicle_delivery_files")
    )
    last_commit = next(
        (version for version in mart.table.history() if "delivery" in version.notes),
        None,
    )
    if last_commit:
        _append_log_entry(log, mart, last_commit)
        assigned_df = assigned_df.filter(
            F.col("delivery") > last_commit.notes["delivery"]
        )

    runs_df = assigned_df.groupBy("delivery", "run_date").agg(
        F.count("*").alias("files")
    )
    for run in sorted(runs_df.collect()):
        run_files_df = assigned_df.filter(F.col("delivery") == run.delivery).select(
            "file_name"
        )
        changes_df = to_changes(
            stage_vehicle_files(folder, warehouse, run_files_df).read()
        )
        commit_metadata = run.asDict() | _row_counts(changes_df, mart).asDict()
        _append_log_entry(
            log,
            mart,
            loading.incremental_load(
                changes_df, warehouse, initial_df, commit_metadata
            ).version,
        )

    mart.create_if_absent()
    return (
        log.read()
        if log.current()
        else create_empty_df(warehouse.spark, StructType.fromDDL(_LOG_SCHEMA))
    )


def _assign_files_to_deliveries(folder: str, table: Table) -> DataFrame:
    """Assign new files a ``delivery`` ID that sorts in run order, and return all assignments."""
    new_files_df = list_landed_files(table.spark, folder, CSV_GLOB)
    current_version = table.current()
    if current_version:
        new_files_df = new_files_df.join(table.read(), "file_name", "left_anti")
    run_date = utc_date(F.col("landed_at")).cast("string")
    delivery_id = F.concat(
        F.lit(f"{current_version.number if current_version else 0:09}/"), run_date
    )
    table.append(
        new_files_df.select(
            "file_name", run_date.alias("run_date"), delivery_id.alias("delivery")
        )
    )
    return table.read()


def _row_counts(changes_df: DataFrame, mart: KeyedTable) -> Row:
    should_process = loading.should_process(loading.get_high_water_mark(mart))
    counts_df = loading.validate_changes(changes_df).agg(
        F.count("*").alias("staged_rows"),
        F.count_if(~should_process).alias("ignored"),
        F.count_if(should_process & ~is_valid()).alias("rejected"),
    )
    return counts_df.first()


def _append_log_entry(log: Table, mart: KeyedTable, commit: Version) -> None:
    log_version = log.current()
    if log_version and log_version.notes == commit.notes:
        return
    electric_range = F.col("electric_range")
    merged_df = Load(mart, commit).rows()
    log_entry_df = merged_df.agg(
        F.count_if(F.col(OUTCOME) == INSERTED).alias("inserted"),
        F.count_if(F.col(OUTCOME) == UPDATED).alias("updated"),
        F.count("*").alias("mart_rows"),
        F.max("modified_at").alias("new_mark"),
        F.avg(
            F.when(is_finite(electric_range) & (electric_range > 0), electric_range)
        ).alias("mean_range"),
    ).withColumns({name: F.lit(value) for name, value in commit.notes.items()})
    log.append(
        conform_schema(log_entry_df, StructType.fromDDL(_LOG_SCHEMA)), commit.notes
    )
