"""Streaming ingestion of registration files and change data capture for the vehicle mart."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cistern.operators.merge import MergeRule, newer_by
from cistern.plans.vehicles import staging
from cistern.plans.vehicles.mart import (
    validate_changes,
    get_latest_changes,
    quarantine_changes,
    vehicle_mart,
)
from cistern.sources.csv_lines import CORRUPT, SKIPPED, SOUND, STATUS_COLUMN
from cistern.sources.keyed import KeyedTable
from cistern.sources.warehouse import Warehouse
from cistern.streaming.batches import MicroBatch, for_each_batch

_LATEST_CHANGE_RULE = MergeRule(replaces=newer_by("modified_at", "change_id"))
_ACCUMULATE_FILE_STATS_RULE = MergeRule(
    combine={
        **dict.fromkeys(["lines", "skipped", "corrupt", "staged"], operator.add),
        "first_modified_at": F.least,
        "last_modified_at": F.greatest,
    }
)


def get_ingestion_log_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of per-file statistics written by :func:`ingest_files`."""
    return KeyedTable(warehouse.log("vehicle_intake"), ["file_name"])


def _aggregate_file_stats(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col(STATUS_COLUMN) == SKIPPED).alias("skipped"),
        F.count_if(F.col(STATUS_COLUMN) == CORRUPT).alias("corrupt"),
        F.count_if(F.col(STATUS_COLUMN) == SOUND).alias("staged"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )


def ingest_files(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming lines to the staging or quarantine table, both named ``streamed_vehicles``.

    The ingestion log has one row per file, even if the file spans several batches.
    """
    staging_table = warehouse.staging("streamed_vehicles")
    quarantine_table = warehouse.quarantine("streamed_vehicles")

    def write_batch(batch: MicroBatch) -> None:
        batch.write_all(
            lambda: batch.append(staging_table, staging.get_valid_rows(batch.rows)),
            lambda: batch.append(
                quarantine_table, staging.get_corrupt_lines(batch.rows)
            ),
            lambda: batch.upsert(
                get_ingestion_log_table(warehouse),
                _aggregate_file_stats(batch.rows),
                _ACCUMULATE_FILE_STATS_RULE,
            ),
        )

    parsed_df = staging.parse_lines(lines_df)
    return for_each_batch(
        parsed_df, write_batch, warehouse.stream_checkpoint("vehicle_files"), every
    )


def apply_changes(
    changes_df: DataFrame,
    warehouse: Warehouse,
    initial_df: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each vehicle's most recently modified version, even if changes arrive out of order."""
    mart = vehicle_mart(warehouse, initial_df)

    def write_batch(batch: MicroBatch) -> None:
        batch.write_all(
            lambda: batch.upsert(
                mart, get_latest_changes(batch.rows), _LATEST_CHANGE_RULE
            ),
            lambda: quarantine_changes(batch.rows, warehouse),
        )

    validated_df = validate_changes(changes_df)
    return for_each_batch(
        validated_df, write_batch, warehouse.stream_checkpoint("vehicle_changes"), every
    )
