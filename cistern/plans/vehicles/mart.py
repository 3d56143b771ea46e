"""Full and incremental (high-water mark) loads of the vehicle mart from staged changes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import is_finite
from cistern.operators.cleaning import conform_schema
from cistern.operators.dedup import dedup_last
from cistern.operators.merge import MergeRule, newer_by
from cistern.operators.validation import (
    FAILED_RULES,
    is_non_empty,
    invalid_rows,
    valid_rows,
    validate,
)
from cistern.parallel import run_concurrently
from cistern.sources.keyed import KeyedTable, Load
from cistern.sources.tables import schema_of, cast_or_empty
from cistern.sources.warehouse import Warehouse

UPDATE_IF_NOT_OLDER = MergeRule(replaces=newer_by("modified_at", or_equal=True))

_HIGH_WATER_MARK_KEY = "high_water_mark_micros"


def vehicle_mart(warehouse: Warehouse, initial: DataFrame | None = None) -> KeyedTable:
    """Return the ``vehicles`` mart table, initially empty or seeded from ``initial``.

    Each row also stores the ``change_id`` that wrote it, if any, so that a streaming load can
    break ties across batches.
    """
    schema = schema_of("vehicle_mart").add("change_id", "long")
    initial_df = cast_or_empty(warehouse.spark, initial, schema)
    return KeyedTable(warehouse.mart("vehicles"), ["vehicle_id"], initial_df)


def validate_changes(changes: DataFrame) -> DataFrame:
    """Trim ``vehicle_id`` and add a column listing each change's failed validation rules."""
    electric_range = F.col("electric_range")
    return validate(
        changes.withColumn("vehicle_id", F.trim("vehicle_id")),
        {
            "vehicle_id": is_non_empty("vehicle_id"),
            "model_year": F.isnotnull("model_year"),
            "electric_range": is_finite(electric_range) & (electric_range >= 0),
            "modified_at": F.isnotnull("modified_at"),
        },
    )


def get_latest_changes(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid change per vehicle, breaking ties by the highest ``change_id``."""
    return dedup_last(
        valid_rows(validated_df), ["vehicle_id"], ["modified_at", "change_id"]
    )


def quarantine_changes(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Append invalid changes to the quarantine shared by all vehicle loads, skipping duplicates.

    A change read from a file is identified by file name and line number, because its
    ``change_id`` depends on which other files were staged with it.
    """
    schema = (
        schema_of("vehicle_changes")
        .add("file_name", "string")
        .add("line_no", "integer")
    )
    invalid_df = conform_schema(
        invalid_rows(validated_df), schema.add(FAILED_RULES, "string")
    )
    stable_id = F.when(F.isnull("file_name"), F.col("change_id"))
    quarantine_df = invalid_df.withColumn("change_id", stable_id)
    warehouse.quarantine("vehicle_changes").append_new(quarantine_df.distinct())


def load_vehicle_mart(
    changes: DataFrame, warehouse: Warehouse, initial: DataFrame | None = None
) -> Load:
    """Upsert each vehicle's latest change unless the mart row is newer; quarantine invalid rows."""
    mart = vehicle_mart(warehouse, initial)
    validated_df = validate_changes(changes)
    load, _ = run_concurrently(
        warehouse.spark,
        lambda: mart.upsert(get_latest_changes(validated_df), UPDATE_IF_NOT_OLDER),
        lambda: quarantine_changes(validated_df, warehouse),
    )
    return load


def get_high_water_mark(mart: KeyedTable) -> int | None:
    """Return the mart's maximum ``modified_at`` in epoch microseconds, or ``None`` if empty.

    Incremental loads store this value in the commit metadata. After any other write, it is
    computed from the table.
    """
    current_commit = mart.table.current()
    if current_commit and _HIGH_WATER_MARK_KEY in current_commit.notes:
        return current_commit.notes[_HIGH_WATER_MARK_KEY]
    return _max_modified_micros(mart.read())


def _max_modified_micros(df: DataFrame) -> int | None:
    return df.agg(F.unix_micros(F.max("modified_at"))).first()[0]


def should_process(high_water_mark: int | None) -> Column:
    """Match changes at or after the high-water mark, plus null timestamps so they get rejected."""
    if high_water_mark is None:
        return F.lit(True)
    return (
        F.col("modified_at") >= F.timestamp_micros(F.lit(high_water_mark))
    ) | F.isnull("modified_at")


def incremental_load(
    changes: DataFrame,
    warehouse: Warehouse,
    initial: DataFrame | None = None,
    notes: Mapping | None = None,
) -> Load:
    """Upsert changes at or after the high-water mark and advance it in the same commit.

    The high-water mark is pushed down to the scan as a literal, so older files are skipped, and
    only changed vehicles are written. Changes exactly at the mark are safely reprocessed by the
    next run. Late-arriving changes older than the mark are missed; see :func:`find_late_changes`.
    If ``notes`` is provided, the load is committed even when no rows change.
    """
    mart = vehicle_mart(warehouse, initial)
    high_water_mark = get_high_water_mark(mart)
    validated_df = validate_changes(changes.filter(should_process(high_water_mark)))
    max_modified, _ = run_concurrently(
        warehouse.spark,
        lambda: _max_modified_micros(valid_rows(validated_df)),
        lambda: quarantine_changes(validated_df, warehouse),
    )
    if max_modified is None and notes is None:
        return mart.create_if_absent()
    new_high_water_mark = high_water_mark if max_modified is None else max_modified
    return mart.upsert(
        get_latest_changes(validated_df),
        notes={**(notes or {}), _HIGH_WATER_MARK_KEY: new_high_water_mark},
    )


def find_late_changes(changes: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the vehicles that :func:`incremental_load` would leave ``missing`` or ``stale``."""
    high_water_mark = mart.agg(F.max("modified_at")).scalar()
    modified_at = F.col("modified_at")
    stored_modified_at = F.col("stored_modified_at")
    stored_df = mart.select("vehicle_id", modified_at.alias("stored_modified_at"))
    return (
        get_latest_changes(
            validate_changes(changes).drop("make", "model", "ev_type", "county")
        )
        .filter(modified_at < high_water_mark)
        .join(stored_df, "vehicle_id", "left")
        .filter(stored_modified_at.isNull() | (stored_modified_at < modified_at))
        .select(
            "vehicle_id",
            F.when(stored_modified_at.isNull(), "missing")
            .otherwise("stale")
            .alias("problem"),
            "change_id",
            "modified_at",
            "staged_at",
            "stored_modified_at",
        )
    )
