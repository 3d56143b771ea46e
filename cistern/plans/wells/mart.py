"""Load the well mart from staged documents or pre-validated records."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from cistern.functions.numbers import overflows
from cistern.functions.text import UNKNOWN
from cistern.operators.cleaning import conform_schema, fill_defaults
from cistern.operators.dedup import dedup_last
from cistern.operators.merge import MergeRule, newer_by
from cistern.operators.validation import invalid_rows, valid_rows, validate
from cistern.parallel import run_concurrently
from cistern.plans.wells import rules, transform
from cistern.plans.wells.verify import publish_verification
from cistern.sources.keyed import KeyedTable, Load
from cistern.sources.tables import schema_of, cast_or_empty
from cistern.sources.warehouse import Table, Warehouse
from cistern.sources.workspace import scratch_table


def _supersedes(record: Column, stored: Column) -> Column:
    """Check whether the stored row has no ``record_seq`` or is older than the incoming record."""
    return stored["record_seq"].isNull() | newer_by("processed_at", "record_seq")(
        record, stored
    )


OVERWRITE_RULE = MergeRule(surrogate="id")
LATEST_RECORD_RULE = MergeRule(replaces=_supersedes, surrogate="id")


def _mart_schema() -> StructType:
    return schema_of("well_mart").add("record_seq", "long")


def well_mart(warehouse: Warehouse, initial: DataFrame | None = None) -> KeyedTable:
    """Return the ``wells`` mart table, initially empty or seeded from ``initial``.

    Each row also stores the ``record_seq`` of its source record, if any, so that a streaming load
    can distinguish late-arriving records from newer ones.
    """
    initial_df = cast_or_empty(warehouse.spark, initial, _mart_schema())
    return KeyedTable(warehouse.mart("wells"), ["well_id"], initial_df)


def load_well_mart(
    docs: DataFrame,
    warehouse: Warehouse,
    initial: DataFrame | None = None,
    processed_at: datetime | None = None,
    origins: Table | None = None,
) -> Load:
    """Upsert records from staged documents and write quarantine, metrics and verification outputs.

    Documents are cleaned once and materialized in a scratch table shared by all outputs. Written
    rows get ``processed_at`` (default: now) as a timezone-naive UTC timestamp. If provided,
    ``origins`` is overwritten with the ``well_id`` and ``ingest_seq`` of each loaded document.
    """
    mart = well_mart(warehouse, initial)
    run_timestamp = wall_time((processed_at or datetime.now(UTC)).astimezone(UTC))

    def upsert_records(records: DataFrame) -> Load:
        wells = transform.deduplicate_truncated_ids(records).withColumn(
            "processed_at", run_timestamp
        )
        if origins:
            origins.replace(wells.select("well_id", "ingest_seq"))
        if records.isEmpty():
            return mart.create_if_absent()
        return mart.upsert(conform_schema(wells, _mart_schema()), OVERWRITE_RULE)

    with scratch_table(transform.get_first_documents(docs)) as first_docs:
        rejection_candidates = transform.find_rejection_candidates(docs, first_docs)
        load, *_ = run_concurrently(
            warehouse.spark,
            lambda: upsert_records(transform.to_records(first_docs)),
            lambda: quarantine_documents(rejection_candidates, first_docs, warehouse),
            lambda: warehouse.log("well_transform").replace(
                transform.transform_stats(first_docs)
            ),
        )
    publish_verification(mart.read(), warehouse)
    return load


def quarantine_documents(
    docs: DataFrame, first_docs: DataFrame, warehouse: Warehouse
) -> Table:
    """Quarantine rejected documents with their full contents and rejection reasons.

    Documents with a numeric ``ingest_seq`` go to ``well_documents``. Those staged from pages,
    whose ``ingest_seq`` is a struct of their download position, go to ``well_page_documents``.
    """
    is_from_pages = isinstance(docs.schema["ingest_seq"].dataType, StructType)
    table = warehouse.quarantine(
        "well_page_documents" if is_from_pages else "well_documents"
    )
    table.append_new(transform.get_rejected_documents(docs, first_docs))
    return table


def _decimal_types() -> dict[str, DecimalType]:
    dtypes = {field.name: field.dataType for field in _mart_schema()}
    return {
        name: dtype for name, dtype in dtypes.items() if isinstance(dtype, DecimalType)
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``failed_rules``, listing the measures that overflow the mart's decimal types."""
    overflow_checks = {
        name: ~overflows(F.col(name), dtype) for name, dtype in _decimal_types().items()
    }
    return validate(records, overflow_checks)


def conform_records(checked: DataFrame) -> DataFrame:
    """Return valid records with the mart's defaults and decimal types applied."""
    decimal_casts = {
        name: F.col(name).cast(dtype) for name, dtype in _decimal_types().items()
    }
    return fill_defaults(valid_rows(checked), rules.DEFAULTS).withColumns(decimal_casts)


def get_invalid_records(checked: DataFrame) -> DataFrame:
    """Return the distinct records that failed validation."""
    return invalid_rows(checked).distinct()


def quarantine_records(checked: DataFrame, warehouse: Warehouse) -> None:
    """Append invalid records to the quarantine table, skipping those already present."""
    warehouse.quarantine("well_records").append_new(get_invalid_records(checked))


def get_latest_records(checked: DataFrame) -> DataFrame:
    """Return the latest valid record per well, with ``run_at`` renamed to ``processed_at``."""
    latest_df = dedup_last(
        conform_records(checked), ["well_id"], ["run_at", "record_seq"]
    )
    return latest_df.withColumnRenamed("run_at", "processed_at")


def upsert_wells(
    records: DataFrame, warehouse: Warehouse, initial: DataFrame | None = None
) -> Load:
    """Upsert validated records from any number of runs in a single idempotent load."""
    mart = well_mart(warehouse, initial)
    checked = validate_records(records)

    def upsert_records() -> Load:
        if valid_rows(checked).isEmpty():
            return mart.create_if_absent()
        return mart.upsert(get_latest_records(checked), OVERWRITE_RULE)

    load, _ = run_concurrently(
        warehouse.spark, upsert_records, lambda: quarantine_records(checked, warehouse)
    )
    return load


def preview_changes(records: DataFrame, mart: DataFrame) -> DataFrame:
    """Return a dry-run diff of the changes :func:`upsert_wells` would make to each well.

    ``change`` is ``new``, ``changed`` or ``same``. For an existing well, ``changed_columns`` lists
    the columns that would differ, and ``lost_columns`` lists those where a known value would be
    overwritten by a missing one: null, ``Unknown``, or 0 for a depth or yield.
    """
    compared_fields = [
        field for field in _mart_schema() if field.name in rules.RECORD_COLUMNS
    ]

    def is_missing(table_alias: str, field: StructField) -> Column:
        value = F.col(f"{table_alias}.{field.name}")
        if field.dataType == StringType():
            return value.isNull() | (value == UNKNOWN)
        if field.name in transform.MEASURES:
            return value.isNull() | (value == 0)
        return value.isNull()

    def is_changed(field: StructField) -> Column:
        return ~F.col(f"new.{field.name}").eqNullSafe(F.col(f"stored.{field.name}"))

    def becomes_missing(field: StructField) -> Column:
        return is_missing("new", field) & ~is_missing("stored", field)

    def list_matching_columns(predicate: Callable[[StructField], Column]) -> Column:
        names = F.concat_ws(
            ",", *(F.when(predicate(field), field.name) for field in compared_fields)
        )
        return F.when(F.isnotnull("stored.well_id"), names)

    changed_columns = F.col("changed_columns")
    change_type = (
        F.when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "same")
        .otherwise("changed")
    )
    latest_df = get_latest_records(validate_records(records)).alias("new")
    return (
        latest_df.join(
            mart.alias("stored"),
            F.col("new.well_id") == F.col("stored.well_id"),
            "left",
        )
        .withColumn("changed_columns", list_matching_columns(is_changed))
        .withColumn("lost_columns", list_matching_columns(becomes_missing))
        .select(
            "new.well_id",
            "new.record_seq",
            change_type.alias("change"),
            changed_columns,
            "lost_columns",
        )
    )


def wall_time(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A ``datetime`` literal would shift with the session zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")
