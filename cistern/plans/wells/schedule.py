"""Weekly well loads, committed one run at a time, with a run log that handles late-arriving records."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.operators.dedup import dedup_last
from cistern.operators.validation import is_valid, valid_rows
from cistern.parallel import run_concurrently
from cistern.plans.wells import mart as loading
from cistern.sources.keyed import KeyedTable
from cistern.sources.tables import create_metadata_df
from cistern.sources.warehouse import Warehouse
from cistern.sources.workspace import scratch_table

_LOG_SCHEMA = """
    run_at timestamp_ntz, records bigint, rejected bigint, inserted bigint, updated bigint,
    mart_rows bigint, last_seq bigint, ids_before bigint, committed boolean"""
_STATE_COLUMNS = ("last_seq", "ids_before", "committed")

StatsByRun = Mapping[datetime, dict]


def apply_scheduled_loads(
    records: DataFrame, warehouse: Warehouse, initial: DataFrame | None = None
) -> DataFrame:
    """Commit each run with unapplied records in chronological order and return the full run log.

    ``records`` must contain every record received so far for the runs it covers. The log tracks
    each run's record count and maximum ``record_seq``, so a committed run is reapplied when late
    records arrive. A record never overwrites one from a later run, so it is safe to reapply a run
    or retry it after an interruption. The log is recomputed from that run onward, as if the
    records had arrived on time.
    """
    spark = warehouse.spark
    checked = loading.validate_records(records)
    mart = loading.well_mart(warehouse, initial)
    log = warehouse.log("well_runs")
    entries = _collect_by_run(log.read()) if log.current() else {}
    quarantine = partial(loading.quarantine_records, checked, warehouse)
    input_stats, _ = run_concurrently(
        spark, partial(_collect_input_stats, checked), quarantine
    )
    pending_runs = sorted(
        run
        for run in input_stats
        if not _is_applied(input_stats[run], entries.get(run, {}))
    )

    def write_log() -> None:
        log.replace(
            create_metadata_df(spark, list(entries.values()), _LOG_SCHEMA).coalesce(1)
        )

    if pending_runs:
        entries |= _recompute_log_entries(
            checked, mart, input_stats, entries, pending_runs
        )
        write_log()
        conformed = loading.conform_records(checked)
        pending_records = conformed.filter(
            F.col("run_at").isin(*map(loading.wall_time, pending_runs))
        )
        latest_records = dedup_last(
            pending_records, ["run_at", "well_id"], ["record_seq"]
        )
        with scratch_table(latest_records, partition_by=["run_at"]) as wells:
            for run in pending_runs:
                run_records = wells.filter(F.col("run_at") == loading.wall_time(run))
                updates = run_records.withColumnRenamed("run_at", "processed_at")
                mart.upsert(updates, loading.LATEST_RECORD_RULE)
                entries[run]["committed"] = True
                write_log()
    elif not entries:
        mart.create_if_absent()
        write_log()
    return log.read().filter("committed").drop(*_STATE_COLUMNS)


def _collect_by_run(run_stats: DataFrame) -> dict[datetime, dict]:
    return {row.run_at: row.asDict() for row in run_stats.collect()}


def _collect_input_stats(checked: DataFrame) -> StatsByRun:
    return _collect_by_run(
        checked.groupBy("run_at").agg(
            F.count_distinct("record_seq").alias("records"),
            F.count_distinct(F.when(~is_valid(), F.col("record_seq"))).alias(
                "rejected"
            ),
            F.max("record_seq").alias("last_seq"),
        )
    )


def _is_applied(run_stats: dict, entry: dict) -> bool:
    return (run_stats | {"committed": True}).items() <= entry.items()


def _recompute_log_entries(
    checked: DataFrame,
    mart: KeyedTable,
    input_stats: StatsByRun,
    entries: StatsByRun,
    pending_runs: Sequence[datetime],
) -> StatsByRun:
    """Recompute the log from the first pending run onward, against the mart as it was before that run.

    IDs increase monotonically, so the maximum ID at that time identifies the wells that existed then.
    """
    if logged_runs := [run for run in entries if run >= pending_runs[0]]:
        first_entry = entries[min(logged_runs)]
        ids_before = first_entry["ids_before"]
        mart_rows = first_entry["mart_rows"] - first_entry["inserted"]
    else:
        ids_before = mart.highest_id("id")
        mart_rows = mart.read().count()

    existing_wells = (
        mart.read().filter(F.col("id") <= ids_before).select("well_id", "id")
    )
    is_new = F.col("id").isNull() & (F.col("run_at") == F.array_min("runs"))
    upsert_counts = _collect_by_run(
        valid_rows(checked)
        .groupBy("well_id")
        .agg(F.collect_set("run_at").alias("runs"))
        .join(existing_wells, "well_id", "left")
        .withColumn("run_at", F.explode("runs"))
        .groupBy("run_at")
        .agg(F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias("updated"))
    )
    recomputed_entries = {}
    for run in sorted(run for run in input_stats if run >= pending_runs[0]):
        entry = (
            {"inserted": 0, "updated": 0}
            | input_stats[run]
            | upsert_counts.get(run, {})
        )
        mart_rows += entry["inserted"]
        progress = {
            "mart_rows": mart_rows,
            "ids_before": ids_before,
            "committed": run not in pending_runs,
        }
        recomputed_entries[run] = entry | progress
    return recomputed_entries
