from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest

from cistern.plans.wells import mart, schedule
from cistern.queries import overall, well_cleaning_sql, well_mart, well_mart_sql
from cistern.sources.tables import read_table, schema_of
from cistern.sources.warehouse import Table
from tests.support import models
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
    mask_nondeterministic_values,
)
from tests.support.data import create_df, read_rows, utc, write_tables
from tests.support.faults import Stopped, stop_before_publishing


@pytest.fixture
def docs(spark, hostile_dir):
    return read_table(spark, hostile_dir, "well_docs")


@pytest.fixture
def records(spark, hostile_dir):
    return read_table(spark, hostile_dir, "well_loads")


@pytest.fixture
def initial(spark, hostile_dir):
    return read_table(spark, hostile_dir, "well_mart")


def test_load_well_mart_matches_sql(spark, data_dir):
    loaded_df = well_mart.load_well_mart(spark, data_dir)
    assert_same_rows(
        mask_nondeterministic_values(loaded_df),
        run_sql(well_mart_sql.LOAD_WELL_MART, data_dir),
    )
    run_timestamps = {
        row["processed_at"]
        for row in collect_dicts(loaded_df)
        if row["outcome"] != "kept"
    }
    assert len(run_timestamps) <= 1 and None not in run_timestamps


def test_upsert_wells_matches_sql(spark, data_dir):
    actual = mask_nondeterministic_values(
        well_mart.upsert_wells(spark, data_dir), keep_time=True
    )
    assert_same_rows(actual, run_sql(well_mart_sql.UPSERT_WELLS, data_dir))


def test_pages_to_mart_matches_loading_expected_documents(spark, data_dir, tmp_path):
    reference_dir = write_tables(
        tmp_path,
        well_docs=models.expected_staged_documents(read_rows(data_dir, "well_pages")),
        well_mart=read_rows(data_dir, "well_mart"),
    )
    actual = mask_nondeterministic_values(overall.wells_pages_to_mart(spark, data_dir))
    assert_same_rows(actual, run_sql(well_mart_sql.LOAD_WELL_MART, reference_dir))


def test_geojson_is_loaded_with_other_formats(spark, data_dir, tmp_path):
    staged_docs = models.expected_staged_documents(
        read_rows(data_dir, "well_pages"), with_geojson=True
    )
    reference_dir = write_tables(
        tmp_path, well_docs=staged_docs, well_mart=read_rows(data_dir, "well_mart")
    )
    lineage_sql = f"""
        WITH {well_cleaning_sql.RECORDS_CTE}
        SELECT loaded.*, feed, source FROM ({well_mart_sql.LOAD_WELL_MART}) loaded
        LEFT JOIN stored_records USING (well_id) LEFT JOIN well_docs USING (ingest_seq)"""
    actual = mask_nondeterministic_values(
        overall.geojson_wells_to_mart(spark, data_dir)
    )
    assert_same_rows(actual, run_sql(lineage_sql, reference_dir))


def test_load_writes_quarantine_stats_and_verification(
    docs, initial, warehouse, hostile_dir
):
    load = mart.load_well_mart(docs, warehouse, initial)

    quarantine_df = warehouse.quarantine("well_documents").read()
    reasons_df = quarantine_df.select("ingest_seq", "well_id", "reason", "failed_rules")
    assert_matches_sql(reasons_df, well_cleaning_sql.REJECTED_DOCUMENTS, hostile_dir)
    assert quarantine_df.select(docs.columns).exceptAll(docs).isEmpty()
    stats_df = warehouse.log("well_transform").read()
    assert_matches_sql(stats_df, well_cleaning_sql.TRANSFORM_STATS, hostile_dir)
    total_row = (
        warehouse.report("well_verification")
        .read("counts")
        .filter("section = 'total'")
        .first()
    )
    assert total_row.wells == load.rows().count()


def test_reload_changes_only_processed_at(docs, initial, warehouse):
    first_load_df = mart.load_well_mart(
        docs, warehouse, initial, utc(2025, 1, 1)
    ).target.read()
    second_load = mart.load_well_mart(docs, warehouse, processed_at=utc(2025, 1, 2))
    assert_same_rows(
        second_load.target.read().drop("processed_at"),
        first_load_df.drop("processed_at"),
    )
    changed_df = (
        second_load.rows().filter("outcome <> 'kept'").select("outcome", "processed_at")
    )
    assert collect_sorted_tuples(changed_df.distinct()) == [
        ("updated", datetime(2025, 1, 2))
    ]


def test_loads_without_valid_records_write_only_initial_mart_version(spark, warehouse):
    missing_key_df = create_df(
        spark, "well_docs", [{"ingest_seq": 1, "attrs": '{"WELL_ID": "n/a"}'}]
    )
    target = mart.load_well_mart(missing_key_df, warehouse).target
    assert target.read().drop("record_seq").schema == schema_of("well_mart")
    mart.load_well_mart(missing_key_df, warehouse)
    mart.upsert_wells(create_df(spark, "well_loads", []), warehouse)
    assert target.table.current().number == 1


def test_update_preserves_id_and_overwrites_with_null(spark, warehouse):
    existing_rows = [
        {"id": 1, "well_id": "A", "townland": "T"},
        {"id": 2, "well_id": "B"},
    ]
    base_row = {"run_at": datetime(2024, 3, 3)}
    incoming_rows = [
        base_row | {"record_seq": 1, "well_id": "A", "hole_depth_m": 1.005},
        base_row | {"record_seq": 2, "well_id": "C"},
        base_row | {"record_seq": 3, "well_id": "B", "yield_m3_day": float("inf")},
    ]
    load = mart.upsert_wells(
        create_df(spark, "well_loads", incoming_rows),
        warehouse,
        create_df(spark, "well_mart", existing_rows),
    )
    a, b, c = load.rows().orderBy("well_id").collect()
    assert (a.id, a.townland, a.hole_depth_m, a.outcome) == (
        1,
        None,
        Decimal("1.01"),
        "updated",
    )
    assert (b.id, b.county, b.processed_at, b.outcome) == (2, None, None, "kept")
    assert c.id > 2 and (c.county, c.outcome) == ("Unknown", "inserted")
    quarantine_df = warehouse.quarantine("well_records").read()
    assert collect_sorted_tuples(
        quarantine_df.select("record_seq", "failed_rules")
    ) == [(3, "yield_m3_day")]


def test_upsert_is_idempotent(records, initial, warehouse):
    first_load_df = mart.upsert_wells(records, warehouse, initial).target.read()
    assert_same_rows(
        mart.upsert_wells(records.repartition(3), warehouse).target.read(),
        first_load_df,
    )


def test_failed_upsert_leaves_mart_unchanged(records, initial, warehouse):
    mart.well_mart(warehouse, initial).create_if_absent()
    with stop_before_publishing("marts/wells"), pytest.raises(Stopped):
        mart.upsert_wells(records, warehouse)
    assert_same_rows(mart.well_mart(warehouse).read().drop("record_seq"), initial)


@pytest.mark.parametrize("stopped_at", ["marts/wells", "logs/well_runs"])
def test_scheduled_loads_resume_after_failure(
    records, initial, warehouse, hostile_dir, stopped_at
):
    with stop_before_publishing(stopped_at, after=2), pytest.raises(Stopped):
        schedule.apply_scheduled_loads(records, warehouse, initial)
    previous_ids_df = mart.well_mart(warehouse).read().select("well_id", "id")

    for _ in range(2):
        log_df = schedule.apply_scheduled_loads(records, warehouse, initial)
        assert_matches_sql(log_df, well_mart_sql.SCHEDULED_WELL_LOADS, hostile_dir)

    wells_df = mart.well_mart(warehouse).read()
    expected = run_sql(well_mart_sql.UPSERT_WELLS, hostile_dir).drop_columns(
        ["id", "outcome"]
    )
    assert_same_rows(wells_df.drop("id", "record_seq"), expected)
    assert wells_df.select("id").distinct().count() == wells_df.count()
    assert previous_ids_df.exceptAll(wells_df.select("well_id", "id")).isEmpty()


@pytest.mark.parametrize(
    "in_time", ["record_seq < 150", "record_seq % 2 = 1 AND day(run_at) > 3"]
)
def test_late_records_are_counted_in_original_run(
    records, initial, warehouse, hostile_dir, in_time
):
    schedule.apply_scheduled_loads(records.filter(in_time), warehouse, initial)
    log_df = schedule.apply_scheduled_loads(records, warehouse)
    assert_matches_sql(log_df, well_mart_sql.SCHEDULED_WELL_LOADS, hostile_dir)
    expected = run_sql(well_mart_sql.UPSERT_WELLS, hostile_dir).drop_columns(
        ["id", "outcome"]
    )
    assert_same_rows(
        mart.well_mart(warehouse).read().drop("id", "record_seq"), expected
    )


def test_second_load_writes_only_changed_rows_without_recomputing_max_id(
    spark, records, initial, warehouse
):
    first_load_df = mart.upsert_wells(records, warehouse, initial).rows()
    incoming_rows = [
        {"record_seq": 1, "run_at": datetime(2025, 1, 1), "well_id": key}
        for key in ("W1", "N")
    ]
    with mock.patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        load = mart.upsert_wells(
            create_df(spark, "well_loads", incoming_rows), warehouse
        )
    assert not any(
        "max(id" in get_physical_plan(call.args[1], "extended")
        for call in append_spy.call_args_list
    )
    inserted, updated = (
        load.target.table.read_versions([load.version]).orderBy("well_id").collect()
    )
    assert (
        inserted.id > max(row.id for row in first_load_df.collect())
        and updated.id == -13
    )
