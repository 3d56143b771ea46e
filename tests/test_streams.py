"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cistern.plans.vehicles import staging as vehicle_staging
from cistern.plans.vehicles.mart import validate_changes, vehicle_mart
from cistern.plans.wells.mart import validate_records, get_invalid_records, well_mart
from cistern.queries import streams, streams_sql, well_cleaning_sql, well_mart_sql
from cistern.sources.tables import read_table, stream_table
from cistern.streaming import vehicles, wells
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.data import append_file, read_rows
from tests.support.faults import stop_after_publishing, stop_before_publishing


@pytest.fixture
def feed(spark, hostile_dir, tmp_path):
    """Split a table's rows randomly into three files and stream them with two injected failures.

    The first failure occurs just after ``target_table`` is published, forcing a batch replay, and
    the second just before a publish. ``before_restart`` is called before the final restart.
    """

    def run_with_failures(
        source_table, start_query, target_table, before_restart=lambda: None
    ):
        rows = read_rows(hostile_dir, source_table)
        random.Random(1).shuffle(rows)
        for part in range(3):
            append_file(tmp_path, source_table, rows[part::3])
        stream_df = stream_table(
            spark, str(tmp_path), source_table, maxFilesPerTrigger="1"
        )
        for fault in (
            stop_after_publishing(target_table),
            stop_before_publishing(target_table, after=1),
        ):
            with fault, pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(stream_df).awaitTermination()
        result = before_restart()
        start_query(stream_df).awaitTermination()
        return result

    return run_with_failures


def test_well_records(feed, warehouse, hostile_dir):
    feed(
        "well_docs",
        lambda docs_df: wells.maintain_well_records(docs_df, warehouse),
        "well_records",
    )
    records_df = wells.read_current_well_records(warehouse)
    assert_matches_sql(records_df, well_cleaning_sql.BUILD_WELL_RECORDS, hostile_dir)


def test_daily_quality(feed, warehouse, hostile_dir):
    feed(
        "well_docs",
        lambda docs_df: wells.monitor_quality(docs_df, warehouse),
        "logs/daily_quality",
    )
    metrics_df = wells.get_daily_quality_table(warehouse).read()
    assert_matches_sql(metrics_df, streams_sql.DAILY_QUALITY, hostile_dir)


def test_well_upsert(spark, feed, warehouse, hostile_dir):
    initial_df = read_table(spark, hostile_dir, "well_mart")
    previous_ids_df = feed(
        "well_loads",
        lambda records_df: wells.upsert_wells(records_df, warehouse, initial_df),
        "marts/wells",
        before_restart=lambda: well_mart(warehouse).read().select("well_id", "id"),
    )
    mart_df = well_mart(warehouse).read()
    expected = run_sql(well_mart_sql.UPSERT_WELLS, hostile_dir).drop_columns(
        ["id", "outcome"]
    )
    assert_same_rows(mart_df.drop("id", "record_seq"), expected)
    assert mart_df.select("id").distinct().count() == mart_df.count()
    for ids_df in (initial_df.select("well_id", "id"), previous_ids_df):
        assert ids_df.exceptAll(mart_df.select("well_id", "id")).isEmpty()
    invalid_df = get_invalid_records(
        validate_records(read_table(spark, hostile_dir, "well_loads"))
    )
    assert_same_rows(warehouse.quarantine("well_records").read(), invalid_df)


def test_well_upsert_in_one_batch(spark, data_dir):
    expected = run_sql(well_mart_sql.UPSERT_WELLS, data_dir).drop_columns(
        ["id", "outcome"]
    )
    assert_same_rows(streams.stream_well_upsert(spark, data_dir).drop("id"), expected)


def test_vehicle_changes(spark, feed, warehouse, hostile_dir):
    initial_df = read_table(spark, hostile_dir, "vehicle_mart")
    feed(
        "vehicle_changes",
        lambda changes_df: vehicles.apply_changes(changes_df, warehouse, initial_df),
        "marts/vehicles",
    )
    mart_df = vehicle_mart(warehouse).read().drop("change_id")
    assert_matches_sql(mart_df, streams_sql.CURRENT_VEHICLES, hostile_dir)
    validated_df = validate_changes(read_table(spark, hostile_dir, "vehicle_changes"))
    invalid_df = validated_df.filter("failed_rules IS NOT NULL").distinct()
    quarantine_df = warehouse.quarantine("vehicle_changes").read()
    assert_same_rows(quarantine_df.select(invalid_df.columns), invalid_df)


def test_vehicle_files(spark, feed, warehouse, hostile_dir):
    feed(
        "vehicle_csv_lines",
        lambda lines_df: vehicles.ingest_files(lines_df, warehouse),
        "/staging/",
    )
    log_df = vehicles.get_ingestion_log_table(warehouse).read()
    assert_same_rows(log_df, streams.stream_vehicle_files(spark, hostile_dir))
    parsed_df = vehicle_staging.parse_lines(
        read_table(spark, hostile_dir, "vehicle_csv_lines")
    )
    staged_df = warehouse.staging("streamed_vehicles").read()
    assert_same_rows(staged_df, vehicle_staging.get_valid_rows(parsed_df))
    quarantine_df = warehouse.quarantine("streamed_vehicles").read()
    assert_same_rows(quarantine_df, vehicle_staging.get_corrupt_lines(parsed_df))


def test_json_pages(spark, feed, warehouse, hostile_dir):
    read_feeds = partial(read_table, spark, hostile_dir, "well_feeds")
    feed(
        "well_pages",
        lambda pages_df: wells.stage_json_pages(pages_df, read_feeds, warehouse),
        "/staging/",
    )
    staged_df = (
        wells.get_streamed_documents_table(warehouse)
        .read()
        .select("ingest_seq.*", "source")
    )
    expected_df = streams.stream_stage_json_pages(spark, hostile_dir)
    assert_same_rows(staged_df, expected_df.select("page_id", "record_no", "source"))


def test_running_stream_picks_up_new_files(spark, warehouse, hostile_dir, tmp_path):
    changes = read_rows(hostile_dir, "vehicle_changes")
    initial_df = read_table(spark, hostile_dir, "vehicle_mart")
    append_file(tmp_path, "vehicle_changes", changes[::2])
    stream_df = stream_table(spark, str(tmp_path), "vehicle_changes")
    query = vehicles.apply_changes(
        stream_df, warehouse, initial_df, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_file(tmp_path, "vehicle_changes", changes[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    mart_df = vehicle_mart(warehouse).read().drop("change_id")
    assert_matches_sql(mart_df, streams_sql.CURRENT_VEHICLES, hostile_dir)


def test_running_stream_resolves_lineage_for_new_feed(spark, warehouse, tmp_path):
    def append_feed_and_page(feed_number):
        page = {"page_id": feed_number, "format": "json", "body": '{"features": [{}]}'}
        append_file(
            tmp_path,
            "well_feeds",
            [{"feed": f"f{feed_number}", "source": f"s{feed_number}"}],
        )
        append_file(tmp_path, "well_pages", [page | {"feed": f"f{feed_number}"}])

    append_feed_and_page(1)
    pages_df = stream_table(spark, str(tmp_path), "well_pages")
    read_feeds = partial(read_table, spark, str(tmp_path), "well_feeds")
    query = wells.stage_json_pages(
        pages_df, read_feeds, warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_feed_and_page(2)
        query.processAllAvailable()
    finally:
        query.stop()
    staged_df = wells.get_streamed_documents_table(warehouse).read()
    assert_same_rows(staged_df.select("feed", "source"), [("f1", "s1"), ("f2", "s2")])
