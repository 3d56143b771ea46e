"""End-to-end tests of the scheduled ETL run against reference marts built without Spark."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from cistern.__main__ import main
from cistern.parallel import run_concurrently
from cistern.plans import etl
from cistern.plans.refresh import refresh_warehouse
from cistern.plans.vehicles.deliveries import load_deliveries
from cistern.plans.vehicles.mart import incremental_load
from cistern.plans.wells.mart import load_well_mart
from cistern.plans.wells.schedule import apply_scheduled_loads
from cistern.queries import overall, overall_sql, vehicles_sql, well_mart_sql
from cistern.sources.tables import read_table, stream_table
from cistern.streaming import vehicles, wells
from tests.support import models
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.data import write_raw_files, read_rows, write_tables
from tests.support.faults import Stopped, stop_before_publishing
from tests.support.runs import ExpectedRun


@pytest.fixture
def command(spark, hostile_dir, warehouse, monkeypatch):
    """Provide a function that runs the CLI on the generated tables and returns its exit code."""
    monkeypatch.setattr("cistern.__main__.build_session", lambda master: spark)
    return lambda *options: main(
        ["--input", hostile_dir, "--output", warehouse.root, *options]
    )


def get_step_statuses(run):
    return {(step.layer, step.dataset): step.status for step in run.steps}


def test_layers_and_full_run(spark, data_dir, tmp_path_factory):
    expected = ExpectedRun(data_dir, tmp_path_factory)
    jobs = (overall.run_staging_layer, overall.run_mart_layer, overall.run_full_etl)
    staging_df, loads_df, metrics_df = run_concurrently(
        spark, *(partial(job, spark, data_dir) for job in jobs)
    )
    assert_same_rows(staging_df, expected.staging)
    assert_same_rows(loads_df, expected.loading)
    expected.assert_headlines(metrics_df)


def test_full_rerun_after_individual_stages_is_idempotent(
    small_dir, warehouse, tmp_path_factory
):
    expected = ExpectedRun(small_dir, tmp_path_factory)
    for stages in (etl.LAYERS, ["full"]):
        for stage in stages:
            assert etl.run_etl(small_dir, warehouse, stage).status == "ok"
        expected.assert_headlines(warehouse.report("bi").read("headline_figures"))
    assert warehouse.log("etl_steps").read().filter("layer = 'run'").count() == 4


def test_failed_mart_load_blocks_report_until_rerun(
    small_dir, warehouse, tmp_path_factory
):
    with stop_before_publishing("marts/vehicles"):
        failed_run = etl.run_etl(small_dir, warehouse)
    assert {
        key: status
        for key, status in get_step_statuses(failed_run).items()
        if status != "ok"
    } == {
        ("mart", "vehicles"): "failed",
        ("bireporting", "all"): "blocked",
    }
    with pytest.raises(RuntimeError, match="mart of vehicles"):
        failed_run.raise_if_failed()
    assert etl.run_etl(small_dir, warehouse, "bireporting").status == "failed"
    assert warehouse.report("bi").current() is None

    etl.run_etl(small_dir, warehouse).raise_if_failed()
    metrics_df = warehouse.report("bi").read("headline_figures")
    ExpectedRun(small_dir, tmp_path_factory).assert_headlines(metrics_df)


def test_unreadable_source_fails_only_its_dataset(spark, hostile_dir, tmp_path):
    input_dir = shutil.copytree(hostile_dir, tmp_path / "input")
    # Intentionally corrupt the wells input file.
    Path(input_dir, "well_pages.parquet").write_text("not Parquet")
    steps = {
        row["dataset"]: row
        for row in collect_dicts(overall.run_mart_layer(spark, str(input_dir)))
    }
    assert list(steps["wells"].values()) == ["wells", "failed", None, None, None, None]
    assert steps["vehicles"]["status"] == steps["indicators"]["status"] == "ok"


def test_cli_reports_failure(spark, small_dir, warehouse, capsys, monkeypatch):
    monkeypatch.setattr("cistern.__main__.build_session", lambda master: spark)
    args = ["--input", small_dir, "--output", warehouse.root, "--stage"]
    assert main([*args, "mart"]) == 1
    assert "Nothing is published" in capsys.readouterr().out
    assert main([*args, "staging"]) == 0
    assert "status: ok" in capsys.readouterr().out

    log_df = warehouse.log("etl_steps").read()
    assert collect_sorted_tuples(log_df.filter("layer = 'run'").select("status")) == [
        ("failed",),
        ("ok",),
    ]
    assert (
        log_df.filter("layer = 'mart' AND error IS NOT NULL AND seconds >= 0").count()
        == 3
    )


def test_run_from_raw_files_with_geojson(
    command, hostile_dir, warehouse, tmp_path_factory
):
    options = ["--with-geojson"]
    for dataset, table in zip(
        etl.DATASETS, ("well_pages", "vehicle_files", "indicator_pages")
    ):
        landing_dir = write_raw_files(
            tmp_path_factory.mktemp(table), table, read_rows(hostile_dir, table)
        )
        options += [f"--{dataset}", landing_dir]
    assert command(*options) == 0
    expected = ExpectedRun(
        hostile_dir, tmp_path_factory, from_files=True, with_geojson=True
    )
    expected.assert_headlines(warehouse.report("bi").read("headline_figures"))
    loads_df = warehouse.log("etl_steps").read().filter("layer = 'mart'")
    columns = (
        "dataset",
        "status",
        "staged_rows",
        "valid_rows",
        "inserted",
        "mart_rows",
    )
    assert_same_rows(loads_df.select(*columns), expected.loading)


def test_failed_dataset_can_be_rerun_independently(
    command, hostile_dir, warehouse, tmp_path_factory
):
    assert command("--vehicles", f"{hostile_dir}/absent.parquet") == 1
    missing_wells_args = ("--wells", f"{hostile_dir}/absent.parquet")
    assert (
        command("--dataset", "vehicles", "--stage", *etl.LAYERS, *missing_wells_args)
        == 0
    )
    for dataset in etl.DATASETS:
        assert warehouse.staging(dataset).current().number == 1
        assert warehouse.mart(dataset).current().number == 1
    metrics_df = warehouse.report("bi").read("headline_figures")
    ExpectedRun(hostile_dir, tmp_path_factory).assert_headlines(metrics_df)


def test_run_summary_includes_all_steps(hostile_dir, warehouse):
    run = etl.run_layers(hostile_dir, warehouse, ["staging"], ["vehicles"])
    summary_df = etl.summarize_run(run, warehouse)
    completed_step = ("vehicles", "staging", "ok", run.steps[0].counts["staged_rows"])
    assert collect_sorted_tuples(
        summary_df.filter("status <> 'not_selected' OR output_rows IS NOT NULL")
    ) == [completed_step]
    assert summary_df.count() == 7


def test_delivery_load_resumes_without_reprocessing_committed_files(
    spark, command, hostile_dir, warehouse, tmp_path
):
    files = read_rows(hostile_dir, "vehicle_files")
    initial_files = [file for file in files if file["landed_at"].day < 8]
    landing_dir = write_raw_files(tmp_path / "landing", "vehicle_files", initial_files)
    for table in ("marts/vehicles", "logs/vehicle_deliveries"):
        with stop_before_publishing(table, after=1), pytest.raises(Stopped):
            load_deliveries(
                landing_dir, warehouse, read_table(spark, hostile_dir, "vehicle_mart")
            )

    # The first day is already committed; corrupt its files to verify they are not reprocessed.
    modified_files = [
        file | {"body": "spoiled"} if file["landed_at"].day == 4 else file
        for file in files
    ]
    write_raw_files(landing_dir, "vehicle_files", modified_files)
    vehicle_args = ("--dataset", "vehicles", "--stage", "staging", "mart")
    assert (
        command(*vehicle_args, "--vehicles", landing_dir, "--incremental-vehicles") == 0
    )
    expected = models.expected_delivery_log(
        files, read_rows(hostile_dir, "vehicle_mart")
    )
    assert_same_rows(load_deliveries(landing_dir, warehouse), expected)
    assert warehouse.quarantine("vehicle_changes").read().count() == sum(
        row[4] for row in expected
    )
    line_statuses = [
        models.parse_vehicle_line(line["line_text"])[0]
        for line in models.split_files_into_lines(files)
    ]
    assert warehouse.quarantine("vehicle_lines").read().count() == line_statuses.count(
        "corrupt"
    )


def test_all_loads_share_one_warehouse(spark, hostile_dir, warehouse, tmp_path_factory):
    pending_tables = ("well_loads", "vehicle_changes", "indicator_values")
    records_df, changes_df, observations_df = (
        read_table(spark, hostile_dir, name) for name in pending_tables
    )
    etl.run_etl(hostile_dir, warehouse).raise_if_failed()
    metrics_df = refresh_warehouse(records_df, changes_df, observations_df, warehouse)

    initial_run = ExpectedRun(hostile_dir, tmp_path_factory)
    tables = {name: read_rows(hostile_dir, name) for name in pending_tables}
    tables |= {
        name: read_rows(initial_run.marts_dir, name)
        for name in ("well_mart", "vehicle_mart")
    }
    before_dir = write_tables(tmp_path_factory.mktemp("before"), **tables)
    existing_observations = [
        row | {"obs_id": -1}
        for row in read_rows(initial_run.marts_dir, "indicator_values")
    ]
    after_dir = write_tables(
        tmp_path_factory.mktemp("after"),
        well_mart=collect_dicts(run_sql(well_mart_sql.UPSERT_WELLS, before_dir)),
        vehicle_mart=collect_dicts(run_sql(vehicles_sql.LOAD_VEHICLE_MART, before_dir)),
        indicator_values=existing_observations + tables["indicator_values"],
    )
    headlines_df = metrics_df.filter("metric NOT IN ('inserted', 'quarantined')")
    assert_same_rows(headlines_df, run_sql(overall_sql.HEADLINE_FIGURES, after_dir))
    invalid_count_sql = """
        SELECT count(DISTINCT obs_id) FROM indicator_values
        WHERE (country <> '' AND indicator <> '' AND year NOTNULL AND isfinite(value))
            IS NOT TRUE"""
    _, _, staged_rows, valid_rows, *_ = initial_run.loading[-1]
    quarantined_count = (
        staged_rows - valid_rows + run_sql(invalid_count_sql, before_dir)[0][0].as_py()
    )
    assert ("indicators", "quarantined", quarantined_count) in collect_sorted_tuples(
        metrics_df
    )

    quarantine_tables = (
        "well_page_documents",
        "well_records",
        "vehicle_changes",
        "indicator_values",
    )
    quarantined = {
        name: collect_dicts(warehouse.quarantine(name).read())
        for name in quarantine_tables
    }
    load_well_mart(read_table(spark, hostile_dir, "well_docs"), warehouse)
    apply_scheduled_loads(records_df.filter("day(run_at) = 3"), warehouse)
    incremental_load(changes_df, warehouse)
    wells.upsert_wells(
        stream_table(spark, hostile_dir, "well_loads"), warehouse
    ).awaitTermination()
    changes_stream = stream_table(spark, hostile_dir, "vehicle_changes")
    vehicles.apply_changes(changes_stream, warehouse).awaitTermination()
    etl.run_etl(hostile_dir, warehouse, "mart").raise_if_failed()
    for name, rows in quarantined.items():
        assert rows
        assert_same_rows(warehouse.quarantine(name).read(), rows)
