import pytest

from cistern.plans.indicators.mart import load_indicator_mart
from cistern.plans.indicators.staging import stage_indicators
from cistern.plans.vehicles import mart
from cistern.plans.vehicles.staging import stage_vehicles
from cistern.sources.tables import read_table
from tests.support import models
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.data import create_df, read_rows, utc
from tests.support.faults import Stopped, stop_before_publishing


def make_change(change_id, vehicle_id, day, **overrides):
    base_row = {
        "vehicle_id": vehicle_id,
        "model_year": 2020,
        "modified_at": utc(2024, 3, day),
    }
    return (
        base_row | {"change_id": change_id, "model": f"change {change_id}"} | overrides
    )


def epoch_micros(day):
    return int(utc(2024, 3, day).timestamp()) * 1_000_000


@pytest.mark.parametrize("load", [mart.load_vehicle_mart, mart.incremental_load])
def test_vehicle_load_is_idempotent(spark, hostile_dir, warehouse, load):
    changes_df = read_table(spark, hostile_dir, "vehicle_changes")
    first_load_df = load(
        changes_df, warehouse, read_table(spark, hostile_dir, "vehicle_mart")
    ).target.read()
    quarantine_df = warehouse.quarantine("vehicle_changes").read()
    assert not quarantine_df.isEmpty()

    assert_same_rows(load(changes_df, warehouse).target.read(), first_load_df)
    assert_same_rows(warehouse.quarantine("vehicle_changes").read(), quarantine_df)


def test_high_water_mark_advances_only_when_load_is_published(spark, warehouse):
    first_batch = [
        make_change(1, "A", 1),
        make_change(2, "B", 5),
        make_change(3, "C", 9, electric_range=-1.0),
    ]
    changes_df = create_df(
        spark,
        "vehicle_changes",
        [*first_batch, make_change(4, "A", 7), make_change(5, "LATE", 4)],
    )
    target = mart.incremental_load(
        create_df(spark, "vehicle_changes", first_batch), warehouse
    ).target
    assert mart.get_high_water_mark(target) == epoch_micros(5)

    with stop_before_publishing("marts/vehicles"), pytest.raises(Stopped):
        mart.incremental_load(changes_df, warehouse)
    assert mart.get_high_water_mark(target) == epoch_micros(5)

    mart.incremental_load(changes_df, warehouse)
    assert mart.get_high_water_mark(target) == epoch_micros(7)
    assert collect_sorted_tuples(target.read().select("vehicle_id", "change_id")) == [
        ("A", 4),
        ("B", 2),
    ]
    late_changes_df = mart.find_late_changes(changes_df, target.read())
    assert collect_sorted_tuples(late_changes_df.select("vehicle_id", "problem")) == [
        ("LATE", "missing")
    ]
    quarantine_df = warehouse.quarantine("vehicle_changes").read()
    assert collect_sorted_tuples(quarantine_df.select("change_id", "failed_rules")) == [
        (3, "electric_range")
    ]


def test_incremental_load_writes_only_changed_rows(spark, warehouse):
    initial_changes = [make_change(n, f"V{n}", 1) for n in range(50)]
    mart.load_vehicle_mart(
        create_df(spark, "vehicle_changes", initial_changes), warehouse
    )
    new_changes_df = create_df(
        spark, "vehicle_changes", [make_change(50, "V3", 2), make_change(51, "NEW", 2)]
    )
    load = mart.incremental_load(new_changes_df, warehouse)
    assert load.target.table.read_versions([load.version]).count() == 2
    assert load.counts().first().asDict() == {
        "inserted": 1,
        "updated": 1,
        "mart_rows": 51,
    }


def test_stale_or_invalid_revision_does_not_overwrite_indicator(spark, warehouse):
    def load_revision(obs_id, day, value):
        row = {
            "country": "A",
            "indicator": "I",
            "year": 2020,
            "fetched_at": utc(2024, 3, day),
        }
        revision_df = create_df(
            spark, "indicator_values", [row | {"obs_id": obs_id, "value": value}]
        )
        return collect_sorted_tuples(
            load_indicator_mart(revision_df, warehouse)
            .rows()
            .select("value", "outcome")
        )

    assert load_revision(5, 2, 1.0) == [(1.0, "inserted")]
    assert load_revision(6, 1, 2.0) == [(1.0, "kept")]
    assert load_revision(7, 2, 3.0) == [(3.0, "updated")]
    assert load_revision(8, 3, float("nan")) == [(3.0, "kept")]
    quarantine_df = warehouse.quarantine("indicator_values").read()
    assert collect_sorted_tuples(quarantine_df.select("obs_id", "failed_rules")) == [
        (8, "value")
    ]


def test_corrupt_lines_are_quarantined_with_their_text(spark, hostile_dir, warehouse):
    stage_vehicles(read_table(spark, hostile_dir, "vehicle_csv_lines"), warehouse)
    lines = read_rows(hostile_dir, "vehicle_csv_lines")
    corrupt_lines = [
        line
        for line in lines
        if models.parse_vehicle_line(line["line_text"])[0] == "corrupt"
    ]
    assert corrupt_lines
    assert_same_rows(warehouse.quarantine("vehicle_lines").read(), corrupt_lines)


def test_invalid_responses_are_quarantined_with_their_bodies(
    spark, hostile_dir, warehouse
):
    stage_indicators(read_table(spark, hostile_dir, "indicator_pages"), warehouse)
    responses = read_rows(hostile_dir, "indicator_pages")
    invalid_responses = [
        response
        for response in responses
        if models.parse_indicator_response(response) is None
    ]
    assert invalid_responses
    assert_same_rows(
        warehouse.quarantine("indicator_responses").read(), invalid_responses
    )
