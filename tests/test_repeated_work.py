"""Test that loads and reports avoid recomputing expensive steps and still give the same results."""

from unittest import mock

from cistern.plans import etl_steps
from cistern.plans.bi import publish_bi_report
from cistern.plans.indicators.mart import load_indicator_mart
from cistern.plans.vehicles.mart import load_vehicle_mart, vehicle_mart
from cistern.plans.wells import transform
from cistern.plans.wells.mart import load_well_mart, upsert_wells, well_mart
from cistern.sources.tables import read_table
from cistern.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, get_physical_plan


def test_report_merges_mart_patches_once(spark, small_dir, warehouse, tmp_path):
    well_mart(warehouse, read_table(spark, small_dir, "well_mart")).create_if_absent()
    vehicle_mart(
        warehouse, read_table(spark, small_dir, "vehicle_mart")
    ).create_if_absent()
    upsert_wells(read_table(spark, small_dir, "well_loads"), warehouse)
    load_vehicle_mart(read_table(spark, small_dir, "vehicle_changes"), warehouse)
    load_indicator_mart(read_table(spark, small_dir, "indicator_values"), warehouse)

    def spy_publish(wells, vehicles, *args):
        assert "Join" not in get_physical_plan(wells) + get_physical_plan(vehicles)
        return publish_bi_report(wells, vehicles, *args)

    with mock.patch.object(etl_steps, "publish_bi_report", spy_publish):
        etl_steps.report(warehouse)
    marts = (
        etl_steps.read_mart(warehouse, name)
        for name in ("wells", "vehicles", "indicators")
    )
    expected = publish_bi_report(*marts, Warehouse(spark, str(tmp_path / "direct")))
    assert warehouse.report("bi").names() == expected.names()
    for name in expected.names():
        assert_same_rows(warehouse.report("bi").read(name), expected.read(name))


def test_load_reparses_only_rejected_documents(spark, hostile_dir, warehouse):
    docs = read_table(spark, hostile_dir, "well_docs")
    rejected = transform.get_rejected_documents(
        docs, transform.get_first_documents(docs)
    )
    original_with_well_id = transform.with_well_id
    reparsed_counts = []

    def spy_with_well_id(df):
        reparsed_counts.append(df.count())
        return original_with_well_id(df)

    with mock.patch.object(transform, "with_well_id", spy_with_well_id):
        load_well_mart(docs, warehouse)
    assert_same_rows(warehouse.quarantine("well_documents").read(), rejected)
    assert reparsed_counts == [rejected.count()] != [docs.count()]
