"""Refresh a warehouse between full runs using records that are already staged."""

from functools import partial

from pyspark.sql import DataFrame

from cistern.parallel import run_concurrently
from cistern.plans import etl_steps
from cistern.plans.bi import build_headline_metrics
from cistern.plans.indicators.mart import load_indicator_mart
from cistern.plans.vehicles.mart import load_vehicle_mart
from cistern.plans.wells.mart import upsert_wells
from cistern.sources.warehouse import Warehouse

# Tables that hold the rows rejected by each dataset's mart loads.
_QUARANTINE_TABLES = {
    "wells": ("well_page_documents", "well_documents", "well_records"),
    "vehicles": ("vehicle_changes",),
    "indicators": ("indicator_values",),
}


def refresh_warehouse(
    records_df: DataFrame,
    changes_df: DataFrame,
    observations_df: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Load well records, vehicle changes and observations concurrently, then republish the report.

    Returns the headline metrics plus, per dataset, the number of keys ``inserted`` by this call and
    the total rows ``quarantined`` across all loads. Repeating a call leaves every table unchanged.
    """
    loaders = {
        "wells": partial(upsert_wells, records_df),
        "vehicles": partial(load_vehicle_mart, changes_df),
        "indicators": partial(load_indicator_mart, observations_df),
    }

    def load_dataset(dataset: str) -> dict[str, int]:
        inserted_count = loaders[dataset](warehouse).counts().first().inserted
        tables = map(warehouse.quarantine, _QUARANTINE_TABLES[dataset])
        quarantined_count = sum(
            table.read().count() for table in tables if table.current()
        )
        return {"inserted": inserted_count, "quarantined": quarantined_count}

    counts = run_concurrently(
        warehouse.spark, *(partial(load_dataset, dataset) for dataset in loaders)
    )
    etl_steps.report(warehouse)
    return build_headline_metrics(warehouse, dict(zip(loaders, counts, strict=True)))
