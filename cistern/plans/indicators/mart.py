"""Load the indicator mart with the latest valid value per country, indicator and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import is_finite
from cistern.operators.cleaning import conform_schema
from cistern.operators.dedup import dedup_last
from cistern.operators.merge import MergeRule, newer_by
from cistern.operators.validation import (
    is_non_empty,
    invalid_rows,
    valid_rows,
    validate,
)
from cistern.parallel import run_concurrently
from cistern.sources.keyed import KeyedTable, Load
from cistern.sources.tables import schema_of
from cistern.sources.warehouse import Warehouse

KEY_COLUMNS = ("country", "indicator", "year")
# When ``fetched_at`` ties, an observation with its own ID takes precedence over an API response
# entry, whose ``obs_id`` is the response ID and whose ``record_no`` is its index in that response.
RECENCY_COLUMNS = ("fetched_at", "has_own_id", "obs_id", "record_no")
TIE_BREAKERS = ("has_own_id", "record_no")


def indicator_mart(warehouse: Warehouse) -> KeyedTable:
    """Return the ``indicators`` mart as a keyed table."""
    return KeyedTable(warehouse.mart("indicators"), KEY_COLUMNS)


def validate_observations(observations: DataFrame) -> DataFrame:
    """Conform observations from either source to a common schema and add ``failed_rules``."""
    return validate(
        conform_schema(
            observations, schema_of("indicator_values").add("record_no", "integer")
        ),
        {
            "country": is_non_empty("country"),
            "indicator": is_non_empty("indicator"),
            "year": F.isnotnull("year"),
            "value": F.isnotnull("value") & is_finite(F.col("value")),
        },
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest valid observation per key. Invalid revisions never replace valid values."""
    valid_df = valid_rows(validate_observations(observations))
    flagged_df = valid_df.withColumn("has_own_id", F.isnull("record_no"))
    return dedup_last(
        flagged_df.select(*KEY_COLUMNS, "value", *RECENCY_COLUMNS),
        KEY_COLUMNS,
        RECENCY_COLUMNS,
    )


def load_indicator_mart(observations: DataFrame, warehouse: Warehouse) -> Load:
    """Upsert the latest observations unless the mart has newer rows; quarantine invalid ones."""
    mart = indicator_mart(warehouse)
    latest_df = get_latest_observations(observations)
    invalid_df = invalid_rows(validate_observations(observations))
    load_result, _ = run_concurrently(
        warehouse.spark,
        lambda: mart.upsert(latest_df, MergeRule(replaces=newer_by(*RECENCY_COLUMNS))),
        lambda: warehouse.quarantine("indicator_values").append_new(
            invalid_df.distinct()
        ),
    )
    return load_result
