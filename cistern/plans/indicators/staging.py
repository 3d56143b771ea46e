"""Parse landed indicator API responses into staged observations.

Each response is a two-element JSON array: the pagination metadata and the list of entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.functions import values
from cistern.functions.documents import parse_strict_json
from cistern.functions.numbers import PLAIN_DECIMAL, parse_number
from cistern.functions.sharing import evaluate_once
from cistern.operators.cleaning import map_columns
from cistern.parallel import run_concurrently
from cistern.sources.warehouse import Table, Warehouse
from cistern.sources.workspace import scratch_table

_ENTRY_SCHEMA = """
    indicator struct<id string>, country struct<id string, value string>, date string,
    value string"""
_OBSERVATION_COLUMNS = (
    "record_no",
    "country",
    "country_name",
    "indicator",
    "year",
    "value",
)


def parse_indicator_responses(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one unvalidated row per entry, or a single row if there are none.

    ``usable`` is false for failed, truncated or error responses; only those keep their ``body``.
    """
    document = F.col("document")
    entries_json = F.when(document["complete"], F.get(document["content"], 1))
    entries = F.when(
        entries_json.startswith("["), F.from_json(entries_json, "array<string>")
    )
    is_usable = F.col("entries").isNotNull()
    parsed_df = (
        responses_df.withColumn(
            "document", evaluate_once(parse_strict_json(F.col("body"), "array<string>"))
        )
        .withColumn("entries", evaluate_once(entries))
        .withColumns({"usable": is_usable, "body": F.when(~is_usable, F.col("body"))})
        .select("*", F.posexplode_outer("entries").alias("record_no", "text"))
        .withColumn("entry", evaluate_once(F.from_json("text", _ENTRY_SCHEMA)))
    )
    text_cols = {
        "country": F.col("entry.country.id"),
        "country_name": F.col("entry.country.value"),
        "indicator": F.col("entry.indicator.id"),
        "date": F.col("entry.date"),
    }
    flattened_df = map_columns(
        parsed_df.withColumns(text_cols), list(text_cols), values.as_text
    )
    value = F.col("entry.value")
    quoted_number = F.when(
        values.is_text(value), parse_number(values.untag_text(value), PLAIN_DECIMAL)
    )
    numeric_cols = {
        "year": parse_number(F.col("date"), "[0-9]{4}", to="int"),
        "value": F.coalesce(values.as_number(value), quoted_number),
    }
    return flattened_df.withColumns(numeric_cols).select(
        *responses_df.columns, "usable", *_OBSERVATION_COLUMNS
    )


def stage_indicators(responses_df: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the ``indicators`` staging table.

    Unusable responses are quarantined in ``indicator_responses``.
    """
    table = warehouse.staging("indicators")
    with scratch_table(parse_indicator_responses(responses_df)) as parsed_df:
        observations_df = parsed_df.filter(F.isnotnull("record_no"))
        unusable_df = parsed_df.filter(~F.col("usable")).select(responses_df.columns)
        run_concurrently(
            warehouse.spark,
            lambda: table.replace(
                observations_df.select(
                    "response_id", *_OBSERVATION_COLUMNS, "fetched_at"
                )
            ),
            lambda: warehouse.quarantine("indicator_responses").append_new(unusable_df),
        )
    return table


def to_observations(staged_df: DataFrame) -> DataFrame:
    """Convert staged entries to mart input. Entries of one response share its ID as ``obs_id``."""
    return staged_df.withColumnRenamed("response_id", "obs_id").drop("country_name")
