"""Streaming jobs that stage, clean, load and monitor well data."""

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cistern.functions.dates import utc_date
from cistern.operators.dedup import dedup_first
from cistern.operators.lookup import lookup_join
from cistern.operators.merge import MergeRule
from cistern.operators.validation import FAILED_RULES, valid_rows
from cistern.plans.wells import mart as loading
from cistern.plans.wells import rules, staging, transform
from cistern.sources.json_pages import json_records
from cistern.sources.keyed import KeyedTable
from cistern.sources.warehouse import Table, Warehouse
from cistern.sources.workspace import checkpoint
from cistern.streaming.batches import MicroBatch, for_each_batch


def stage_json_pages(
    pages_df: DataFrame,
    read_feeds: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each JSON page's documents to :func:`get_streamed_documents_table`, exactly once.

    Pages are processed independently, so there is no pagination cutoff, and a page that lands
    twice is staged twice. ``ingest_seq`` is a struct of page ID and record number. Lineage comes
    from ``read_feeds``, which is called for each batch to pick up new feeds.
    """

    def write_batch(batch: MicroBatch) -> None:
        batch_feeds_df = batch.rows.select("feed").distinct()
        lineage_df = checkpoint(
            staging.get_feed_lineage(read_feeds()).join(
                batch_feeds_df, "feed", "left_semi"
            )
        )
        enriched_df = lookup_join(
            batch.rows, lineage_df, ["feed"], spread_by="page_id", how="left"
        )
        documents_df = staging.to_documents(
            json_records(enriched_df).filter(F.isnotnull("record_no"))
        )
        ingest_seq = F.struct("page_id", "record_no").alias("ingest_seq")
        columns = [
            ingest_seq,
            "feed",
            "page_offset",
            "attrs",
            "geometry",
            *staging.LINEAGE_COLUMNS,
        ]
        batch.append(
            get_streamed_documents_table(warehouse), documents_df.select(columns)
        )

    json_pages_df = staging.filter_pages_by_format(pages_df, staging.JSON)
    return for_each_batch(
        json_pages_df, write_batch, warehouse.stream_checkpoint("json_pages"), every
    )


def get_streamed_documents_table(warehouse: Warehouse) -> Table:
    """Return the staging table written by :func:`stage_json_pages`."""
    return warehouse.staging("streamed_wells")


def _get_first_documents_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.mart("well_records"), ["full_well_id"])


def maintain_well_records(
    docs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`read_current_well_records` equal to the batch transform of all documents so far.

    The table stores each well's first document even if it is invalid, because it still takes
    precedence in deduplication. A late document with a lower ``ingest_seq`` replaces it.
    """
    table = _get_first_documents_table(warehouse)
    keep_earliest_rule = MergeRule(
        replaces=lambda new, stored: new["ingest_seq"] < stored["ingest_seq"]
    )
    validated_df = transform.clean_and_validate(docs).withColumn(
        "full_well_id", F.col("well_id")
    )
    records_df = transform.to_stored_values(validated_df).select(
        "full_well_id", "ingest_seq", *rules.RECORD_COLUMNS, FAILED_RULES
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert(
            table,
            dedup_first(batch.rows, table.key, ["ingest_seq"]),
            keep_earliest_rule,
        )

    return for_each_batch(
        records_df, write_batch, warehouse.stream_checkpoint("well_records"), every
    )


def read_current_well_records(warehouse: Warehouse) -> DataFrame:
    """Read the valid records written by :func:`maintain_well_records`."""
    return valid_rows(_get_first_documents_table(warehouse).read()).drop("full_well_id")


def upsert_wells(
    records_df: DataFrame,
    warehouse: Warehouse,
    initial_df: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert validated records into the well mart. Late records never overwrite a newer run's."""
    mart = loading.well_mart(warehouse, initial_df)

    def write_batch(batch: MicroBatch) -> None:
        batch.write_all(
            lambda: batch.upsert(
                mart, loading.get_latest_records(batch.rows), loading.LATEST_RECORD_RULE
            ),
            lambda: loading.quarantine_records(batch.rows, warehouse),
        )

    validated_df = loading.validate_records(records_df)
    return for_each_batch(
        validated_df, write_batch, warehouse.stream_checkpoint("well_upsert"), every
    )


def get_daily_quality_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of data quality metrics written by :func:`monitor_quality`."""
    return KeyedTable(warehouse.log("daily_quality"), ["feed", "fetch_date"])


def monitor_quality(
    docs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count documents and quality issues per feed and UTC fetch date, including late data."""
    flags = {"missing_well_id": F.isnull("well_id"), **transform.quality_flags()}
    flagged_df = transform.clean_and_validate(docs, transform.FLAGGED_COLUMNS).select(
        "feed",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    table = get_daily_quality_table(warehouse)
    sum_counts_rule = MergeRule(
        combine=dict.fromkeys(["documents", *flags], operator.add)
    )

    def write_batch(batch: MicroBatch) -> None:
        counts_df = batch.rows.groupBy(*table.key).agg(
            F.count("*").alias("documents"),
            *(F.count_if(name).alias(name) for name in flags),
        )
        batch.upsert(table, counts_df, sum_counts_rule)

    return for_each_batch(
        flagged_df, write_batch, warehouse.stream_checkpoint("daily_quality"), every
    )
