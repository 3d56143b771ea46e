"""Well staging: parse landed pages into documents with lineage columns.

A staged document stores its fields as JSON in ``attrs`` and ``geometry`` to preserve value types.
``ingest_seq`` is unique and sorts in ingestion order. Here it is a struct of feed, GeoJSON flag,
page offset, record number and format, which avoids the need for a global sequence.

Each staging table has a ``<table>_staging`` report. ``counts`` holds each feed's staged and
declared record counts, and ``downloads`` records where and why each download ended.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions import values
from cistern.functions.documents import fields_of, sanitize_keys, to_json_object
from cistern.operators import paging
from cistern.operators.lookup import size_aware_join
from cistern.parallel import run_concurrently
from cistern.plans.wells import rules
from cistern.sources.json_pages import count_json_records, geojson_records, json_records
from cistern.sources.tables import repartition_if_small
from cistern.sources.warehouse import Table, Warehouse
from cistern.sources.workspace import checkpoint, scratch_table
from cistern.sources.xml_pages import count_xml_records, xml_records

XML, JSON, GEOJSON = "xml", "json", "geojson"
LINEAGE_COLUMNS = ("fetched_at", "source", "source_url")

_PAGE_COLUMNS = ("page_id", "feed", "format", "page_offset", "page_size")


def filter_pages_by_format(pages: DataFrame, page_format: str) -> DataFrame:
    """Return the pages of the given format, with the columns needed for parsing and pagination."""
    return pages.filter(F.col("format") == page_format).select(*_PAGE_COLUMNS, "body")


def get_feed_lineage(feeds: DataFrame) -> DataFrame:
    """Return each feed's lineage columns, using the extraction start time as ``fetched_at``."""
    return feeds.select(
        "feed", F.col("started_at").alias("fetched_at"), "source", "source_url"
    )


def to_documents(records: DataFrame) -> DataFrame:
    """Serialize the typed fields of parsed records into the ``attrs`` and ``geometry`` JSON columns."""
    geometry = F.col("geometry")
    return (
        records.withColumn("attrs", to_json_object(sanitize_keys(F.col("attributes"))))
        .withColumn(
            "geometry", F.when(F.array_size(geometry) > 0, to_json_object(geometry))
        )
        .drop("attributes")
    )


def feed_scan_status(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return where and why each download ended and its counts up to then, per feed and format."""
    declared_counts = feeds.select("feed", "declared_count")
    return _scan_status(pages).drop("page_size").join(declared_counts, "feed", "left")


def source_fallback(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the format staged for each feed and its shortfall against the declared count."""
    status = _scan_status(pages.filter(F.col("format").isin(XML, JSON)))
    all_feeds_status = status.unionByName(
        feeds.select("feed"), allowMissingColumns=True
    )
    return _with_shortfall(_choose_formats(all_feeds_status), feeds, "left").drop(
        "declared_count"
    )


def stage_wells(pages: DataFrame, feeds: DataFrame, warehouse: Warehouse) -> Table:
    """Refresh the ``wells`` staging table from each feed's XML pages, falling back to JSON."""
    pages = _get_latest_attempts(pages, XML, JSON)
    records = xml_records(filter_pages_by_format(pages, XML)).unionByName(
        json_records(filter_pages_by_format(pages, JSON))
    )
    return _stage_documents(records, feeds, warehouse, "wells", choose_format=True)


def stage_geojson_wells(
    pages: DataFrame, feeds: DataFrame, warehouse: Warehouse
) -> Table:
    """Refresh the ``geojson_wells`` staging table from the GeoJSON pages."""
    records = geojson_records(
        filter_pages_by_format(_get_latest_attempts(pages, GEOJSON), GEOJSON)
    )
    return _stage_documents(
        records, feeds, warehouse, "geojson_wells", choose_format=False
    )


def stage_all_wells(
    pages: DataFrame, feeds: DataFrame, warehouse: Warehouse
) -> list[Table]:
    """Refresh both staging tables concurrently."""
    staging_jobs = (
        partial(job, pages, feeds, warehouse)
        for job in (stage_wells, stage_geojson_wells)
    )
    return run_concurrently(warehouse.spark, *staging_jobs)


def _get_latest_attempts(pages: DataFrame, *formats: str) -> DataFrame:
    filtered_pages = pages.filter(F.col("format").isin(*formats))
    superseded = checkpoint(paging.superseded_attempts(filtered_pages))
    return size_aware_join(filtered_pages, superseded, ["page_id"], "left_anti")


def _scan_status(pages: DataFrame) -> DataFrame:
    non_xml_pages = pages.filter(F.col("format") != XML).select(*_PAGE_COLUMNS, "body")
    record_counts = count_xml_records(filter_pages_by_format(pages, XML)).unionByName(
        count_json_records(non_xml_pages)
    )
    return paging.scan_status(record_counts)


def _choose_formats(status: DataFrame) -> DataFrame:
    return paging.source_fallback(status, XML, JSON, rules.MIN_XML_RECORDS)


def _filter_to_chosen_format(status: DataFrame) -> DataFrame:
    chosen_formats = _choose_formats(status).select(
        "feed", F.col("chosen_format").alias("format")
    )
    return status.join(chosen_formats, list(paging.DOWNLOAD))


def _with_shortfall(staged_counts: DataFrame, feeds: DataFrame, how: str) -> DataFrame:
    return (
        staged_counts.join(feeds.select("feed", "declared_count"), "feed", how)
        .fillna({"staged_records": 0})
        .withColumn("shortfall", F.try_subtract("declared_count", "staged_records"))
    )


def _stage_documents(
    records: DataFrame,
    feeds: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    choose_format: bool,
) -> Table:
    """Write the documents from accepted pages to the staging table and publish its report.

    Whether a page is accepted depends on the record counts of the preceding pages. Page bodies are
    therefore parsed once into a scratch table, and pages are selected using one metadata row each.
    Documents are then joined to the accepted pages on ``page_id``, which avoids skew from large
    feeds. The documents are not shuffled at all if the page metadata is small enough to broadcast.
    """
    table = warehouse.staging(table_name)
    with scratch_table(to_documents(records)) as parsed:
        is_first_row = F.col("position").isNull() | (F.col("position") == 0)
        pages = parsed.filter(is_first_row).select(*_PAGE_COLUMNS, "record_count")
        status = checkpoint(paging.scan_status(pages))
        downloads = _filter_to_chosen_format(status) if choose_format else status
        accepted_pages = paging.scan_pages(
            pages, downloads.join(get_feed_lineage(feeds), "feed", "left")
        )
        page_lineage = checkpoint(accepted_pages.select("page_id", *LINEAGE_COLUMNS))
        is_geojson = (F.col("format") == GEOJSON).alias("is_geojson")
        ingest_seq = F.struct("feed", is_geojson, "page_offset", "record_no", "format")
        table.replace(
            size_aware_join(
                parsed.filter(F.isnotnull("position")), page_lineage, ["page_id"]
            ).select(
                ingest_seq.alias("ingest_seq"),
                "feed",
                "format",
                "attrs",
                "geometry",
                *LINEAGE_COLUMNS,
            )
        )
    staged_counts = downloads.groupBy("feed").agg(
        F.sum("records_kept").alias("staged_records")
    )
    counts = _with_shortfall(
        staged_counts.filter(F.col("staged_records") > 0), feeds, "full"
    )
    warehouse.report(f"{table_name}_staging").publish(
        {"counts": counts, "downloads": status}
    )
    return table


def read_documents(*staging_tables: Table) -> DataFrame:
    """Read and union one or more staging tables, repartitioning small inputs for parsing."""
    return repartition_if_small(
        reduce(DataFrame.unionByName, (table.read() for table in staging_tables)),
        "ingest_seq",
    )


def field_rows(df: DataFrame, attributes: Column, geometry: Column) -> DataFrame:
    """Explode to one row per field, adding ``section``, ``field``, ``kind`` and the value columns."""
    sections = F.create_map(
        F.lit("attributes"), attributes, F.lit("geometry"), geometry
    )
    return (
        df.select("*", F.explode(sections).alias("section", "_fields"))
        .select(*df.columns, "section", F.inline("_fields").alias("field", "_value"))
        .select(*df.columns, "section", "field", *values.describe(F.col("_value")))
    )


def explode_staged_fields(staging_table: Table) -> DataFrame:
    """Explode a staging table written by this module into one row per document field."""
    docs = read_documents(staging_table)
    key_columns = ("feed", "ingest_seq.page_offset", "ingest_seq.record_no", "format")
    return field_rows(
        docs, fields_of(F.col("attrs")), fields_of(F.col("geometry"))
    ).select(
        *key_columns,
        "section",
        "field",
        "kind",
        "text_value",
        "number_value",
        *LINEAGE_COLUMNS,
    )
