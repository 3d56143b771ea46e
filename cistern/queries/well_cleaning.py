"""Staged well document queries: individual cleaning steps, the full transform, and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.operators.cleaning import drop_missing
from cistern.plans.wells import audit, transform
from cistern.plans.wells.mart import quarantine_documents
from cistern.queries import create_empty_warehouse
from cistern.sources.tables import read_for_parsing


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "well_docs")


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document's raw fields to canonical column names."""
    docs = _read_docs(spark, data_dir).select("ingest_seq", "attrs", "geometry")
    return transform.with_raw_fields(docs).drop("attrs", "geometry")


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in text fields and replace missing-value placeholders with null."""
    cleaned = transform.parse_fields(_read_docs(spark, data_dir), transform.TEXT_FIELDS)
    return cleaned.select("ingest_seq", *transform.TEXT_FIELDS)


def clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's depths and yield as numbers, setting out-of-range depths to null."""
    fields = ["hole_depth", "bedrock_depth", "well_yield"]
    return transform.check_measures(
        transform.parse_fields(_read_docs(spark, data_dir), fields)
    ).select(
        "ingest_seq", *transform.MEASURES, "whole_depth_m", *transform.MEASURE_FLAGS
    )


def drill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's drilling year, or null if it is out of range."""
    parsed = transform.parse_fields(_read_docs(spark, data_dir), ["drill_date"])
    return transform.add_drill_year(parsed).select("ingest_seq", "drill_year")


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's grid coordinates with location validity flags."""
    parsed = transform.parse_fields(_read_docs(spark, data_dir), ["x", "y"])
    return transform.check_coordinates(parsed).select(
        "ingest_seq", *transform.LOCATION_COLUMNS
    )


def dedup_first_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by well ID, keeping the first document and counting its duplicates."""
    docs_with_id = drop_missing(
        transform.with_well_id(_read_docs(spark, data_dir)), ["well_id"]
    )
    first_docs = transform.deduplicate_by_well_id(docs_with_id, ["feed", "fetched_at"])
    return first_docs.withColumn("duplicates", F.col("documents") - 1).drop("documents")


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's completeness before and after applying the mart's defaults."""
    return transform.completeness_scores(_read_docs(spark, data_dir))


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected documents and return them with their rejection reasons."""
    docs = _read_docs(spark, data_dir)
    first_docs = transform.get_first_documents(docs, columns=[])
    quarantine = quarantine_documents(docs, first_docs, create_empty_warehouse(spark))
    return quarantine.read().select("ingest_seq", "well_id", "reason", "failed_rules")


def build_well_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cleaned, validated record per well, with defaults and a completeness score."""
    return transform.to_records(
        transform.get_first_documents(_read_docs(spark, data_dir))
    )


def transform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten data quality counts for the document-to-record transform."""
    first_docs = transform.get_first_documents(
        _read_docs(spark, data_dir), transform.FLAGGED_COLUMNS
    )
    return transform.transform_stats(first_docs)


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's percentage of valid documents and its rejection counts by reason."""
    return audit.feed_quality(_read_docs(spark, data_dir))


def duplicate_well_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wells with multiple documents and the data lost by keeping only the first."""
    return audit.duplicate_well_audit(_read_docs(spark, data_dir))


def top_counties_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 counties by valid well count, without loading the mart."""
    return audit.top_counties_from_staging(_read_docs(spark, data_dir))
