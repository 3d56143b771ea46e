"""Build well records from staged documents: resolve aliases, clean, deduplicate, validate, fill defaults.

Deduplication keeps each well's first document, even if it is invalid. All other steps are
row-level, so the whole transform takes one scan and one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.bands import threshold_band
from cistern.functions.dates import epoch_ms_year
from cistern.functions.numbers import (
    null_out_of_range,
    overflows,
    sum_or_zero,
    truncate_to_long,
)
from cistern.functions.text import clean_string
from cistern.functions.values import as_measure, as_text
from cistern.operators import cleaning
from cistern.operators.aliases import resolve_aliases
from cistern.operators.dedup import dedup_first, dedup_last
from cistern.operators.lookup import bloom_prefilter
from cistern.operators.validation import (
    FAILED_RULES,
    has_max_length,
    is_valid,
    validate,
)
from cistern.plans.wells import rules
from cistern.sources.tables import schema_of

FIELDS = tuple(rules.ALIASES)
TEXT_FIELDS = (
    "well_id",
    "source_name",
    "source_type",
    "county",
    "townland",
    "abstraction_purpose",
    "location_accuracy",
)
MEASURES = ("hole_depth_m", "depth_to_bedrock_m", "yield_m3_day")
MEASURE_FLAGS = ("invalid_depth", "has_yield_data", "has_depth_data")
LOCATION_COLUMNS = ("coord_x", "coord_y", "has_location_data", "invalid_coordinates")
CLEANED_COLUMNS = (
    *TEXT_FIELDS,
    *MEASURES,
    *MEASURE_FLAGS,
    "drill_year",
    *LOCATION_COLUMNS,
)
FLAGGED_COLUMNS = ("county", *MEASURE_FLAGS, "invalid_coordinates")
SCORED_COLUMNS = tuple(rules.COMPLETENESS_WEIGHTS)
_FREE_TEXT_FIELDS = ("source_name", "townland", "abstraction_purpose")

MISSING_WELL_ID = "missing_well_id"
DUPLICATE = "duplicate"
INVALID = "invalid"


def _resolve_fields(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return resolve_aliases(docs, {name: rules.ALIASES[name] for name in fields})


def with_raw_fields(docs: DataFrame) -> DataFrame:
    """Resolve field aliases and add each field as a raw text column."""
    return cleaning.map_columns(_resolve_fields(docs, FIELDS), FIELDS, as_text)


def parse_fields(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add the given fields as columns, cleaning text fields and parsing the rest as numbers."""
    text_fields = [name for name in fields if name in TEXT_FIELDS]
    numeric_fields = [name for name in fields if name not in TEXT_FIELDS]
    return (
        _resolve_fields(docs, fields)
        .transform(
            cleaning.map_columns,
            text_fields,
            lambda value: clean_string(as_text(value)),
        )
        .transform(cleaning.map_columns, numeric_fields, as_measure)
    )


def with_well_id(docs: DataFrame) -> DataFrame:
    """Add only the cleaned, untruncated ``well_id``."""
    return parse_fields(docs, ["well_id"])


def check_measures(parsed: DataFrame) -> DataFrame:
    """Set out-of-range depths to null and flag which measures are present."""
    hole_depth = null_out_of_range(F.col("hole_depth"), *rules.HOLE_DEPTH_RANGE_M)
    bedrock_depth = null_out_of_range(
        F.col("bedrock_depth"), *rules.BEDROCK_DEPTH_RANGE_M
    )
    checked = parsed.withColumns(
        {
            "hole_depth_m": hole_depth,
            "depth_to_bedrock_m": bedrock_depth,
            "yield_m3_day": F.col("well_yield"),
            "whole_depth_m": truncate_to_long(F.col("hole_depth")),
            "invalid_depth": F.col("hole_depth").isNotNull() & hole_depth.isNull(),
        }
    )
    return cleaning.add_presence_flags(
        checked,
        {
            "has_yield_data": ["yield_m3_day"],
            "has_depth_data": ["hole_depth_m", "depth_to_bedrock_m"],
        },
    )


def add_drill_year(parsed: DataFrame) -> DataFrame:
    """Derive ``drill_year`` from the drilling date in epoch milliseconds, or null if out of range."""
    year = epoch_ms_year(F.col("drill_date"), *rules.DRILL_YEAR_RANGE)
    return parsed.withColumn("drill_year", year)


def check_coordinates(parsed: DataFrame) -> DataFrame:
    """Validate the coordinates against the grid's bounding box."""
    return cleaning.validate_bbox(
        parsed.withColumnsRenamed({"x": "coord_x", "y": "coord_y"}),
        "coord_x",
        "coord_y",
        rules.GRID_X_RANGE_M,
        rules.GRID_Y_RANGE_M,
        inside_as="has_location_data",
        outside_as="invalid_coordinates",
    )


def mart_validation_rules() -> dict[str, Column]:
    """Return the rules a cleaned document must pass to be loaded, keyed by column name."""
    mart_schema = schema_of("well_mart")
    checks = {
        name: has_max_length(name, width) for name, width in rules.LABEL_WIDTHS.items()
    }
    for name in ("yield_m3_day", "coord_x", "coord_y"):
        checks[name] = ~overflows(F.col(name), mart_schema[name].dataType)
    checks["yield_m3_day"] &= F.col("yield_m3_day") >= 0
    return {name: checks[name] for name in mart_schema.names if name in checks}


def clean_and_validate(
    docs: DataFrame, required_columns: Sequence[str] = CLEANED_COLUMNS
) -> DataFrame:
    """Add cleaned values, quality flags and failed validation rules to every document.

    No rule or flag depends on free-text fields, so they are parsed only if in ``required_columns``.
    """
    fields = [
        name
        for name in FIELDS
        if name not in _FREE_TEXT_FIELDS or name in required_columns
    ]
    return (
        parse_fields(docs, fields)
        .transform(check_measures)
        .transform(add_drill_year)
        .transform(check_coordinates)
        .transform(validate, mart_validation_rules())
    )


def quality_flags() -> dict[str, Column]:
    """Return the data quality flags that runs and monitors count on validated documents."""
    return {
        "missing_county": F.col("county").isNull(),
        "invalid_depth": F.col("invalid_depth"),
        "invalid_coordinates": F.col("invalid_coordinates"),
        "has_yield": F.col("has_yield_data"),
        "has_depth": F.col("has_depth_data"),
    }


def completeness_score() -> Column:
    """Return a row's weighted completeness score, from 0 to 100."""
    return cleaning.completeness_score(rules.COMPLETENESS_WEIGHTS)


def completeness_scores(docs: DataFrame) -> DataFrame:
    """Return each document's completeness score before and after filling the mart's defaults."""
    scored = clean_and_validate(docs, SCORED_COLUMNS).withColumn(
        "raw_score", completeness_score()
    )
    with_defaults = cleaning.fill_defaults(scored, rules.DEFAULTS)
    return with_defaults.select(
        "ingest_seq", "raw_score", completeness_score().alias("stored_score")
    )


def deduplicate_by_well_id(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the first document per ``well_id``, with a ``documents`` count.

    Documents with a null ID are grouped into one extra row so they can still be counted.
    """
    projected = rows.select(*dict.fromkeys(["well_id", "ingest_seq", *columns]))
    return dedup_first(projected, ["well_id"], ["ingest_seq"], count_as="documents")


def get_first_documents(
    docs: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS
) -> DataFrame:
    """Clean, validate and apply :func:`deduplicate_by_well_id`. Only ``columns`` are shuffled."""
    return deduplicate_by_well_id(
        clean_and_validate(docs, columns), [*columns, FAILED_RULES]
    )


def is_accepted() -> Column:
    """Return whether a row from :func:`get_first_documents` has a well ID and passes validation."""
    return F.col("well_id").isNotNull() & is_valid()


def truncate_and_fill_defaults(rows: DataFrame) -> DataFrame:
    """Truncate free text to the mart's column widths and fill in default values."""
    return cleaning.fill_defaults(
        cleaning.truncate_strings(rows, rules.TRUNCATION_WIDTHS), rules.DEFAULTS
    )


def to_stored_values(rows: DataFrame) -> DataFrame:
    """Convert cleaned documents to mart values. Defaults affect completeness but not yield category."""
    category = threshold_band(F.col("yield_m3_day"), rules.STORED_YIELD_BANDS)
    conformed = truncate_and_fill_defaults(rows.withColumn("yield_category", category))
    return conformed.withColumn("data_completeness_score", completeness_score())


def to_records(first_docs: DataFrame) -> DataFrame:
    """Convert the accepted rows from :func:`get_first_documents` to well records."""
    return to_stored_values(first_docs.filter(is_accepted())).select(
        "ingest_seq", *rules.RECORD_COLUMNS
    )


def deduplicate_by_stored_id(records: DataFrame) -> DataFrame:
    """Keep the latest record per stored ID, since distinct IDs can collide after truncation."""
    return dedup_last(records, ["well_id"], ["ingest_seq"])


def deduplicate_truncated_ids(records: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_stored_id`, shuffling only records whose ID may be truncated.

    ``records`` should be cheap to read twice. A truncated ID has the maximum length, or one
    character less if a trailing space was trimmed.
    """
    may_be_truncated = F.length("well_id") >= rules.TRUNCATION_WIDTHS["well_id"] - 1
    return records.filter(~may_be_truncated).unionByName(
        deduplicate_by_stored_id(records.filter(may_be_truncated))
    )


def find_rejection_candidates(docs: DataFrame, first_docs: DataFrame) -> DataFrame:
    """Return all rejected documents, plus a few false positives, without reparsing them.

    If an ``ingest_seq`` hash has as many records as documents, none of those documents was rejected.
    """
    seq_hash = F.xxhash64("ingest_seq").alias("_place")
    received = docs.select(seq_hash, F.lit(1).alias("n"))
    accepted = first_docs.filter(is_accepted()).select(seq_hash, F.lit(-1).alias("n"))
    rejection_counts = (
        received.unionByName(accepted).groupBy("_place").agg(F.sum("n").alias("n"))
    )
    rejected_hashes = rejection_counts.filter(F.col("n") > 0)
    return bloom_prefilter(
        docs.select("*", seq_hash), rejected_hashes, ["_place"]
    ).drop("_place")


def get_rejected_documents(docs: DataFrame, first_docs: DataFrame) -> DataFrame:
    """Return the rejected raw documents with ``well_id``, ``reason`` and ``failed_rules``.

    A fixed-size Bloom filter first drops wells whose only document is valid, so little more than
    the result is shuffled. The remaining documents are joined to their validation results on the
    unique ``ingest_seq``. Joining on ``well_id`` would cause skew by sending all documents that
    share a placeholder ID to one task.
    """
    wells_with_rejections = first_docs.filter((F.col("documents") > 1) | ~is_accepted())
    candidates = bloom_prefilter(with_well_id(docs), wells_with_rejections, ["well_id"])
    validation_results = cleaning.drop_missing(first_docs, ["well_id"]).select(
        "ingest_seq", FAILED_RULES, F.lit(True).alias("is_first")
    )
    is_unmatched = F.col("is_first").isNull()
    reason = (
        F.when(F.col("well_id").isNull(), MISSING_WELL_ID)
        .when(is_unmatched, DUPLICATE)
        .otherwise(INVALID)
    )
    rejected = candidates.join(validation_results, "ingest_seq", "left").filter(
        is_unmatched | ~is_valid()
    )
    return rejected.select(
        *docs.columns, "well_id", reason.alias("reason"), FAILED_RULES
    )


def transform_stats(first_docs: DataFrame) -> DataFrame:
    """Return one row counting documents by outcome and quality flags on each well's first document."""
    has_id = F.col("well_id").isNotNull()
    doc_count = F.col("documents")
    return first_docs.agg(
        sum_or_zero(doc_count).alias("total"),
        F.count_if(is_accepted()).alias("valid"),
        sum_or_zero(F.when(~has_id, doc_count)).alias("missing_well_id"),
        sum_or_zero(F.when(has_id, doc_count - 1)).alias("duplicates"),
        F.count_if(has_id & ~is_valid()).alias("validation_errors"),
        *(
            F.count_if(has_id & flag).alias(name)
            for name, flag in quality_flags().items()
        ),
    )
