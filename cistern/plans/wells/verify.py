"""Well mart verification: post-load summaries and row-level data quality checks."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import sum_or_zero
from cistern.functions.text import format_fixed, format_values
from cistern.operators.cleaning import drop_missing
from cistern.operators.ranking import top_k_rows, value_counts
from cistern.operators.validation import has_max_length, count_violations
from cistern.plans.wells import rules
from cistern.sources.warehouse import Report, Warehouse

_ID_LABEL_WIDTH = 20


def mart_counts(mart: DataFrame, top_counties: int = 10) -> DataFrame:
    """Count wells overall, in the top counties, by source type and by yield category."""
    counts = value_counts(
        mart, ["county", "source_type", "yield_category"], ["yield_category"]
    )
    # Each well is in exactly one yield category (including null), so sum those to avoid another scan.
    well_count = sum_or_zero(
        F.when(F.col("dimension") == "yield_category", F.col("n"))
    ).alias("wells")
    total = counts.agg(
        F.lit("total").alias("section"), F.lit(1).alias("rank"), well_count
    )
    is_included = (F.col("dimension") != "county") | (F.col("rank") <= top_counties)
    sections = counts.filter(is_included).select(
        F.col("dimension").alias("section"), "rank", "label", F.col("n").alias("wells")
    )
    return sections.unionByName(total, allowMissingColumns=True)


def quality_summary(mart: DataFrame) -> DataFrame:
    """Return one row with mean completeness and counts of wells with yield, depth and location data."""
    score = F.col("data_completeness_score")
    exact_mean = F.try_divide(F.sum(score).cast("decimal(20,0)"), F.count(score))
    return mart.agg(
        F.count("*").alias("wells"),
        exact_mean.cast("decimal(12,2)").alias("avg_score"),
        F.count_if("has_yield_data").alias("with_yield"),
        F.count_if("has_depth_data").alias("with_depth"),
        F.count_if("has_location_data").alias("with_location"),
    )


def most_complete_wells(mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` wells by completeness among those with a county, adding display labels."""
    wells = drop_missing(mart, ["county"]).select(
        "well_id", "county", "source_type", "hole_depth_m", "data_completeness_score"
    )
    depth = F.col("hole_depth_m")
    formatted_depth = format_values("{}m", format_fixed(depth, 1))
    top_wells = top_k_rows(
        wells, [F.desc_nulls_last("data_completeness_score"), F.asc("well_id")], k
    )
    return top_wells.withColumns(
        {
            "id_label": F.substring("well_id", 1, _ID_LABEL_WIDTH),
            "depth_label": F.when(depth != 0, formatted_depth).otherwise("N/A"),
        }
    )


def record_violations(records: DataFrame) -> DataFrame:
    """Count violations of each validation rule in mart rows or records pending load.

    The transform cannot produce invalid rows, but older loads and other producers can.
    """
    widths = {
        **rules.TRUNCATION_WIDTHS,
        **rules.LABEL_WIDTHS,
        "yield_category": rules.CATEGORY_WIDTH,
    }
    ranges = {
        "hole_depth_m": rules.HOLE_DEPTH_RANGE_M,
        "depth_to_bedrock_m": rules.BEDROCK_DEPTH_RANGE_M,
        "drill_year": rules.DRILL_YEAR_RANGE,
        "yield_m3_day": (0, sys.float_info.max),
        "data_completeness_score": (0, 100),
    }
    checks = {
        **{
            f"{name} is required": F.isnotnull(name)
            for name in ("well_id", *rules.DEFAULTS)
        },
        **{
            f"{name} fits its width": has_max_length(name, width)
            for name, width in widths.items()
        },
        **{
            f"{name} is in range": F.col(name).between(*bounds)
            for name, bounds in ranges.items()
        },
    }
    return count_violations(records, checks)


def publish_verification(mart: DataFrame, warehouse: Warehouse) -> Report:
    """Publish the counts, quality summary and most complete wells as ``well_verification``."""
    report = warehouse.report("well_verification")
    report.publish(
        {
            "counts": mart_counts(mart),
            "quality_summary": quality_summary(mart),
            "most_complete_wells": most_complete_wells(mart),
        }
    )
    return report
