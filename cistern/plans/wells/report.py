"""Build the well report: one table per panel of its five figures, plus text insights."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.sharing import as_scalar_struct
from cistern.functions.text import format_count, format_fixed, format_values
from cistern.operators.ranking import dominant_category
from cistern.operators.tally import WEIGHT, count_combinations
from cistern.parallel import run_concurrently
from cistern.plans.wells import analysis
from cistern.plans.wells.analysis import CATEGORY, COUNTY, DEPTH, SCORE, TYPE, YIELD
from cistern.sources.warehouse import Report, Warehouse
from cistern.sources.workspace import checkpoint

Tables = dict[str, DataFrame]

_FILLED_FIELDS_COLUMN = "filled_fields"


def publish_well_report(
    mart: DataFrame, warehouse: Warehouse, name: str = "wells"
) -> Report:
    """Publish the tables from :func:`build_report_tables` as one report."""
    report = warehouse.report(name)
    report.publish(build_report_tables(mart))
    return report


def build_report_tables(mart: DataFrame) -> Tables:
    """Return the report tables by name, skipping those whose input columns are missing.

    Most are derived from three small frequency tables. The mart is scanned five more times: for
    the scatter plot's thresholds, statistics and points, the heatmap and the outliers.
    """
    wells = mart.withColumn(_FILLED_FIELDS_COLUMN, _filled_fields(mart))

    def build_from_counts(
        build_tables: Callable[[DataFrame], Tables], *columns: str
    ) -> tuple[DataFrame, Tables]:
        group_keys = [
            name for name in (COUNTY, TYPE, *columns) if name in wells.columns
        ]
        counts = checkpoint(count_combinations(wells, *group_keys))
        return counts, build_tables(counts)

    (
        (labels, category_tables),
        (depths, depth_tables),
        (yields, yield_tables),
        pair_tables,
    ) = run_concurrently(
        mart.sparkSession,
        partial(
            build_from_counts,
            _build_category_tables,
            CATEGORY,
            SCORE,
            _FILLED_FIELDS_COLUMN,
        ),
        partial(build_from_counts, partial(_build_depth_tables, mart), DEPTH),
        partial(build_from_counts, _build_yield_tables, YIELD),
        partial(_build_depth_yield_tables, mart),
    )
    means = {
        analysis.MEAN_ALIASES[measure]: analysis.overall_mean(counts, measure)
        for measure, counts in ((DEPTH, depths), (YIELD, yields))
        if _has_columns(counts, measure)
    }
    summary = checkpoint(analysis.summary_statistics(labels).withColumns(means))
    tables = {
        "summary_statistics": summary,
        **category_tables,
        **depth_tables,
        **yield_tables,
        **pair_tables,
        "insights": build_insights(
            summary, labels, pair_tables.get("depth_yield_correlation")
        ),
    }
    if {DEPTH, YIELD, SCORE} & set(mart.columns):
        measure_counts = labels.unionByName(depths, allowMissingColumns=True)
        measure_counts = measure_counts.unionByName(yields, allowMissingColumns=True)
        tables["distribution_stats"] = analysis.distribution_stats(measure_counts)
    return tables


def _has_columns(df: DataFrame, *columns: str) -> bool:
    return set(columns) <= set(df.columns)


def _filled_fields(mart: DataFrame) -> Column:
    """Build a struct flagging non-null important fields with 1, to keep group cardinality low."""
    fields = [
        name for name in (DEPTH, *analysis.IMPORTANT_FIELDS) if name in mart.columns
    ]
    return F.struct(*(F.when(F.isnotnull(name), 1).alias(name) for name in fields))


def _build_category_tables(labels: DataFrame) -> Tables:
    tables = {
        f"{name}_shares": analysis.category_shares(labels, [name])
        for name in (TYPE, CATEGORY)
        if _has_columns(labels, name)
    }
    non_null_flags = labels.select(f"{_FILLED_FIELDS_COLUMN}.*", WEIGHT)
    tables["field_availability"] = analysis.field_availability(non_null_flags)
    if _has_columns(labels, COUNTY):
        tables["top_counties"] = analysis.top_counties(labels)
    if _has_columns(labels, SCORE):
        tables["completeness_histogram"] = analysis.completeness_histogram(labels)
    return tables


def _build_depth_tables(mart: DataFrame, depths: DataFrame) -> Tables:
    tables = {}
    if _has_columns(depths, DEPTH):
        tables["depth_histogram"] = analysis.depth_histogram(depths)
        tables["depth_band_counts"] = analysis.depth_band_counts(depths)
    if _has_columns(depths, DEPTH, COUNTY):
        tables["top_counties_by_depth"] = analysis.top_counties_by_mean(depths, [DEPTH])
    if _has_columns(depths, DEPTH, TYPE):
        fences = analysis.depth_fences(depths)
        tables["depth_box_stats"] = analysis.depth_box_stats(depths, fences)
        if _has_columns(mart, "well_id"):
            tables["depth_outliers"] = analysis.depth_outliers(mart, fences)
    return tables


def _build_yield_tables(yields: DataFrame) -> Tables:
    tables = {}
    if _has_columns(yields, YIELD):
        tables["yield_trimmed_histogram"] = analysis.yield_trimmed_histogram(yields)
    if _has_columns(yields, YIELD, COUNTY):
        tables["top_counties_by_yield"] = analysis.top_counties_by_mean(yields, [YIELD])
    if _has_columns(yields, YIELD, TYPE):
        tables["yield_by_source_type"] = analysis.yield_by_source_type(yields)
    return tables


def _build_depth_yield_tables(mart: DataFrame) -> Tables:
    if not _has_columns(mart, DEPTH, YIELD):
        return {}
    thresholds = analysis.compute_trim_thresholds(mart)
    pair_stats = checkpoint(analysis.pair_statistics(mart, thresholds))
    tables = {
        "depth_yield_trend": analysis.depth_yield_trend(pair_stats),
        "depth_yield_correlation": analysis.depth_yield_correlation(pair_stats),
    }
    if _has_columns(mart, "well_id"):
        tables["depth_yield_trimmed_points"] = analysis.trimmed_points(mart, thresholds)
    if _has_columns(mart, TYPE):
        tables["yield_heatmap"] = analysis.yield_heatmap(mart)
    return tables


def build_insights(
    summary: DataFrame, wells: DataFrame, correlations: DataFrame | None
) -> DataFrame:
    """Return the report insights as rows of ``line_no`` and ``sentence``.

    Sentences whose metric is unavailable are omitted without renumbering the rest.
    """
    county_count, avg_depth, avg_yield = (
        F.nullif(name, F.lit(0))
        for name in ("unique_counties", "avg_depth_m", "avg_yield_m3_day")
    )
    record_count = format_count(F.col("total_records"))
    sentences = {
        1: format_values(
            "Dataset contains {} groundwater source records", record_count
        ),
        2: format_values("Data covers {} counties", county_count),
        4: format_values("Average well depth: {} meters", format_fixed(avg_depth, 1)),
        5: format_values("Average yield: {} m³/day", format_fixed(avg_yield, 1)),
    }
    if _has_columns(wells, TYPE):
        summary = summary.withColumn(
            "dominant", as_scalar_struct(dominant_category(wells, TYPE))
        )
        label = F.col("dominant")[TYPE]
        count = format_count(F.col("dominant.n"))
        sentences[3] = format_values(
            "Most common source type: {} ({} records)", label, count
        )
    if correlations is not None:
        summary = summary.withColumn(
            "overall", as_scalar_struct(correlations.filter("scope = 'all'"))
        )
        sentences[6] = _correlation_sentence(F.col("overall.pairs"), F.col("overall.r"))

    lines = [
        F.struct(F.lit(line_no).alias("line_no"), sentences[line_no].alias("sentence"))
        for line_no in sorted(sentences)
    ]
    return summary.select(F.inline(F.array(*lines))).filter(F.isnotnull("sentence"))


def _correlation_sentence(pair_count: Column, r: Column) -> Column:
    sentence = format_values(
        "Depth-Yield correlation: {} ({})",
        F.coalesce(format_fixed(r, 3), F.lit("nan")),
        F.when(r > 0, "positive").otherwise("negative"),
    )
    return F.when(pair_count >= analysis.MIN_CORRELATION_PAIRS, sentence)
