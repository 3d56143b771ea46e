"""BI report across the well, vehicle and indicator marts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import percent_change
from cistern.plans.indicators.analysis import indicator_correlation
from cistern.plans.vehicles.analysis import (
    BASE_YEAR,
    LATEST_YEAR,
    adoption_growth,
    range_by_year,
)
from cistern.plans.wells.analysis import CATEGORY, COUNTY, DEPTH, SCORE, TYPE, YIELD
from cistern.plans.wells.report import Tables, build_report_tables
from cistern.sources.tables import create_metadata_df
from cistern.sources.warehouse import Report, Warehouse

# The only columns the report reads from the well and vehicle marts.
WELL_COLUMNS = ("well_id", COUNTY, TYPE, CATEGORY, DEPTH, YIELD, SCORE)
VEHICLE_COLUMNS = ("model_year", "electric_range")


def publish_bi_report(
    wells_df: DataFrame,
    vehicles_df: DataFrame,
    indicators_df: DataFrame,
    warehouse: Warehouse,
) -> Report:
    """Publish the ``bi`` report: the well and vehicle tables, and twelve ``headline_figures``.

    Each headline figure has a ``dataset``, a ``metric`` and a ``value`` (null if undefined).
    """
    well_tables = build_report_tables(wells_df)
    ranges_df = range_by_year(vehicles_df)
    metric_dfs = (
        _well_metrics(well_tables)
        + _vehicle_metrics(ranges_df)
        + _indicator_metrics(indicators_df)
    )
    report = warehouse.report("bi")
    report.publish(
        {
            "headline_figures": reduce(DataFrame.unionByName, metric_dfs),
            "vehicles/adoption_growth": adoption_growth(vehicles_df),
            "vehicles/range_by_year": ranges_df,
            **{f"wells/{name}": df for name, df in well_tables.items()},
        }
    )
    return report


def build_headline_metrics(
    warehouse: Warehouse, counts: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Union the published headline metrics with ``counts``, keyed by dataset and metric."""
    rows = [
        {"dataset": dataset, "metric": metric, "value": float(value)}
        for dataset, metrics in counts.items()
        for metric, value in metrics.items()
    ]
    counts_df = create_metadata_df(
        warehouse.spark, rows, "dataset string, metric string, value double"
    )
    return warehouse.report("bi").read("headline_figures").unionByName(counts_df)


def _unpivot_metrics(
    df: DataFrame, dataset: str, metrics: dict[str, Column]
) -> DataFrame:
    metric_cols = [value.cast("double").alias(name) for name, value in metrics.items()]
    wide_df = df.select(F.lit(dataset).alias("dataset"), *metric_cols)
    return wide_df.unpivot("dataset", list(metrics), "metric", "value")


def _well_metrics(tables: Tables) -> list[DataFrame]:
    summary_metrics = {
        "records": F.col("total_records"),
        "counties": F.col("unique_counties"),
        "mean_depth": F.col("avg_depth_m"),
        "mean_yield": F.col("avg_yield_m3_day"),
    }
    overall_corr_df = tables["depth_yield_correlation"].filter(F.col("scope") == "all")
    return [
        _unpivot_metrics(tables["summary_statistics"], "wells", summary_metrics),
        _unpivot_metrics(overall_corr_df, "wells", {"depth_yield_r": F.col("r")}),
    ]


def _vehicle_metrics(ranges_df: DataFrame) -> list[DataFrame]:
    def get_year_value(year: int, col_name: str) -> Column:
        return F.max(F.when(F.col("model_year") == year, F.col(col_name)))

    latest_count = F.zeroifnull(get_year_value(LATEST_YEAR, "vehicles"))
    base_count = get_year_value(BASE_YEAR, "vehicles")
    metrics = {
        "records": F.zeroifnull(F.sum("vehicles")),
        "growth_pct": percent_change(latest_count, base_count),
        f"mean_range_{BASE_YEAR}": get_year_value(BASE_YEAR, "mean_rated_range"),
        f"mean_range_{LATEST_YEAR}": get_year_value(LATEST_YEAR, "mean_rated_range"),
    }
    return [_unpivot_metrics(ranges_df, "vehicles", metrics)]


def _indicator_metrics(mart_df: DataFrame) -> list[DataFrame]:
    correlation_metrics = {
        "gdp_population_r": F.col("r"),
        "countries": F.col("countries"),
    }
    return [
        _unpivot_metrics(mart_df, "indicators", {"records": F.count("*")}),
        _unpivot_metrics(
            indicator_correlation(mart_df), "indicators", correlation_metrics
        ),
    ]
