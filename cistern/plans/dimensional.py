"""Star schema over the three marts: narrow fact tables with conformed dimensions.

Each surrogate key is a 64-bit hash of the dimension's attributes. Fact tables can therefore compute
their foreign keys without a dimension join, avoiding skew from a dominant county or make, and keys
stay stable across publications. Members with null attributes get a key like any other.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.bands import cut_bins
from cistern.parallel import run_concurrently
from cistern.plans.wells.rules import DEPTH_BANDS
from cistern.sources.warehouse import Report, Warehouse
from cistern.sources.workspace import checkpoint

DIMENSIONS = {
    "county": ("county",),
    "year": ("year", "decade"),
    "source_type": ("source_type",),
    "well_class": (
        "abstraction_purpose",
        "depth_category",
        "yield_category",
        "location_accuracy",
    ),
    "vehicle_model": ("make", "model", "ev_type"),
    "country": ("country",),
    "indicator": ("indicator",),
}


@dataclass(frozen=True)
class FactSpec:
    """The dimensions a fact table references and the source columns it includes."""

    dimensions: Sequence[str]
    columns: Sequence[str]


FACTS = {
    "wells": FactSpec(
        dimensions=("county", "year", "source_type", "well_class"),
        columns=(
            "well_id",
            "source_name",
            "townland",
            "hole_depth_m",
            "depth_to_bedrock_m",
            "yield_m3_day",
            "coord_x",
            "coord_y",
            "data_completeness_score",
            "has_yield_data",
            "has_depth_data",
            "has_location_data",
        ),
    ),
    "vehicles": FactSpec(
        dimensions=("county", "year", "vehicle_model"),
        columns=("vehicle_id", "electric_range", "modified_at"),
    ),
    "indicators": FactSpec(
        dimensions=("country", "indicator", "year"),
        columns=("value", "fetched_at"),
    ),
}


def _key(dimension: str) -> Column:
    # Hash the JSON because (null, "a") and ("a", null) collide if the columns are hashed directly.
    return F.xxhash64(F.to_json(F.struct(*DIMENSIONS[dimension]))).alias(
        f"{dimension}_key"
    )


def _build_dimension(name: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    source_dfs = [
        sources[fact] for fact, spec in FACTS.items() if name in spec.dimensions
    ]
    members_df = reduce(
        DataFrame.union, [df.select(*DIMENSIONS[name]) for df in source_dfs]
    ).distinct()
    dim_df = checkpoint(members_df.select(_key(name), "*"))
    if not dim_df.groupBy(f"{name}_key").count().filter(F.col("count") > 1).isEmpty():
        raise ValueError(f"Two members of the dimension {name} hash to the same key")
    return dim_df


def build_star_schema(
    wells_df: DataFrame, vehicles_df: DataFrame, indicators_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``dim_<dimension>`` and ``fact_<dataset>`` tables, with one fact per mart row."""

    def add_year_columns(df: DataFrame, year_col: str) -> DataFrame:
        decade = (F.floor(F.col(year_col) / 10) * 10).try_cast("int")
        return df.withColumns({"year": F.col(year_col), "decade": decade})

    binned_wells_df = wells_df.withColumn(
        "depth_category", cut_bins(F.col("hole_depth_m"), DEPTH_BANDS)
    )
    sources = {
        "wells": add_year_columns(binned_wells_df, "drill_year"),
        "vehicles": add_year_columns(vehicles_df, "model_year"),
        "indicators": add_year_columns(indicators_df, "year"),
    }
    dim_builders = [partial(_build_dimension, name, sources) for name in DIMENSIONS]
    dim_dfs = run_concurrently(wells_df.sparkSession, *dim_builders)
    tables = {f"dim_{name}": df for name, df in zip(DIMENSIONS, dim_dfs)}
    for name, spec in FACTS.items():
        tables[f"fact_{name}"] = sources[name].select(
            *map(_key, spec.dimensions), *spec.columns
        )
    return tables


def publish_dimensional_mart(
    wells_df: DataFrame,
    vehicles_df: DataFrame,
    indicators_df: DataFrame,
    warehouse: Warehouse,
) -> Report:
    """Publish all tables from :func:`build_star_schema` together as the ``dimensional`` report."""
    report = warehouse.report("dimensional")
    report.publish(build_star_schema(wells_df, vehicles_df, indicators_df))
    return report


def build_table_catalog(report: Report) -> DataFrame:
    """List each published table with its ``role``, key columns and row count."""

    def describe_table(name: str) -> DataFrame:
        df = report.read(name)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit("fact" if name.startswith("fact_") else "dimension").alias("role"),
            F.lit(",".join(c for c in df.columns if c.endswith("_key"))).alias(
                "key_columns"
            ),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.union, map(describe_table, report.names()))
