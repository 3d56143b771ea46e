"""Data quality and reconciliation checks across datasets and layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import percent, sum_or_zero
from cistern.functions.text import blank_to_null
from cistern.operators.validation import is_valid
from cistern.plans.indicators.mart import validate_observations
from cistern.plans.vehicles.mart import validate_changes
from cistern.plans.wells import transform


def _union_datasets(**datasets: DataFrame) -> DataFrame:
    labeled_dfs = [
        df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def quality_rate(
    docs_df: DataFrame, changes_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return the percentage of staged rows passing mart validation, per dataset and for ``all``."""

    def count_total_and_valid(validated_df: DataFrame) -> DataFrame:
        return validated_df.agg(
            F.count("*").alias("total"), F.count_if(is_valid()).alias("valid")
        )

    well_counts_df = transform.get_first_documents(docs_df, columns=[]).agg(
        sum_or_zero("documents").alias("total"),
        F.count_if(transform.is_accepted()).alias("valid"),
    )
    counts_df = _union_datasets(
        wells=well_counts_df,
        vehicles=count_total_and_valid(validate_changes(changes_df)),
        indicators=count_total_and_valid(validate_observations(observations_df)),
    )
    return (
        counts_df.rollup("dataset")
        .agg(F.sum("total").alias("total"), F.sum("valid").alias("valid"))
        .fillna({"dataset": "all"})
        .withColumn("quality_pct", percent(F.col("valid"), F.col("total")))
    )


def reconcile_row_counts(
    staged_df: DataFrame, mart_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with each layer's row count and the number of shared and unmatched keys.

    Keys from both layers are counted in a single aggregation, which avoids a join and partially
    aggregates hot keys before the shuffle.
    """
    staged_keys_df = staged_df.select(blank_to_null(F.col(key)), F.lit(True))
    all_keys_df = staged_keys_df.union(mart_df.select(key, F.lit(False))).toDF(
        key, "is_staged"
    )
    key_counts_df = all_keys_df.groupBy(key).agg(
        F.count_if("is_staged").alias("staged"),
        F.count_if(~F.col("is_staged")).alias("stored"),
    )
    in_staging = F.isnotnull(key) & (F.col("staged") > 0)
    in_mart = F.col("stored") > 0
    return key_counts_df.agg(
        sum_or_zero("staged").alias("staged_rows"),
        sum_or_zero("stored").alias("mart_rows"),
        sum_or_zero(F.when(F.isnull(key), F.col("staged"))).alias("keyless_rows"),
        F.count_if(in_staging & in_mart).alias("keys_in_both"),
        F.count_if(in_staging & ~in_mart).alias("keys_only_staged"),
        F.count_if(~in_staging & in_mart).alias("keys_only_mart"),
    )


def reconcile_layers(
    docs_df: DataFrame,
    wells_df: DataFrame,
    changes_df: DataFrame,
    vehicles_df: DataFrame,
) -> DataFrame:
    """Run :func:`reconcile_row_counts` for wells and vehicles.

    Staged keys are first normalized to the form stored in the marts.
    """
    well_ids_df = transform.truncate_and_fill_defaults(transform.with_well_id(docs_df))
    return _union_datasets(
        wells=reconcile_row_counts(well_ids_df, wells_df, "well_id"),
        vehicles=reconcile_row_counts(
            validate_changes(changes_df), vehicles_df, "vehicle_id"
        ),
    )
