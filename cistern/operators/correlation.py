"""Correlation matrix for panel data (variables by entity and period) with missing values."""

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = """
    variable_a string, variable_b string, pairs bigint, entities bigint, mean_a double,
    mean_b double, aa double, bb double, ab double, ends_a array<double>, ends_b array<double>"""
_ENTITIES_PER_BLOCK = 2048

# Pickle this module by value so executors can run _sum_blocks without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pairwise_correlation(
    df: DataFrame, entity_col: str, period_col: str, variable_col: str, value_col: str
) -> DataFrame:
    """Compute Pearson's ``r`` for each variable pair, using pairwise-complete observations.

    The input must have at most one finite value per entity, period and variable, so an entity has
    at most periods times variables rows. Returns ``variable_a``, ``variable_b`` (which sorts after
    it), the observation count ``pairs``, the number of distinct ``entities`` in those observations,
    and ``r``, which is null if either variable is constant.

    A self-join would emit a row for every pair of values in an entity-period. Instead, each task
    reduces each block of entities to a matrix of centred sums, and Spark merges the matrices.
    """
    cells = F.collect_list(F.struct(period_col, variable_col, value_col)).alias("cells")
    moments = (
        df.groupBy(entity_col)
        .agg(cells)
        .select("cells")
        .mapInArrow(_sum_blocks, _MOMENTS_SCHEMA)
    )

    pair_key = ["variable_a", "variable_b"]
    n_obs = F.col("pairs")
    window = Window.partitionBy(*pair_key)

    def centre_mean(name: str) -> Column:
        return F.col(name) - F.sum(n_obs * F.col(name)).over(window) / F.sum(
            n_obs
        ).over(window)

    def comoment(x: str, y: str) -> Column:
        return F.sum(F.col(x + y) + n_obs * F.col(f"shift_{x}") * F.col(f"shift_{y}"))

    def has_variance(bounds_col: str) -> Column:
        return F.min(F.array_min(bounds_col)) < F.max(F.array_max(bounds_col))

    r = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a")) * F.sqrt(comoment("b", "b"))
    )
    return (
        moments.withColumns(
            {"shift_a": centre_mean("mean_a"), "shift_b": centre_mean("mean_b")}
        )
        .groupBy(*pair_key)
        .agg(
            F.sum(n_obs).alias("pairs"),
            F.sum("entities").alias("entities"),
            F.when(has_variance("ends_a") & has_variance("ends_b"), r).alias("r"),
        )
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ENTITIES_PER_BLOCK):
            if moments := list(
                _compute_moments(batch["cells"].slice(start, _ENTITIES_PER_BLOCK))
            ):
                yield pa.RecordBatch.from_pylist(moments)


def _compute_moments(entities: pa.ListArray) -> Iterator[dict]:
    periods, variables, values = entities.flatten().flatten()
    periods = periods.dictionary_encode()
    variables = variables.dictionary_encode()
    entity_idx = np.repeat(np.arange(len(entities)), pc.list_value_length(entities))
    panel = np.full(
        (len(variables.dictionary), len(entities), len(periods.dictionary)), np.nan
    )
    panel[variables.indices.to_numpy(), entity_idx, periods.indices.to_numpy()] = (
        values.to_numpy()
    )
    matrices = dict(zip(variables.dictionary.to_pylist(), panel))

    for name_a, name_b in combinations(sorted(matrices), 2):
        valid_mask = ~(np.isnan(matrices[name_a]) | np.isnan(matrices[name_b]))
        if valid_mask.any():
            a = matrices[name_a][valid_mask]
            b = matrices[name_b][valid_mask]
            centred_a, centred_b = a - a.mean(), b - b.mean()
            yield {
                "variable_a": name_a,
                "variable_b": name_b,
                "pairs": len(a),
                "entities": valid_mask.any(axis=1).sum(),
                "mean_a": a.mean(),
                "mean_b": b.mean(),
                "aa": (centred_a * centred_a).sum(),
                "bb": (centred_b * centred_b).sum(),
                "ab": (centred_a * centred_b).sum(),
                "ends_a": [a.min(), a.max()],
                "ends_b": [b.min(), b.max()],
            }
