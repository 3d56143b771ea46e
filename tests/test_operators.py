"""Operator tests on small tables, checked against hand-computed results, NumPy and pandas."""

import math
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cistern.functions import regression
from cistern.operators import boxplot, quantiles, ranking
from cistern.operators.aliases import resolve_aliases
from cistern.operators.correlation import pairwise_correlation
from cistern.operators.histogram import histogram
from cistern.operators.lookup import lookup_join, bloom_prefilter
from cistern.operators.merge import assign_surrogate_keys
from cistern.operators.profiling import field_availability
from cistern.operators.tally import count_combinations
from cistern.operators.trends import linear_trend
from cistern.queries import well_analysis_sql
from cistern.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def table(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns)).repartition(3)


def test_resolve_aliases_can_keep_falsy_values(table):
    docs = table(
        attrs=['{"A": 0, "a": 5}', '{"A": null, "a": ""}', '{"A": "0", "a": 5}']
    )

    def resolve(**options):
        rows = resolve_aliases(docs, {"v": ["A", "a"]}, **options).collect()
        return sorted(row.v for row in rows)

    assert resolve() == ["5|", "|", "|0"]
    assert resolve(skip_falsy=False) == ["0|", "|", "|0"]


def test_surrogate_keys_are_unique_and_deterministic(spark):
    keys = spark.range(50_000).select(F.col("id").cast("string").alias("key"))
    id_by_key = dict(
        collect_sorted_tuples(assign_surrogate_keys(keys, ["key"], "id", F.lit(41)))
    )
    assert len(set(id_by_key.values())) == 50_000 and min(id_by_key.values()) > 41
    assert (
        dict(
            collect_sorted_tuples(
                assign_surrogate_keys(keys.repartition(3), ["key"], "id", F.lit(41))
            )
        )
        == id_by_key
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_regular_join(table, how):
    df = table(key=["hot"] * 200 + ["cold", "absent", None], n=list(range(203)))
    lookup = table(key=["hot", "cold", "unused"], label=["a", "b", "c"])
    salted = lookup_join(df, lookup, ["key"], "n", how, max_broadcast_bytes=0)
    assert_same_rows(salted, df.join(lookup, "key", how))


def test_quantiles_trim_and_histogram_match_known_values(table):
    df = table(v=[1, 2, 3, 10, None])
    stats = quantiles.distribution_stats(df, "v", {"median": 0.5, "p95": 0.95})
    assert collect_sorted_tuples(stats) == [
        (4, 4.0, 1, Decimal("2.5"), Decimal("8.95"), 10)
    ]
    trimmed = quantiles.quantile_trim(
        df, quantiles.quantile_thresholds(df, ["v"], 0.95)
    )
    assert collect_sorted_tuples(trimmed) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(histogram(df, "v", 3)) == [
        (1, 1, 4, 3),
        (2, 4, 7, 0),
        (3, 7, 10, 1),
    ]


def test_quantiles_match_numpy(table):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(2000) ** 5,
        "narrow": 1000 + rng.random(500) / 1000,
        "repeats": rng.integers(-2, 3, 501).astype(float),
        "pair": np.array([-1e300, 1e300]),
        "single": np.array([7.0]),
    }
    df = table(
        key=[name for name, values in groups.items() for _ in values],
        v=np.concatenate(list(groups.values())),
    )
    probabilities = {
        f"q{index}": q for index, q in enumerate([0, 0.25, 0.5, 0.95, 0.999, 1])
    }
    for source in (df, count_combinations(df, "key", "v")):
        stats = collect_dicts(
            quantiles.distribution_stats(source, "v", probabilities, by=["key"])
        )
        assert len(stats) == len(groups)
        for row in stats:
            expected = np.quantile(groups[row["key"]], list(probabilities.values()))
            assert [row[name] for name in probabilities] == pytest.approx(
                expected, rel=1e-10
            )


def test_histogram_matches_numpy(table):
    values = np.random.default_rng(1).lognormal(size=3000)
    df = table(v=[*values, math.inf, math.nan, None])
    bins = histogram(df, "v", 50).orderBy("bin_no").collect()
    counts, edges = np.histogram(values, 50)
    assert [row.n for row in bins] == list(counts)
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == pytest.approx(
        edges
    )


def test_decimal_on_bin_edge_falls_into_upper_bin(table):
    df = table(v=[Decimal(n) / 10 for n in range(11)])
    bins = histogram(df, "v", 10).orderBy("bin_no").collect()
    assert [row.n for row in bins] == [1] * 9 + [2]


def test_histogram_centers_bins_on_constant_value(table):
    assert collect_sorted_tuples(histogram(table(v=[5, 5]), "v", 2)) == [
        (1, 4.5, 5.0, 0),
        (2, 5.0, 5.5, 2),
    ]


def test_box_stats(table):
    df = table(
        key=["a"] * 5 + ["b"] * 4 + ["c"], v=[1, 2, 3, 4, 100, 0, 0, 0, 40, None]
    )
    stats = boxplot.box_stats(df, "key", "v", boxplot.box_fences(df, "key", "v"))
    assert collect_sorted_tuples(stats) == [
        ("a", 5, 2, 3, 4, 1, 4, 1),
        ("b", 4, 0, 0, 10, 0, 10, 1),
        ("c", 0, None, None, None, None, None, 0),
    ]


def test_iterative_outlier_trim_matches_sql(spark, hostile_dir):
    wells = read_table(spark, hostile_dir, "well_mart").where("hole_depth_m > 0")
    trimmed = boxplot.trim_outliers_iteratively(wells, "source_type", "hole_depth_m")
    expected = run_sql(well_analysis_sql.DEPTH_OUTLIER_ROUNDS, hostile_dir)
    assert max(expected["rounds"].to_pylist()) > 1
    assert_same_rows(trimmed, expected)


def test_iterative_outlier_trim_converges_and_keeps_values_on_fence(table):
    groups = {"steep": [*range(1, 13), 20, 24, 45, 90, 400], "fence": [1, 1, 2, 3, 6]}
    expected = []
    for key, values in groups.items():
        data, rounds = np.array(values), -1
        is_inlier = None
        while is_inlier is None or not is_inlier.all():
            q1, q3 = np.quantile(data, [0.25, 0.75])
            is_inlier = (data >= q1 - 1.5 * (q3 - q1)) & (data <= q3 + 1.5 * (q3 - q1))
            data, rounds = data[is_inlier], rounds + 1
        min_max = float(data.min() / 10), float(data.max() / 10)
        expected.append(
            (key, len(values), rounds, len(data), *min_max, float(data.mean() / 10))
        )
    assert [row[2] for row in expected] == [3, 0]
    keys, decimals = zip(
        *((key, Decimal(v) / 10) for key in groups for v in groups[key])
    )
    assert_same_rows(
        boxplot.trim_outliers_iteratively(table(key=keys, v=decimals), "key", "v"),
        expected,
    )


@pytest.mark.parametrize("words, most", [(1, 10_000), (1024, 120)])
def test_bloom_prefilter_has_no_false_negatives(spark, words, most):
    df = spark.range(10_000)
    keys = spark.range(0, 10_000, 100)
    candidate_ids = {
        row.id for row in bloom_prefilter(df, keys, ["id"], words).collect()
    }
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) <= most


def test_top_k_by_mean_breaks_ties_by_key(table):
    df = table(key=["b", "a", "a", "a", "c"], v=[Decimal("0.1")] * 4 + [None])
    ranked = ranking.top_k_by_mean(df, "key", ["v"], 3)
    expected = [(1, "a", 0.1), (2, "b", 0.1), (3, "c", None)]
    assert collect_sorted_tuples(ranked.select("rank", "key", "mean")) == expected


def test_correlation_is_null_for_constant_column(table):
    df = table(x=[0.1] * 21, y=[float(n) for n in range(21)])
    x, y = F.col("x"), F.col("y")
    fit = df.agg(
        regression.correlation(x, y), regression.slope(x, y), regression.slope(y, x)
    )
    assert tuple(fit.first()) == (None, None, pytest.approx(0))


def test_linear_trend_requires_three_non_null_pairs(table):
    trend = linear_trend(table(x=[1, 2, 3, 4], y=[3, 5, 7, None]), "x", "y", points=2)
    assert_same_rows(trend, [(0, 1.0, 3.0, 2.0, 1.0), (1, 3.0, 7.0, 2.0, 1.0)])
    assert linear_trend(table(x=[1, 2], y=[3, 5]), "x", "y", points=2).isEmpty()


def test_availability_grade_thresholds_are_exclusive(table):
    df = table(**{f"has_{n}": [1] * n + [None] * (10 - n) for n in (9, 8, 5)})
    graded = field_availability(df, ["has_9", "has_8", "has_5", "absent"])
    assert collect_sorted_tuples(graded.select("present", "grade")) == [
        (5, "red"),
        (8, "orange"),
        (9, "green"),
    ]
    assert field_availability(df, ["absent"]).isEmpty()


def test_correlations_merged_across_blocks_match_pandas(spark):
    rng = np.random.default_rng(2)
    index = pd.MultiIndex.from_product(
        [range(5000), range(3)], names=["entity", "period"]
    )
    signal = rng.normal(size=len(index))
    wide = pd.DataFrame(
        {name: signal + rng.normal(size=len(index)) for name in "cab"}, index
    )
    wide = wide.assign(b=wide.b + 1e6, level=0.1).mask(
        rng.random((len(index), 4)) < 0.4
    )
    panel = wide.melt(ignore_index=False).dropna().reset_index()

    expected = []
    for a, b in combinations(sorted(wide), 2):
        pairs = wide[[a, b]].dropna()
        r = None if b == "level" else pairs[a].corr(pairs[b])
        expected.append(
            (a, b, len(pairs), pairs.index.get_level_values("entity").nunique(), r)
        )
    df = spark.createDataFrame(pa.Table.from_pandas(panel))
    assert_same_rows(pairwise_correlation(df, *panel.columns), expected)
