"""Tests for the error bounds of approximate statistics and the yield model's accuracy."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cistern.operators.quantiles import approx_distribution_stats
from cistern.operators.ridge import Term, cross_fit
from cistern.plans.wells import yield_model
from cistern.queries import well_analysis
from cistern.sources.tables import read_table
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.data import create_df, read_rows


def assert_approx_quantile(estimate, values, q):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((q - 0.001) * n), 1)
    max_rank = min(math.ceil((q + 0.001) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def group_values_by(data_dir, group_col, measure_col):
    groups = defaultdict(list)
    for well in read_rows(data_dir, "well_mart"):
        if well[group_col] is not None and well[measure_col] is not None:
            groups[well[group_col]].append(float(well[measure_col]))
    return groups


def test_county_distributions(spark, data_dir):
    rows = collect_dicts(well_analysis.approx_distribution_stats(spark, data_dir))
    expected = {
        (county, measure): values
        for measure in ("hole_depth_m", "yield_m3_day")
        for county, values in group_values_by(data_dir, "county", measure).items()
    }
    assert sorted((row["county"], row["measure"]) for row in rows) == sorted(expected)
    for row in rows:
        values = expected[row["county"], row["measure"]]
        assert (row["n"], row["minimum"], row["maximum"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert row["mean"] == pytest.approx(np.mean(values))
        assert_approx_quantile(row["median"], values, 0.5)
        assert_approx_quantile(row["p95"], values, 0.95)


def test_merged_sketches_stay_within_error_bound(spark):
    df = spark.range(300_000, numPartitions=16).select(
        (F.xxhash64("id") % 10**6).alias("v")
    )
    row = approx_distribution_stats(df, "v", {"median": 0.5, "p95": 0.95}).first()
    values = df.toArrow()["v"].to_pylist()
    assert_approx_quantile(row.median, values, 0.5)
    assert_approx_quantile(row.p95, values, 0.95)


def test_box_stats(spark, data_dir):
    rows = collect_dicts(well_analysis.approx_depth_box_stats(spark, data_dir))
    expected = group_values_by(data_dir, "source_type", "hole_depth_m")
    assert sorted(row["source_type"] for row in rows) == sorted(expected)
    for row in rows:
        depths, q1, q3 = expected[row["source_type"]], row["q1"], row["q3"]
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert_approx_quantile(row[name], depths, q)
        iqr_margin = 1.5 * (q3 - q1) + 1e-9
        inliers = [
            depth for depth in depths if q1 - iqr_margin <= depth <= q3 + iqr_margin
        ]
        assert (row["n"], row["outliers"]) == (len(depths), len(depths) - len(inliers))
        assert (row["whisker_low"], row["whisker_high"]) == (
            min(*inliers, q1),
            max(*inliers, q3),
        )


def test_trimmed_trend(spark, data_dir):
    (row,) = collect_dicts(well_analysis.approx_trimmed_trend(spark, data_dir))
    measures = [
        (w["hole_depth_m"], w["yield_m3_day"]) for w in read_rows(data_dir, "well_mart")
    ]
    pairs = np.array([pair for pair in measures if None not in pair], float)
    if not len(pairs):
        assert list(row.values()) == [0, None, None, 0, None, None, None]
        return
    assert_approx_quantile(row["depth_cut"], pairs[:, 0], 0.95)
    assert_approx_quantile(row["yield_cut"], pairs[:, 1], 0.95)
    x, y = pairs[(pairs <= [row["depth_cut"], row["yield_cut"]]).all(axis=1)].T
    assert (row["pairs"], row["kept"]) == (len(pairs), len(x))
    expected_fit = [*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1]]
    assert [row["slope"], row["intercept"], row["r"]] == pytest.approx(expected_fit)


def test_cross_fit_matches_per_fold_least_squares(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    z = rng.normal(size=200)
    fold = np.arange(200) % 3
    y = 1 + 2 * x - z + rng.normal(size=200)
    df = spark.createDataFrame(
        np.column_stack([x, z, y, fold]).tolist(), ["x", "z", "y", "fold"]
    )
    terms = [Term("x", penalty=0), Term("z", penalty=0)]
    model = cross_fit(df, terms, "y", F.col("fold").cast("int"), folds=3)
    design_matrix = np.column_stack([np.ones(200), x, z])
    for held_out in range(4):
        train_mask = fold != held_out
        expected, *_ = np.linalg.lstsq(design_matrix[train_mask], y[train_mask])
        assert model.coefficients[held_out] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("wells", [1800, 4000])
def test_yield_model_beats_source_type_mean_baseline(
    spark, data_root, warehouse, wells
):
    mart = random.Random(0).sample(read_rows(data_root / "sf0.01", "well_mart"), wells)
    report = yield_model.publish_yield_estimates(
        create_df(spark, "well_mart", mart), warehouse
    )
    estimates = {row["well_id"]: row for row in collect_dicts(report.read("estimates"))}

    log_yields_by_type = defaultdict(list)
    residuals = []
    for well in mart:
        estimate = estimates[well["well_id"]]
        assert estimate["measured"] == bool(
            well["has_yield_data"] and well["yield_m3_day"]
        )
        if estimate["measured"]:
            log_yields_by_type[well["source_type"]].append(
                math.log(well["yield_m3_day"])
            )
            residuals.append(
                math.log(estimate["estimated_yield"]) - math.log(well["yield_m3_day"])
            )
    rmse = math.sqrt(np.mean(np.square(residuals)))
    baseline_rmse = math.sqrt(
        sum(np.var(v) * len(v) for v in log_yields_by_type.values()) / len(residuals)
    )
    assert len(residuals) >= 1000 and rmse < 0.9 * baseline_rmse
    assert list(report.read("error").first()) == pytest.approx(
        [len(residuals), rmse, baseline_rmse]
    )


def collect_yield_estimates(mart_df):
    return dict(
        collect_sorted_tuples(
            yield_model.estimate_yields(mart_df).select("well_id", "estimated_yield")
        )
    )


def test_estimates_are_positive_and_deterministic_for_all_wells(spark, hostile_dir):
    mart_df = read_table(spark, hostile_dir, "well_mart")
    estimates = collect_yield_estimates(mart_df)
    assert len(estimates) == mart_df.count()
    assert all(0 < estimate < math.inf for estimate in estimates.values())
    assert collect_yield_estimates(mart_df.repartition(5)) == estimates


def test_estimates_have_no_target_leakage(spark, hostile_dir):
    mart = read_rows(hostile_dir, "well_mart")
    before = collect_yield_estimates(create_df(spark, "well_mart", mart))
    well = next(w for w in mart if w["has_yield_data"] and (w["yield_m3_day"] or 0) > 0)
    well["yield_m3_day"] = Decimal(900_000)
    after = collect_yield_estimates(create_df(spark, "well_mart", mart))
    assert after != before and after[well["well_id"]] == before[well["well_id"]]


@pytest.mark.parametrize(
    "measured, estimate", [(0, None), (19, None), (20, pytest.approx(5, 1e-5))]
)
def test_estimates_require_twenty_measured_wells(spark, measured, estimate):
    mart = [
        {"well_id": f"W{n}", "has_yield_data": n < measured, "yield_m3_day": Decimal(5)}
        for n in range(25)
    ]
    assert (
        list(collect_yield_estimates(create_df(spark, "well_mart", mart)).values())
        == [estimate] * 25
    )
