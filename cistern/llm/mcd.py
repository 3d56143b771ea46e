"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The MCD estimate is the mean and covariance of the fixed-size subset of a group with the smallest
covariance determinant. A concentration step (C-step) refits on the rows nearest to the current
estimate, which never increases the determinant (Rousseeuw and Van Driessen, 1999). Each step is
one aggregation: moments are summed per narrow distance band, then the nearest bands are combined.
A task therefore handles at most a few hundred aggregated rows per group, regardless of group size.

As in Boudt et al. (2020), each variance is regularized by adding a floor, so constant columns do
not make the covariance singular.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.llm.storage import Materializer
from cistern.operators.lookup import lookup_join

_BANDS_PER_DOUBLING = 8
_BAND_LIMITS = (-64, 160)
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349
_ESTIMATE_SCHEMA = """
    group string, center array<double>, whitener array<double>, log_det double, gain double"""


@dataclass(frozen=True)
class Mcd:
    """Configuration of the MCD estimator.

    ``floors`` holds one standard deviation per feature, below which differences are negligible.
    ``support`` is the fraction of rows to fit, so up to ``1 - support`` of a group may be outliers.
    Iteration stops when no log determinant decreases by more than ``tolerance``, or after
    ``max_steps``.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.02
    max_steps: int = 20

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.floors, default=0) <= 0:
            raise ValueError(
                "support must be from 0.5 to below 1, and all floors positive"
            )


def fit_robust_estimates(
    points: DataFrame, mcd: Mcd, materialize: Materializer
) -> DataFrame:
    """Fit a ``center`` and ``whitener`` per ``group`` from a materialized table of vectors ``x``.

    Estimates are initialized from the medians and quartile ranges. A final reweighting step refits
    on all inliers, which improves statistical efficiency without reducing robustness.
    """
    estimates = materialize(_initialize_estimates(points, mcd.floors))
    for _ in range(mcd.max_steps):
        estimates = materialize(_update_estimates(points, estimates, mcd, _concentrate))
        if (estimates.agg(F.max("gain")).first()[0] or 0) <= mcd.tolerance:
            break
    return materialize(_update_estimates(points, estimates, mcd, _reweight)).select(
        "group", "center", "whitener"
    )


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` given its ``center`` and ``whitener``."""
    whitened = (
        " + ".join(
            f"whitener[{i * n_features + j}] * (x[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({element}, 2)" for element in whitened))


def _initialize_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    medians, whitener = [], []
    for i, floor in enumerate(floors):
        # Quantize to bound the number of distinct values that the exact percentile must count.
        quantized = F.rint(F.col("x")[i] * (2 / floor)) * (floor / 2)
        quartiles = F.percentile(quantized, [0.25, 0.5, 0.75])
        # Use the quartile closer to the median, since one-sided outliers may distort the other.
        half_range = F.least(quartiles[2] - quartiles[1], quartiles[1] - quartiles[0])
        scale = F.hypot(2 * half_range / _NORMAL_IQR, F.lit(floor))
        medians.append(quartiles[1])
        whitener += [1 / scale if i == j else F.lit(0.0) for j in range(len(floors))]
    return points.groupBy("group").agg(
        F.array(*medians).alias("center"),
        F.array(*whitener).alias("whitener"),
        F.lit(math.inf).alias("log_det"),
    )


def _update_estimates(
    points: DataFrame,
    estimates: DataFrame,
    mcd: Mcd,
    estimate_fn: Callable[[pa.Table, Mcd], pa.Table],
) -> DataFrame:
    # Prepend a constant 1 so that the pairwise products also yield the count and the sums.
    terms = ["1D", *(f"x[{i}]" for i in range(len(mcd.floors)))]
    pairs = zip(*np.triu_indices(len(terms)), strict=True)
    moments = F.expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in pairs)})"
    )
    min_band, max_band = (F.lit(limit) for limit in _BAND_LIMITS)
    band = F.ceil(F.log2(squared_distance(len(mcd.floors))) * _BANDS_PER_DOUBLING)
    return (
        lookup_join(points, estimates, ["group"], "x")
        .groupBy("group", F.least(F.greatest(band, min_band), max_band).alias("band"))
        .agg(moments.alias("moments"), F.max("log_det").alias("log_det"))
        .groupBy("group")
        .applyInArrow(
            lambda bands: estimate_fn(bands.sort_by("band"), mcd), _ESTIMATE_SCHEMA
        )
    )


def _concentrate(bands: pa.Table, mcd: Mcd) -> pa.Table:
    counts = _extract_moments(bands)[:, 0]
    remaining_support = mcd.support * counts.sum() - (np.cumsum(counts) - counts)
    return _estimate_from_bands(
        bands, np.clip(remaining_support / counts, 0, 1), mcd.support, mcd.floors
    )


def _reweight(bands: pa.Table, mcd: Mcd) -> pa.Table:
    cutoff = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(mcd.floors))
    inlier_mask = bands["band"].to_numpy() <= math.ceil(
        math.log2(cutoff) * _BANDS_PER_DOUBLING
    )
    inlier_mask[0] = True
    return _estimate_from_bands(bands, inlier_mask, _REWEIGHTING_QUANTILE, mcd.floors)


def _estimate_from_bands(
    bands: pa.Table, weights: np.ndarray, support: float, floors: Sequence[float]
) -> pa.Table:
    """Fit an estimate to weighted bands representing the innermost ``support`` fraction of rows."""
    n_features = len(floors)
    products = np.zeros((n_features + 1, n_features + 1))
    products[np.triu_indices(n_features + 1)] = weights @ _extract_moments(bands)
    means = (products + np.triu(products, 1).T) / products[0, 0]
    center = means[0, 1:]
    # Consistency correction: a truncated normal has this fraction of the full variance.
    variance_ratio = (
        chi_squared_cdf(chi_squared_quantile(support, n_features), n_features + 2)
        / support
    )
    covariance = (means[1:, 1:] - np.outer(center, center)) / variance_ratio
    cholesky_factor = np.linalg.cholesky(covariance + np.diag(np.square(floors)))
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "group": bands["group"][:1],
            "center": [center],
            "whitener": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [bands["log_det"][0].as_py() - log_det],
        }
    )


def _extract_moments(bands: pa.Table) -> np.ndarray:
    return (
        bands["moments"].combine_chunks().flatten().to_numpy().reshape(len(bands), -1)
    )


def chi_squared_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-squared CDF from its power series. Intended for moderate values only."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    while term > 1e-15 * total:
        shape += 1
        term *= half_value / shape
        total += term
    return total


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_squared_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high
