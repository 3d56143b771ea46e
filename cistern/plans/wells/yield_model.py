"""Estimate every well's yield with a ridge regression trained on wells with a measured yield.

Yields span orders of magnitude, so the model is linear in log yield: a factor per source type,
county and purpose, a depth exponent that varies by source type, and trends in depth to bedrock,
drilling year and location. Measured wells get out-of-fold predictions, so the reported error is
a holdout error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.functions.numbers import sum_or_zero
from cistern.operators.ridge import Term, cross_fit
from cistern.plans.wells import rules
from cistern.sources.warehouse import Report, Warehouse

NUM_FOLDS = 5
MIN_MEASURED_WELLS = 20

TERMS = (
    Term(per="source_type", slots=127, penalty=2),
    Term(per="county", slots=509, penalty=8),
    Term(per="abstraction_purpose", slots=127, penalty=3),
    Term("has_depth", per="source_type", slots=127, penalty=10),
    Term("log_depth"),
    Term("log_depth", per="source_type", slots=127, penalty=20),
    Term("log_bedrock_depth", penalty=20),
    Term("era", penalty=20),
    Term("east", penalty=20),
    Term("north", penalty=20),
)

# Clamp estimates to a range the mart can store, even for wells with extreme feature values.
_YIELD_LIMITS = (0.01, 1e8)


def _center_and_scale(column_name: str, bounds: tuple[float, float]) -> Column:
    """Scale a column from ``bounds`` to [-1, 1], mapping null and out-of-range values to 0."""
    low, high = bounds
    value = F.col(column_name).cast("double")
    return F.when(
        value.between(low, high), (2 * value - low - high) / (high - low)
    ).otherwise(0.0)


def _build_features(mart: DataFrame) -> DataFrame:
    depth = F.col("hole_depth_m")
    is_measured = F.coalesce(
        F.col("has_yield_data") & (F.col("yield_m3_day") > 0), F.lit(False)
    )
    return mart.withColumns(
        {
            "measured": is_measured,
            "fold": F.when(
                is_measured, F.pmod(F.xxhash64("well_id"), F.lit(NUM_FOLDS)).cast("int")
            ),
            "log_yield": F.when(is_measured, F.ln("yield_m3_day")),
            "has_depth": F.when(depth > 0, 1.0).otherwise(0.0),
            "log_depth": F.when(depth > 0, F.ln(depth / 30)).otherwise(0.0),
            "log_bedrock_depth": F.log1p(F.greatest("depth_to_bedrock_m", F.lit(0))),
            "era": _center_and_scale("drill_year", rules.DRILL_YEAR_RANGE),
            "east": _center_and_scale("coord_x", rules.GRID_X_RANGE_M),
            "north": _center_and_scale("coord_y", rules.GRID_Y_RANGE_M),
        }
    )


def estimate_yields(mart: DataFrame) -> DataFrame:
    """Add ``measured`` and ``estimated_yield``. Estimates are null if too few wells are measured."""
    features = _build_features(mart)
    model = cross_fit(
        features.filter("measured"), TERMS, "log_yield", F.col("fold"), NUM_FOLDS
    )
    if model.rows < MIN_MEASURED_WELLS:
        estimate = F.lit(None).cast("double")
    else:
        min_yield, max_yield = map(F.lit, _YIELD_LIMITS)
        estimate = F.least(
            F.greatest(F.exp(model.predict(F.col("fold"))), min_yield), max_yield
        )
    return features.select(*mart.columns, "measured", estimate.alias("estimated_yield"))


def holdout_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the log-yield RMSE of the model and of a baseline.

    The baseline predicts the geometric mean yield of each source type.
    """
    log_yield = F.ln("yield_m3_day")
    errors_by_type = (
        estimates.filter("measured")
        .groupBy("source_type")
        .agg(
            F.count("*").alias("wells"),
            F.sum((F.ln("estimated_yield") - log_yield) ** 2).alias("model"),
            (F.var_pop(log_yield) * F.count("*")).alias("baseline"),
        )
    )
    return errors_by_type.agg(
        sum_or_zero("wells").alias("measured_wells"),
        F.sqrt(F.sum("model") / F.sum("wells")).alias("held_out_error"),
        F.sqrt(F.sum("baseline") / F.sum("wells")).alias("baseline_error"),
    )


def publish_yield_estimates(mart: DataFrame, warehouse: Warehouse) -> Report:
    """Publish the ``estimates`` and ``error`` tables as the ``well_yields`` report."""
    estimates = estimate_yields(mart)
    report = warehouse.report("well_yields")
    report.publish(
        {
            "estimates": estimates.select("well_id", "measured", "estimated_yield"),
            "error": holdout_error(estimates),
        }
    )
    return report
