"""Reject documents that fail fixed quality rules or are outliers for their language and source.

Text statistics vary by language and source, so only the two base rules use fixed thresholds. A
document's statistics form a feature vector, and the document is an outlier if that vector is far
from the robust estimate for its peer group (see :mod:`cistern.llm.mcd`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.llm.arrays import limit_arrow_batch_size
from cistern.llm.groups import with_group_aggregates
from cistern.llm.mcd import Mcd, fit_robust_estimates, squared_distance
from cistern.llm.storage import Materializer, scratch_tables, stored
from cistern.llm.text_statistics import STATISTICS, text_statistics
from cistern.operators.lookup import lookup_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PEERS = 100
# About one in a billion normally distributed vectors exceeds this. Real data has heavier tails.
MAX_DISTANCE = 7.3

# Feature expressions and their standard deviation floors. Lengths are log-transformed, and
# proportions use the arcsine square root transform to stabilize their variance.
_FEATURE_FLOORS = {
    "ln(n_words)": 0.25,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_punctuation / word_chars))": 0.03,
    "asin(sqrt(n_doubled_words / n_words))": 0.05,
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
    min_peers: int = MIN_PEERS,
    support: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, text statistics and the quality check result for each input row.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in
    repeated windows. These are never ``kept``, have a null ``distance`` and are excluded from
    fitting. Other documents are kept unless their Mahalanobis ``distance`` from their ``peers``
    exceeds ``max_distance``. The estimate tolerates an outlier fraction of up to ``1 - support``.

    Peers are rows with the same ``group_cols`` values, using null-safe equality. If a group has
    fewer than ``min_peers`` rows, grouping columns are dropped from the end until it is large
    enough, falling back to the whole table. If that is also too small, only the base rules apply.
    Duplicate rows are counted separately.
    """
    limit_arrow_batch_size(docs.sparkSession)
    mcd = Mcd(tuple(_FEATURE_FLOORS.values()), support)
    with scratch_tables(docs.sparkSession) as materialize:
        features = materialize(_compute_features(docs, group_cols))
        valid_docs = features.filter(~F.col("base_failed"))
        peer_groups = materialize(
            _resolve_peer_groups(valid_docs, min_peers, materialize)
        )
        groups_to_fit = materialize(peer_groups.select("group").distinct())
        candidates = valid_docs.select(F.explode("groups").alias("group"), "x")
        points = materialize(lookup_join(candidates, groups_to_fit, ["group"], "x"))
        estimates = fit_robust_estimates(points, mcd, materialize)

        peer_estimates = materialize(
            lookup_join(peer_groups, estimates, ["group"], "finest")
        )
        keyed_features = features.withColumn("finest", F.col("groups")[0])
        distance = F.sqrt(squared_distance(len(_FEATURE_FLOORS)))
        is_inlier = F.coalesce(distance <= max_distance, F.lit(True))
        results = lookup_join(
            keyed_features, peer_estimates, ["finest"], "doc_id", "left"
        ).select(
            "doc_id",
            *STATISTICS,
            "base_failed",
            (~F.col("base_failed") & is_inlier).alias("kept"),
            distance.alias("distance"),
            F.col("group").alias("peers"),
        )
        return stored(results)


def _compute_features(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute text statistics, the feature vector ``x`` and ``groups`` from finest to global."""
    group_keys = [
        F.to_json(F.struct(*group_cols[:depth]), {"ignoreNullFields": "false"})
        for depth in range(len(group_cols), -1, -1)
    ]
    doc_stats = docs.select(
        "doc_id",
        F.array(*group_keys).alias("groups"),
        text_statistics(F.col("text")).alias("counts"),
    ).select("doc_id", "groups", "counts.*")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, _FEATURE_FLOORS)))
    return doc_stats.withColumns({"base_failed": base_failed, "x": feature_vector})


def _resolve_peer_groups(
    valid_docs: DataFrame, min_peers: int, materialize: Materializer
) -> DataFrame:
    """Map each ``finest`` group to its smallest enclosing ``group`` that meets ``min_peers``."""
    group_hierarchy = materialize(
        valid_docs.groupBy("groups")
        .count()
        .select(F.col("groups")[0].alias("finest"), "count", F.posexplode("groups"))
        .withColumnRenamed("col", "group")
    )
    eligible_groups = with_group_aggregates(
        group_hierarchy, "group", "finest", F.col("n") >= min_peers, n=F.sum("count")
    )
    return eligible_groups.groupBy("finest").agg(
        F.min_by("group", "pos").alias("group")
    )
