"""Group aggregates and connected components that tolerate heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.llm.storage import Materializer

SALT_BUCKETS = 16


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to each row, dropping the keys that fail ``having``.

    A window function would send all rows of a key to one task. Instead, each task partially
    aggregates its rows, and the summary is joined back with a salt derived from ``salt_by``. It is
    replicated only for the salts present for its key. Both sides of the join are reshuffled, which
    lets AQE further split a salted partition that is still too large.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS)))
    salt_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("salt"))).alias(
        "salts"
    )
    summary = salted.groupBy(key).agg(
        salt_mask, *(c.alias(name) for name, c in aggregates.items())
    )
    if having is not None:
        summary = summary.filter(having)
    replicated = (
        summary.withColumn("salt", F.explode(F.lit(list(range(SALT_BUCKETS)))))
        .filter(F.bit_get("salts", "salt") == 1)
        .drop("salts")
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Both the input and the result have the columns ``node`` and ``root``, with ``root < node``; the
    smallest node of a component has no row. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest, which takes only a few rounds even for a long chain.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(center: str, other: str) -> Column:
        return F.struct(F.col(center).alias("center"), F.col(other).alias("other"))

    return edges.select(
        F.inline(F.array(make_edge("node", "root"), make_edge("root", "node")))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = _symmetrize_edges(edges).groupBy("center")
    degrees = nodes.agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    return (
        degrees.filter(
            (F.col("least") < F.col("center")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "center", "other", least=F.min("other")
    )
    larger = neighbours.filter(F.col("other") > F.col("center"))
    return larger.select(
        F.col("other").alias("node"), F.least("center", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    neighbours = with_group_aggregates(edges, "node", "root", least=F.min("root"))
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()
