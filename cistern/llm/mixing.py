"""Mix sources according to target weights, rounding copy counts with pivotal sampling.

All documents in a source have the same fractional expected copy count. Rounding each independently
would miss the source's target by an error that grows with the source size. Pivotal sampling
(Deville and Tillé, 1998) instead transfers probability between two undecided documents until one
reaches 0 or 1, preserving their combined expected word count. Each small group passes its one
undecided document up a reduction tree, which bounds the size of every aggregation. All row
processing stays in the JVM.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.functions.sharing import evaluate_once
from cistern.llm.columns import (
    WORD,
    let,
    literal,
    uniform,
    unwrap_rows,
    version,
    wrap_rows,
)
from cistern.llm.storage import Materializer, scratch_tables, stored
from cistern.operators.lookup import lookup_join

FAN_IN = 64


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights for :func:`build_mixing_plan`. Unlisted and null sources get ``default``."""
    source_weight = F.try_element_at(
        literal(dict(weights), "map<string,double>"), F.col("source")
    )
    return F.coalesce(source_weight, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Cycle weights for :func:`build_mixing_plan` over sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return literal(list(weights), "array<double>")[source_index % len(weights)]


def build_mixing_plan(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weight`` is evaluated on a table with one row per ``source`` and its ``source_size`` in
    words; see :func:`with_source_targets` for the targets. The result has one row per input row:
    ``doc_id``, ``version``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Each document gets ``target / source_size`` copies, rounded down or up. The document left
    undecided at the root of its source's reduction tree is rounded to the nearest integer, so a
    source misses its target by at most half of its largest document. Null is treated as a separate
    source. Rows with the same source, id and text are sampled as one document of their combined
    size and get the same copy count. Documents without words are rounded independently, and a
    source without words gets no copies. The result is deterministic for the given rows and seed.
    """
    if total_share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("total_share must be at least 0, max_copies 1 and fan_in 2")
    with scratch_tables(docs.sparkSession) as materialize:
        word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
            "long"
        )
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                version().alias("version"),
                _source_join_key().alias("stratum"),
                word_count.alias("size"),
            )
        )
        sources = doc_sizes.groupBy("stratum", "source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        targets = materialize(
            with_source_targets(sources, weight, total_share, max_copies).drop("source")
        )
        sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        expected_copies = lookup_join(
            doc_sizes, targets, ["stratum"], "version"
        ).withColumns(
            {
                "whole": F.floor(sampling_rate),
                "fraction": sampling_rate - F.floor(sampling_rate),
            }
        )
        max_leaves = targets.agg(F.max("leaves")).first()[0] or 1
        selected = _sample_extra_copies(
            expected_copies, max_leaves, fan_in, seed, materialize
        )

        bernoulli_draw = uniform(F.lit(seed), F.col("version")) < F.col("fraction")
        has_extra_copy = F.when(F.col("size") == 0, bernoulli_draw).otherwise(
            F.col("won").isNotNull()
        )
        copies = (
            (F.col("whole") + has_extra_copy.cast("int")).cast("int").alias("copies")
        )
        joined = expected_copies.join(
            selected.withColumn("won", F.lit(True)), ["stratum", "version"], "left"
        )
        return stored(
            joined.select(
                "doc_id", "version", "source", "size", "source_size", "target", copies
            )
        )


def apply_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate ``docs`` according to :func:`build_mixing_plan`, adding a zero-based ``copy``."""
    selected = plan.filter(F.col("copies") > 0)
    copy_counts = selected.select(
        _source_join_key().alias("stratum"), "version", "copies"
    ).distinct()
    joined = wrap_rows(docs, stratum=_source_join_key(), version=version()).join(
        copy_counts, ["stratum", "version"]
    )
    return unwrap_rows(
        joined, copy=F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def with_source_targets(
    sources: DataFrame, weight: Column, total_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources by weight. Sources with a null or non-positive weight get a target of 0. The window
    sort runs in a single task, but on only one row per source.
    """
    global_window = Window.partitionBy()
    weighted = sources.withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "cap": (F.col("source_size") * max_copies).cast("double"),
        }
    )
    saturation_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    preceding_caps = F.sum("cap").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = total_share * F.sum("source_size").over(
        global_window
    ) - F.coalesce(preceding_caps, F.lit(0))
    remaining_weight = (
        F.sum("weight").over(global_window) - cumulative_weight + F.col("weight")
    )
    # Words per unit of weight, assuming only the preceding sources are capped. Capping too few or
    # too many sources underestimates it, so the maximum is the correct value.
    words_per_weight = F.when(
        F.col("weight") > 0, F.try_divide(remaining_budget, remaining_weight)
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window), F.lit(0.0)
    ) * F.col("weight")
    return (
        weighted.withColumn("level", words_per_weight)
        .withColumn("target", F.least("cap", uncapped_target))
        .drop("weight", "cap", "level")
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.to_json(F.array("source"))


def _sample_extra_copies(
    expected_copies: DataFrame,
    max_leaves: int,
    fan_in: int,
    seed: int,
    materialize: Materializer,
) -> DataFrame:
    """Sample the documents whose expected copy count is rounded up."""
    leaf = F.pmod(F.xxhash64(F.lit(seed), "version"), F.col("leaves"))
    undecided = (
        expected_copies.filter((F.col("fraction") > 0) & (F.col("size") > 0))
        .groupBy("stratum", "version", "fraction", leaf.alias("node"))
        .agg(F.sum("size").cast("double").alias("size"))
        .withColumn("mass", F.col("size") * F.col("fraction"))
        .select("stratum", "node", F.struct("version", "size", "mass").alias("holder"))
    )
    selected_by_level = []
    n_child_nodes = max_leaves * fan_in
    while n_child_nodes > 1:
        candidates = F.array_sort(F.collect_list("holder"))
        level_seed = F.lit(f"{seed}/{len(selected_by_level)}")
        outcomes = materialize(
            undecided.groupBy("stratum", "node")
            .agg(candidates.alias("entrants"))
            .select(
                "stratum",
                "node",
                evaluate_once(_pivotal_sample(F.col("entrants"), level_seed)).alias(
                    "outcome"
                ),
            )
            .select("stratum", "node", "outcome.*")
        )
        selected_by_level.append(
            outcomes.select("stratum", F.explode("won").alias("version"))
        )
        parent = F.floor(F.col("node") / fan_in)
        undecided = outcomes.select("stratum", parent.alias("node"), "holder")
        n_child_nodes = -(-n_child_nodes // fan_in)
    selected_roots = undecided.filter(2 * F.col("holder.mass") >= F.col("holder.size"))
    return reduce(
        DataFrame.union,
        selected_by_level,
        selected_roots.select("stratum", "holder.version"),
    )


def _pivotal_sample(candidates: Column, level_seed: Column) -> Column:
    """Return a struct of selected versions (``won``) and the one undecided candidate (``holder``).

    A candidate's ``mass`` is its inclusion probability times its ``size``. Each step transfers the
    combined mass of two candidates to one of them, chosen at random so that both expected masses
    are preserved. If that mass reaches the recipient's size, the recipient is selected and the
    donor keeps the excess. Otherwise, the donor is left with no mass and is rejected.
    """

    def build_state(selected: Column, pivot: Column, mass: Column) -> Column:
        return F.struct(
            selected.alias("won"), pivot.withField("mass", mass).alias("holder")
        )

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        selected, pivot = acc["won"], acc["holder"]
        mass = pivot["mass"] + candidate["mass"]
        max_mass = F.least(mass, pivot["size"])
        min_mass = mass - F.least(mass, candidate["size"])
        pivot_is_recipient = (
            uniform(level_seed, candidate["version"]) * (max_mass - min_mass)
            < pivot["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            excess = mass - recipient["size"]
            return F.when(
                excess >= 0,
                build_state(
                    F.array_append(selected, recipient["version"]), donor, excess
                ),
            ).otherwise(build_state(selected, recipient, mass))

        pair = F.when(pivot_is_recipient, F.array(pivot, candidate)).otherwise(
            F.array(candidate, pivot)
        )
        return let(pair, transfer_mass)

    initial_state = build_state(
        literal([], "array<bigint>"), candidates[0], candidates[0]["mass"]
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, merge_candidate
    )
