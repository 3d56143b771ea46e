import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cistern.llm.mixing import (
    apply_plan,
    build_mixing_plan,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import create_documents_df, add_edge_case_rows, split_words
from tests.support.compare import assert_same_rows


def redistribute_targets(sizes, weights, total, max_copies):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        scale = (total - sum(targets.values())) / sum(
            weights[s] for s in uncapped_sources
        )
        capped_sources = {
            s for s in uncapped_sources if scale * weights[s] > max_copies * sizes[s]
        }
        if not capped_sources:
            return targets | {s: scale * weights[s] for s in uncapped_sources}
        targets |= {s: max_copies * sizes[s] for s in capped_sources}
        uncapped_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "B", "é", "", "null", None]
    base_rows = [
        {"doc_id": n, "text": "w " * rng.randrange(60), "source": rng.choice(sources)}
        for n in range(1500)
    ]
    return [
        *add_edge_case_rows(base_rows),
        {"doc_id": -1, "text": " ", "source": "wordless"},
    ]


def test_source_totals_are_within_half_a_document_of_targets(
    spark, rows, assert_stays_in_jvm
):
    sizes = Counter()
    for row in rows:
        sizes[row.get("source")] += len(split_words(row["text"]))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = redistribute_targets(sizes, weights, 1.5 * sizes.total(), 2)

    docs_df = create_documents_df(spark, rows)
    plan_df = build_mixing_plan(docs_df, round_robin_weights([5, 2, 1]), 1.5, fan_in=8)
    mixed_df = apply_plan(docs_df, plan_df)
    assert_stays_in_jvm(mixed_df)
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, group in rows_by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        assert {row.source_size for row in group} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in group)
        assert {row.copies for row in group} <= {math.floor(rate), math.ceil(rate)}
        max_size = max(row.size * group.count(row) for row in group)
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max_size / 2
        )

    expected = [
        (r.doc_id, r.source, "mine", n)
        for r in plan_df.collect()
        for n in range(r.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source", "version", "copy"), expected)
    reordered_plan_df = build_mixing_plan(
        create_documents_df(spark, rows[::-1], 5),
        round_robin_weights([5, 2, 1]),
        1.5,
        fan_in=8,
    )
    assert_same_rows(reordered_plan_df, plan_df)


def test_sampling_is_unbiased_by_length_and_independent_across_seeds(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(pow(8, id % 4) / 8)) AS text",
        "'only' AS source",
    )
    first_df, second_df = (
        build_mixing_plan(docs_df, F.lit(1), 0.3, seed=seed) for seed in (1, 2)
    )
    rates_by_size = dict(first_df.groupBy("size").avg("copies").collect())
    assert rates_by_size == pytest.approx(dict.fromkeys([0, 1, 8, 64], 0.3), abs=0.025)
    n_overlap = (
        first_df.filter("copies = 1")
        .join(second_df.filter("copies = 1"), "doc_id")
        .count()
    )
    assert n_overlap / 20_000 == pytest.approx(0.09, abs=0.01)


def test_excludes_sources_without_positive_weight_and_caps_copies(spark, rows):
    plan_df = build_mixing_plan(
        create_documents_df(spark, rows),
        weights_by_name({"a": 1, "B": -3}),
        max_copies=3,
    )
    assert set(plan_df.filter("copies > 0").select("source", "copies").collect()) == {
        ("a", 3)
    }


def test_empty_input_produces_empty_mix(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        apply_plan(
            docs_df, build_mixing_plan(docs_df, round_robin_weights([1]))
        ).count()
        == 0
    )
