import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cistern.llm.sharding import (
    VirtualNode,
    assign_shards,
    build_ring,
    compute_shard_capacities,
    place_arcs,
)
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    generate_text,
    add_edge_case_rows,
)
from tests.support.compare import assert_same_rows


def count_slots_by_shard(sharded_df):
    slots_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_overflow_goes_to_next_clockwise_shard_with_capacity():
    ring = [VirtualNode(position, shard) for position, shard in enumerate([0, 1, 0, 2])]
    placements = place_arcs(ring, {1: 1, 3: 5}, [2, 2, 2])
    assert sorted(placements) == [
        (1, 0, 1, 1, 0),
        (3, 0, 2, 2, 0),
        (3, 2, 4, 0, 0),
        (3, 4, 5, 1, 1),
    ]


@pytest.mark.parametrize("slack", [0, 0.05])
def test_placement_skips_only_full_shards(slack):
    rng, ring = random.Random(0), build_ring(7, 16)
    loads = {arc: rng.choice([1, 5, 900]) for arc in range(len(ring))}
    capacity = compute_shard_capacities(sum(loads.values()), 7, slack)
    placements = place_arcs(ring, loads, capacity)
    used = Counter()
    for placement in placements:
        used[placement.shard] += placement.end_rank - placement.first_rank
    assert used.total() == sum(loads.values()) and all(
        used[s] <= capacity[s] for s in range(7)
    )
    for placement in placements:
        clockwise = [node.shard for node in ring[placement.arc :] + ring]
        assert all(
            used[s] == capacity[s]
            for s in clockwise[: clockwise.index(placement.shard)]
        )


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_balances_edge_case_rows_and_skewed_keys_deterministically(
    spark, key, assert_stays_in_jvm
):
    rows = add_edge_case_rows(
        make_document_rows(generate_text(random.Random(n), 3) for n in range(300))
    )
    docs_df = create_documents_df(spark, rows).withColumn("Slot", F.lit("replaced"))
    sharded_df = assign_shards(docs_df, 7, key)
    assert_stays_in_jvm(sharded_df)
    assert sorted(count_slots_by_shard(sharded_df).values()) == sorted(
        compute_shard_capacities(len(rows), 7, 0)
    )
    assert_same_rows(
        sharded_df.drop("shard", "slot", "home_shard"), docs_df.drop("Slot")
    )
    assert_same_rows(assign_shards(docs_df.repartition(5, "text"), 7, key), sharded_df)


def test_adding_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before_df, after_df = (assign_shards(docs_df, n, slack=0.1) for n in (10, 11))
    assert max(count_slots_by_shard(before_df).values()) <= 2201
    joined_df = before_df.alias("a").join(after_df.alias("b"), "doc_id")
    n_moved, n_unexpected_home_shards = joined_df.selectExpr(
        "count_if(a.shard <> b.shard)",
        "count_if(b.home_shard NOT IN (a.home_shard, 10))",
    ).first()
    assert n_moved < 1.4 * 20_000 / 11 and n_unexpected_home_shards == 0


def test_empty_input_produces_no_shards(spark):
    assert count_slots_by_shard(assign_shards(create_documents_df(spark, []), 3)) == {}
