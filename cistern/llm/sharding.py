"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The virtual nodes split the ring into arcs, and all keys in an arc probe the same shards in the same
clockwise order. Overflow can therefore be computed from one row count per arc, and each row's shard
and slot are then derived from its rank within the arc. No row leaves the JVM.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cistern.llm.columns import (
    count_below,
    literal,
    literal_table,
    uniform,
    unwrap_rows,
    wrap_rows,
)

VIRTUAL_NODES = 128
# Rows are ranked in buckets of about this fraction of the table, regardless of key skew.
BUCKET_FRACTION = 1 / 16_384
MIN_BUCKET_ROWS = 32


class VirtualNode(NamedTuple):
    """One of the positions on the hash ring owned by a shard."""

    position: int
    shard: int


class Placement(NamedTuple):
    """The target shard and slots for an arc's rows with ranks in ``[first_rank, end_rank)``."""

    arc: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, a contiguous zero-based ``slot`` within it, and the key's ``home_shard``.

    A row's home shard owns the first virtual node clockwise from the hash of its key. Overflow from
    a full shard continues clockwise. No shard gets more than ``1 + slack`` times the mean row
    count, rounded up, and without slack the counts differ by at most one. When a shard is added, a
    key's home can only change to the new shard, and only overflow rows leave their home shard.

    Null is treated as a regular key, and a key that exceeds a shard's capacity spans several
    shards. Duplicate rows each get a slot. The result depends only on the rows, not on their order
    or partitioning. The input is scanned three times, so it must not change between scans.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_ring(n_shards, virtual_nodes)
    arc = count_below([node.position for node in ring], F.xxhash64(key)) % len(ring)
    arc_df = wrap_rows(df, arc=arc)

    loads = dict(arc_df.groupBy("arc").count().collect())
    placements = literal_table(
        df.sparkSession,
        place_arcs(
            ring, loads, compute_shard_capacities(sum(loads.values()), n_shards, slack)
        ),
        "arc int, first_rank bigint, end_rank bigint, shard int, first_slot bigint",
    )
    # An arc has at most one placement per shard, so the ring size bounds this broadcast.
    joined = _with_arc_rank(arc_df, loads, len(ring)).join(
        F.broadcast(placements), "arc"
    )
    return unwrap_rows(
        joined.filter(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        ),
        shard=F.col("shard"),
        slot=F.col("first_slot") + F.col("rank") - F.col("first_rank"),
        home_shard=literal([node.shard for node in ring], "array<int>")[F.col("arc")],
    )


def build_ring(n_shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Each shard's positions are independent."""

    def hash_position(shard: int, replica: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        VirtualNode(hash_position(shard, replica), shard)
        for shard in range(n_shards)
        for replica in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum number of rows for each shard."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    base_capacity, remainder = divmod(n_rows, n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def place_arcs(
    ring: Sequence[VirtualNode], loads: Mapping[int, int], capacity: Sequence[int]
) -> list[Placement]:
    """Assign each arc's rows, in rounds, to the next shard clockwise with free capacity.

    An oversubscribed shard accepts the same fraction of rows from each arc. Every round except the
    last fills a shard.
    """
    used = [0] * len(capacity)
    pending = dict(sorted(loads.items()))
    placements = []
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            probe_order = (
                ring[(arc + step) % len(ring)].shard for step in range(len(ring))
            )
            arcs_by_shard[
                next(shard for shard in probe_order if used[shard] < capacity[shard])
            ].append(arc)
        for shard, arcs in arcs_by_shard.items():
            n_requested = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                free_slots = capacity[shard] - used[shard]
                n_assigned = pending[arc] * min(free_slots, n_requested) // n_requested
                n_requested -= pending[arc]
                if n_assigned:
                    rank = loads[arc] - pending[arc]
                    placements.append(
                        Placement(arc, rank, rank + n_assigned, shard, used[shard])
                    )
                    used[shard] += n_assigned
                    pending[arc] -= n_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
    return placements


def _with_arc_rank(
    arc_df: DataFrame, loads: Mapping[int, int], n_arcs: int
) -> DataFrame:
    """Add each row's ``rank`` within its arc, ordered by a hash of the whole row."""
    bucket_rows = max(MIN_BUCKET_ROWS, BUCKET_FRACTION * sum(loads.values()))
    buckets_per_arc = [
        math.ceil(loads.get(arc, 0) / bucket_rows) for arc in range(n_arcs)
    ]
    bucketed = arc_df.withColumn("priority", uniform(F.to_json("row"))).withColumn(
        "lane",
        F.floor(
            F.col("priority") * literal(buckets_per_arc, "array<int>")[F.col("arc")]
        ).cast("int"),
    )
    running_count = F.sum("count").over(Window.partitionBy("arc").orderBy("lane"))
    # There are at most n_arcs + 1 / BUCKET_FRACTION buckets.
    bucket_offsets = (
        bucketed.groupBy("arc", "lane")
        .count()
        .select("arc", "lane", (running_count - F.col("count")).alias("lane_start"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("arc", "lane").orderBy("priority")
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["arc", "lane"]).withColumn(
        "rank", F.col("lane_start") + rank_in_bucket - 1
    )
