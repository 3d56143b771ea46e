"""Balanced bin packing by the multiway differencing method of Karmarkar and Karp (1982)."""

import heapq
from collections.abc import Sequence

# A bin: its total load and the indices of its items.
Window = tuple[int, list[int]]


def balance_partitions(sizes: Sequence[int], n_bins: int) -> list[Window]:
    """Partition items into at most ``n_bins`` bins of nearly equal load.

    Each item starts in its own partition, with all other bins empty. The two partitions with the
    largest difference between their maximum and minimum load are merged so that the differences
    cancel, until one remains. Each partition is stored as a heap of its non-empty bins.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, item, max_load, bins = heapq.heappop(partitions)
        _, _, other_max_load, other_bins = heapq.heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        max_load = max(max_load, other_max_load, _merge_into(bins, other_bins, n_bins))
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(partitions, (min_load - max_load, item, max_load, bins))
    return partitions[0][3] if partitions else []


def _merge_into(bins: list[Window], other_bins: list[Window], n_bins: int) -> int:
    """Merge the heaviest ``other_bins`` into the lightest ``bins``; return the largest new load."""
    n_empty = min(n_bins - len(bins), len(other_bins))
    target_bins = [(0, [])] * n_empty + [
        heapq.heappop(bins) for _ in range(len(other_bins) - n_empty)
    ]
    merged = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in zip(
            target_bins, sorted(other_bins, reverse=True), strict=True
        )
    ]
    for merged_bin in merged:
        heapq.heappush(bins, merged_bin)
    return max(merged)[0]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of size 1 to ``capacity`` into a small number of bins of that capacity.

    Items are balanced across the fewest bins that could hold them. Bins within capacity are
    finalized, and there is always at least one. Items from overfull bins cannot fit in the same
    number of bins, so they are rebalanced across more.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError("Every size must be between 1 and the capacity")
    packed, remaining = [], list(range(len(sizes)))
    while remaining:
        remaining_sizes = [sizes[item] for item in remaining]
        n_bins = max(
            -(-sum(remaining_sizes) // capacity),
            sum(2 * size > capacity for size in remaining_sizes),
        )
        bins = [
            (load, [remaining[i] for i in items])
            for load, items in balance_partitions(remaining_sizes, n_bins)
        ]
        packed += [items for load, items in bins if load <= capacity]
        remaining = [item for load, items in bins if load > capacity for item in items]
    return packed
