"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over the sets in a single task.

A set shares at least T tokens with a query if it appears in at least T of the query's posting
lists. The longest lists are deferred, the short ones are heap-merged to find the candidates that
could still reach T, and only those are looked up in the long lists by binary search.

Among near-duplicates, most posting lists are identical and nearly contiguous. Identical lists are
therefore deduplicated and weighted, and each list is encoded as runs of consecutive set ids.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

from cistern.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    group_sums,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

# The paper's coefficient for the cost of a probe relative to a merge.
PROBE_COST = 0.0085

# A posting list as (run starts, exclusive run ends, weight).
WeightedRuns = tuple[Sequence[int], Sequence[int], int]


def merge_skip(
    posting_lists: Sequence[WeightedRuns], threshold: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, weight)`` ranges of sets with a total weight of at least ``threshold``.

    Lists are popped from the heap until their combined weight reaches the threshold. No set before
    the start of the last popped list can qualify, so the others skip ahead to it by binary search.
    """
    pending = [
        (starts[0], ends[0], list_id)
        for list_id, (starts, ends, _) in enumerate(posting_lists)
    ]
    heapq.heapify(pending)
    active = []
    weight = cursor = 0
    while True:
        while pending and (weight < threshold or pending[0][0] <= cursor):
            start, end, list_id = heapq.heappop(pending)
            heapq.heappush(active, (end, list_id))
            weight += posting_lists[list_id][2]
            cursor = max(cursor, start)
        if weight < threshold:
            return
        if active[0][0] > cursor:
            range_end = min(active[0][0], pending[0][0]) if pending else active[0][0]
            yield cursor, range_end, weight
            cursor = range_end
        while active and active[0][0] <= cursor:
            _, list_id = heapq.heappop(active)
            starts, ends, list_weight = posting_lists[list_id]
            weight -= list_weight
            if (run := bisect_right(ends, cursor)) < len(ends):
                heapq.heappush(pending, (starts[run], ends[run], list_id))


class InvertedIndex:
    """An inverted index over sets, built from their concatenated tokens and their sizes."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        set_ids = counts_to_group_ids(sizes)[order]
        is_new_token = run_start_mask(tokens[order])
        bounds = np.append(np.flatnonzero(is_new_token), len(tokens))
        list_hashes = group_sums(
            mix64(set_ids.view(np.uint64) + GOLDEN_GAMMA), bounds, np.uint64
        )
        _, unique_indices, self._list_of_token = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._tokens = tokens[order[is_new_token]]
        self._lists_of_sets = np.empty(len(tokens), np.int64)
        self._lists_of_sets[order] = np.repeat(self._list_of_token, np.diff(bounds))
        self._set_offsets = counts_to_offsets(sizes)

        self._lengths = np.diff(bounds)[unique_indices]
        self._list_offsets = counts_to_offsets(self._lengths)
        self._postings = set_ids[concat_ranges(bounds[unique_indices], self._lengths)]
        # Offset the lists by a stride in one key space, so a single search can probe many of them.
        self._stride = len(sizes) + 1
        keys = counts_to_group_ids(self._lengths) * self._stride + self._postings
        is_run_start = run_start_mask(keys - np.arange(len(keys)))
        self._run_starts = keys[is_run_start]
        self._run_ends = keys[np.roll(is_run_start, -1)] + 1
        self._runs = {}

    def lists_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the posting list id of each token. All tokens must be in the index."""
        return self._list_of_token[np.searchsorted(self._tokens, tokens)]

    def first_holding(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the position of the first list containing each set, or ``len(list_ids)`` if none."""
        first_positions = np.full(self._stride - 1, len(list_ids))
        lengths = self._lengths[list_ids]
        set_ids = self._postings[concat_ranges(self._list_offsets[list_ids], lengths)]
        np.minimum.at(first_positions, set_ids, counts_to_group_ids(lengths))
        return first_positions

    def search(
        self, query: int, threshold: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and overlaps of candidates with at least ``threshold`` query tokens."""
        query_lists = self._lists_of_sets[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        list_ids, weights = np.unique(query_lists, return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]

        max_long_weight = threshold / (
            PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = np.searchsorted(
            np.cumsum(weights), min(max_long_weight, threshold - 1), "right"
        )
        short_lists = zip(
            list_ids[n_long:].tolist(), weights[n_long:].tolist(), strict=True
        )
        short_runs = [
            (*self._runs_of(list_id), weight) for list_id, weight in short_lists
        ]
        overlap = np.zeros(len(candidate_mask), np.int64)
        for start, end, weight in merge_skip(
            short_runs, threshold - int(weights[:n_long].sum())
        ):
            overlap[start:end] = weight

        candidates = np.flatnonzero(candidate_mask & (overlap > 0))
        totals = overlap[candidates] + weights[:n_long] @ self._probe(
            list_ids[:n_long], candidates
        )
        return candidates[totals >= threshold], totals[totals >= threshold]

    def _runs_of(self, list_id: int) -> tuple[list[int], list[int]]:
        if list_id not in self._runs:
            base = list_id * self._stride
            runs = slice(
                *np.searchsorted(self._run_starts, (base, base + self._stride))
            )
            starts = self._run_starts[runs] - base
            ends = self._run_ends[runs] - base
            self._runs[list_id] = starts.tolist(), ends.tolist()
        return self._runs[list_id]

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per list and one column per set."""
        keys = (list_ids * self._stride)[:, None] + set_ids
        run = np.searchsorted(self._run_starts, keys, "right") - 1
        return (run >= 0) & (keys < self._run_ends[run])
