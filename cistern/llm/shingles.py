"""Compute the set of word shingles for each text in a batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cistern.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    group_sums,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from cistern.llm.words import Words, ngram_hashes


class ShingleSets:
    """The distinct 64-bit hashes of each text's ``n``-word shingles, after ASCII lowercasing.

    Set ``t`` consists of the ``sizes[t]`` sorted ``hashes`` starting at ``offsets[t]``. A text with
    fewer than ``n`` words has one shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.Array, n: int) -> None:
        words = Words(pc.ascii_lower(texts))
        # Pad each text so that short texts still produce a full shingle.
        padded_offsets = counts_to_offsets(words.counts + n)
        padded = np.full(padded_offsets[-1], GOLDEN_GAMMA)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - n + 1, words.counts > 0)
        hashes = ngram_hashes(padded, n)[concat_ranges(padded_offsets[:-1], counts)]

        offsets = counts_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[distinct_mask]
        self.sizes = group_sums(distinct_mask, offsets)
        self.offsets = counts_to_offsets(self.sizes)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two 64-bit integers."""
        halves = (self.hashes, mix64(self.hashes + GOLDEN_GAMMA))
        return np.column_stack(
            [group_sums(half, self.offsets, np.uint64) for half in halves]
        )
