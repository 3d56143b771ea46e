"""One-permutation MinHash document fingerprints, as column expressions evaluated in the JVM.

Each shingle is hashed once into one of a fixed number of bins, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own random
probe order, which is the same for all documents (optimal densification; Shrivastava, 2017).
Only the low bits of each bin are stored (b-bit MinHash; Li and König, 2010).
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.llm.columns import ascii_lower, let, literal, split_words

_WORD_BITS = 64
# Most empty bins find a donor within a few probes, which avoids scanning the full probe order.
_DIRECT_PROBES = 6


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are only comparable under the same configuration.

    Text is ASCII-lowercased and represented as a set of shingles of ``shingle_words`` words. Shorter
    text forms a single shingle, so null, empty and blank texts match each other and nothing else.
    The defaults use 256 bytes and estimate similarity with a standard error of at most about 0.03.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "shingle_words must be positive, and bits 1, 2, 4, 8 or 16"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < _WORD_BITS:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers."""
        word_hashes = F.transform(
            split_words(ascii_lower(text)), lambda word: F.xxhash64(word)
        )
        sorted_hashes = F.sort_array(let(word_hashes, self._shingles))
        return let(
            let(let(sorted_hashes, self._bin_minima), self._densified), self._packed
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, from two fingerprints.

        The low bits of different shingles collide with probability ``2 ** -bits``, and the estimate
        is corrected for this bias. Returns null if either fingerprint is null.
        """
        lowest_bits = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True)).cast("long")

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        corrected = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(corrected, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingles(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            words = (
                F.get(word_hashes, start + offset)
                for offset in range(self.shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *words), 1)

        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin(self, shingle: Column) -> Column:
        return F.shiftright(shingle, _WORD_BITS - self.bins.bit_length())

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash per bin, or null if empty. A hash's high bits select its bin."""

        def bin_delta(values: Column, value: Column, index: Column) -> Column:
            previous_bin = F.coalesce(self._bin(F.get(values, index - 1)), F.lit(-1))
            return (self._bin(value) - previous_bin).cast("int")

        def pad_empty_bins(minima: Column) -> Column:
            def prepend_nulls(value: Column, index: Column) -> Column:
                padding = F.array_repeat(
                    F.lit(None).cast("long"), bin_delta(minima, value, index) - 1
                )
                return F.concat(padding, F.array(value))

            return F.flatten(F.transform(minima, prepend_nulls))

        minima = F.filter(
            sorted_hashes,
            lambda value, index: bin_delta(sorted_hashes, value, index) > 0,
        )
        return let(minima, pad_empty_bins)

    def _densified(self, minima: Column) -> Column:
        def fill_bin(donors: Column, bin_index: Column) -> Column:
            direct_probes = [
                F.get(minima, F.get(donors, attempt))
                for attempt in range(_DIRECT_PROBES)
            ]
            non_empty_donors = F.filter(
                donors, lambda donor: F.get(minima, donor).isNotNull()
            )
            donor_value = F.coalesce(
                *direct_probes, F.get(minima, F.get(non_empty_donors, 0))
            )
            # Rehash with the bin index so that bins sharing a donor have independent collisions.
            return F.coalesce(
                F.get(minima, bin_index), F.xxhash64(donor_value, bin_index)
            )

        probe_orders = [self.donor_order(bin_index) for bin_index in range(self.bins)]
        return F.transform(literal(probe_orders, "array<array<int>>"), fill_bin)

    def donor_order(self, bin_index: int) -> list[int]:
        """Return the order in which bins are probed to fill the given bin when it is empty."""
        keys = hashlib.shake_128(f"{self.seed}/{bin_index}".encode()).digest(
            8 * self.bins
        )
        return sorted(
            range(self.bins), key=lambda donor: keys[8 * donor : 8 * donor + 8]
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        def pack_word(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, bins_per_word),
                F.lit(0).cast("long"),
                append_bits,
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word)), pack_word
        )


def add_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a non-null ``fingerprint`` column computed from ``text``. Requires no shuffle."""
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    digits = F.transform(
        fingerprint, lambda word: F.lpad(F.hex(word), _WORD_BITS // 4, "0")
    )
    return F.lower(F.array_join(digits, ""))
