"""Vectorized word splitting and hashing of words and n-grams for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cistern.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letter bytes."""
    return between(data | 0x20, "a", "z")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    return is_letter(data) | between(data, "0", "9") | (data >= 0x80)


def text_bytes(texts: pa.Array, terminator: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``terminator``, and their offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), terminator, ""
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(_BLOCK_BYTES, np.uint8)))
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _BLOCK_BYTES)]
    )

    multi_block_idx = np.flatnonzero(lengths > _BLOCK_BYTES)
    n_extra_blocks = (lengths[multi_block_idx] - 1) // _BLOCK_BYTES
    range_idx = np.repeat(multi_block_idx, n_extra_blocks)
    block_offsets = _BLOCK_BYTES * concat_ranges(
        np.ones_like(multi_block_idx), n_extra_blocks
    )
    blocks = block_view[starts[range_idx] + block_offsets]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[range_idx] - block_offsets, _BLOCK_BYTES)
    ]
    block_hashes = mix64(mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[multi_block_idx] += np.add.reduceat(
        block_hashes, counts_to_offsets(n_extra_blocks)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n``-gram starting at each position by repeatedly doubling the length covered."""
    covered = 1
    while covered < n:
        step = min(covered, n - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at
    ``offsets[t]``. Each text in ``data`` starts at its ``text_offsets`` entry and is followed by a
    line feed. With ``split_punctuation``, a run of ASCII punctuation is a separate word.
    """

    def __init__(self, texts: pa.Array, split_punctuation: bool = False) -> None:
        self.data, self.text_offsets = text_bytes(texts, "\n")
        char_class = (~is_space(self.data)).view(np.uint8)
        if split_punctuation:
            char_class = char_class + is_alphanumeric(self.data)
        run_starts = np.flatnonzero(run_start_mask(char_class))
        word_runs = np.flatnonzero(char_class[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``n``-word window within a text."""
        counts = np.maximum(self.counts - n + 1, 0)
        return counts_to_group_ids(counts), concat_ranges(self.offsets[:-1], counts)
