"""Document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cistern.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    group_sums,
    merge_intervals,
    counts_to_group_ids,
    chunk_slices,
)
from cistern.llm.words import (
    Words,
    between,
    ngram_hashes,
    hash_bytes,
    is_alphanumeric,
    is_space,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
    "n_doubled_words",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for a null text.

    - ``n_words``, and ``word_chars``, the number of code points in those words;
    - ``n_symbols`` (:data:`SYMBOLS`), and ASCII ``n_capitals`` and ``n_punctuation``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line, split on line feeds;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``n_doubled_words``: words equal to the preceding word.
    """
    return F.arrow_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_chunk_statistics(texts[chunk]) for chunk in chunk_slices(texts)]
    )


def _compute_chunk_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    data, hashes = words.data, words.hashes()
    is_non_space = ~is_space(data)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    word_bytes = group_sums(words.ends - words.starts, words.offsets)
    is_doubled = ~(
        run_start_mask(hashes) | run_start_mask(counts_to_group_ids(words.counts))
    )
    counts = {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(between(data, "\x80", "\xbf")),
        "n_symbols": count_bytes(
            np.any([data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_capitals": count_bytes(between(data, "A", "Z")),
        "n_punctuation": count_bytes(is_non_space & ~is_alphanumeric(data)),
        "n_doubled_words": group_sums(is_doubled, words.offsets),
    }
    return pa.record_batch(counts).to_struct_array()


def _salt_hashes_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes + text_idx.view(np.uint64) * GOLDEN_GAMMA


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.text_offsets, starts, "right") - 1
    _, unique_idx = np.unique(
        _salt_hashes_by_text(hash_bytes(words.data, starts, ends), text_idx),
        return_index=True,
    )
    return np.bincount(np.delete(text_idx, unique_idx), minlength=len(words.counts))


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    text_idx, window_starts = words.windows(REPEAT_WINDOW)
    window_hashes = _salt_hashes_by_text(
        ngram_hashes(hashes, REPEAT_WINDOW)[window_starts], text_idx
    )
    order = np.argsort(window_hashes)
    is_first = run_start_mask(window_hashes[order])
    repeated_idx = order[~(is_first & np.roll(is_first, -1))]
    # Offset by the text index so that windows from adjacent texts are never merged.
    starts = window_starts[repeated_idx] + text_idx[repeated_idx]
    starts, ends = merge_intervals(starts, starts + REPEAT_WINDOW)
    bounds = np.searchsorted(starts, words.offsets + np.arange(len(words.offsets)))
    return group_sums(ends - starts, bounds)
