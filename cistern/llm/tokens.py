"""Encode text to token ids with a ``tokenizers`` vocabulary file, caching encoded words.

A tokenizer spends most of its time on words it has already seen. Texts are therefore split at
boundaries no token can cross, and only fragments that miss the worker's cache are tokenized.
"""

import os
import re
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cistern.llm.arrays import group_sums, counts_to_offsets, concat_ranges
from cistern.llm.words import between, hash_bytes, is_letter, text_bytes

_SLOT_BITS = 22
_MAX_REMEMBERED_IDS = 1 << 24
# Synthetic text covering each kind of split point and the adjacent characters that could break it.
_PROBE_TEXT = " It's 3.14, e.g. x,y...\n\n  Élan vital ΟΔΟΣ ок 12 34 (a) - b  c\t d .e ,'s 日本 f. "
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x41, 0x180))))
_LATIN_WORD = re.compile(f" ?[{_LATIN}]+")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _FragmentEncoder:
    """Encodes text fragments, with a fast path for single words of Latin letters.

    Most tokenizers preprocess such words with only a per-character mapping. If a probe confirms
    this, the word is translated with a lookup table and passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model_alone = Tokenizer(tokenizer.model)
        self._spelling = {
            ord(letter): "".join(self._prepared(letter)) for letter in _LATIN
        }
        self._spelling[ord(" ")] = "".join(self._prepared(" a"))[:-1]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._respells = not any(map(_LATIN_WORD.fullmatch, added_tokens)) and all(
            self._prepared(word) == [word.translate(self._spelling)]
            for word in (_LATIN, " " + _LATIN[::-1])
        )

    def encode(self, fragments: list[str]) -> list[list[int]]:
        """Return the token ids of each fragment."""
        word_mask = [
            self._respells and bool(_LATIN_WORD.fullmatch(text)) for text in fragments
        ]
        words = [
            text.translate(self._spelling) for text in compress(fragments, word_mask)
        ]
        others = [
            text
            for text, is_word in zip(fragments, word_mask, strict=True)
            if not is_word
        ]
        word_encodings = iter(
            self._model_alone.encode_batch_fast(words, add_special_tokens=False)
        )
        other_encodings = iter(
            self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        )
        return [
            next(word_encodings if is_word else other_encodings).ids
            for is_word in word_mask
        ]

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the input for the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class Encoder:
    """Encodes batches of texts, matching the tokenizer's output with ``add_special_tokens=False``.

    Fragments are keyed by a 64-bit hash in a fixed-size, direct-mapped cache, where a new entry
    evicts the one in its slot. If a probe shows that splitting changes the tokenizer's output, for
    example because it marks the start of each input, each text is encoded as a single fragment.
    """

    def __init__(self, definition: str, slot_bits: int = _SLOT_BITS) -> None:
        # Spark already runs a task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._fragments = _FragmentEncoder(tokenizer)
        self._slot_bits = slot_bits
        self._forget()
        self._cuts_words = True
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = self.encode(pa.array([_PROBE_TEXT]), 0)[0].tolist() == [
            *expected_ids,
            0,
        ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        if self._used > _MAX_REMEMBERED_IDS:
            self._forget()
        data, text_offsets = text_bytes(texts)
        is_boundary = np.append(_safe_split_mask(data) & self._cuts_words, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        id_offsets, counts = self._look_up(data, boundaries[:-1], boundaries[1:])
        tokens_per_text = group_sums(counts, np.searchsorted(boundaries, text_offsets))
        ids = np.insert(
            self._ids[concat_ranges(id_offsets, counts)],
            np.cumsum(tokens_per_text),
            end_id,
        )
        return ids, tokens_per_text + 1

    def _forget(self) -> None:
        entry_dtype = [("hash", np.uint64), ("first", np.int32), ("count", np.int32)]
        self._slots = np.zeros(1 << self._slot_bits, entry_dtype)
        self._ids = np.zeros(1 << 16, "<u4")
        self._used = 0

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each fragment's offset and count in the id buffer, encoding any cache misses."""
        hashes = hash_bytes(data, starts, ends)
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, unique_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[unique_idx]

        content = data.tobytes()
        bounds = zip(
            starts[unique_misses].tolist(), ends[unique_misses].tolist(), strict=True
        )
        fragments = [
            content[start:end].decode(errors="replace") for start, end in bounds
        ]
        encodings = self._fragments.encode(fragments)
        new_entries = np.empty(len(unique_misses), entries.dtype)
        new_entries["hash"] = hashes[unique_misses]
        new_entries["count"] = [len(encoding) for encoding in encodings]
        new_entries["first"] = self._used + counts_to_offsets(new_entries["count"])[:-1]
        self._append(list(chain.from_iterable(encodings)))

        self._slots[slots[unique_misses]] = new_entries
        entries[misses] = new_entries[inverse]
        return entries["first"], entries["count"]

    def _append(self, ids: list[int]) -> None:
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end + end // 2)
        self._ids[self._used : end] = ids
        self._used = end


class BroadcastTokenizer:
    """A vocabulary file read on the driver and broadcast for use in tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed that ends a word, and each period or comma after a letter."""
    prev_byte = np.roll(data, 1)
    second_prev_byte = np.roll(data, 2)
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    follows_non_space = between(prev_byte, "!", "~") | between(
        second_prev_byte, "\xc3", "\xdf"
    )
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return is_separator & follows_non_space | is_punctuation & is_letter(prev_byte)
