"""Deduplicate substrings across and within documents, keeping the first occurrence.

Most windows in a corpus are unique and can be left out of the :mod:`cistern.llm.de_bruijn` graph.
Identical windows have the same minimizer, their half-length n-gram with the smallest hash
(Roberts et al., 2004), and adjacent windows usually share one. Counting minimizers therefore
filters out most windows at a sixth of the cost, with no false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.llm.arrays import (
    binary_array,
    run_start_mask,
    iter_chunks,
    limit_arrow_batch_size,
    list_array,
    merge_intervals,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    chunk_slices,
    concat_ranges,
)
from cistern.llm.columns import (
    select_versioned_text,
    same_document,
    unwrap_rows,
    version,
    wrap_rows,
)
from cistern.llm.de_bruijn import SEGMENT_EDGES, find_duplicate_spans
from cistern.llm.storage import scratch_tables, stored
from cistern.llm.words import Words, ngram_hashes

WINDOW_WORDS = 20

_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from each ``text`` every word covered by a window that duplicates an earlier window.

    Windows are ordered by document id, then by position in the document. Words are compared without
    normalization, and all windows are evaluated against the original input. Every row is kept and
    gains ``n_words``, ``n_removed`` and the ``removed`` spans, as half-open ranges of word indices.

    A span is removed with its trailing whitespace, or its leading whitespace if it ends the text. A
    null text stays null. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by version.
    """
    spans = find_repeated_spans(docs, window_words)
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id").cast("long"), version=version())
    # Both sides are shuffled only for this join, so AQE can split partitions skewed by duplicates.
    joined = wrapped.join(spans, same_document(wrapped, spans), "left")
    # Nondeterministic, so the optimizer does not re-evaluate the UDF for a filter on the result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, _SPAN_REMOVAL_SCHEMA
    ).asNondeterministic()
    result = joined.select("row", remove_spans_udf("row.text", "spans").alias("cut"))
    return unwrap_rows(
        result,
        **{name: result["cut"][name] for name in result.schema["cut"].dataType.names}
    )


def find_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return the possibly overlapping ``spans`` to remove, by ``doc_id`` and ``version``.

    Documents with nothing to remove are omitted.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_versioned_text(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        candidates = materialize(
            _find_candidate_spans(_find_minimizer_runs(texts, window_words))
        )
        segments = materialize(_extract_segments(texts, candidates, window_words))
        spans = find_duplicate_spans(segments, window_words, materialize, hash_bits)
        spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
        return stored(spans.groupBy("doc_id", "version").agg(spans_agg))


def _find_minimizer_runs(texts: DataFrame, k: int) -> DataFrame:
    """Return the ``span`` of each run of windows that share a minimizer at the same position.

    A minimizer that repeats within a batch is flagged as a ``known`` duplicate. To avoid skew, only
    one of its runs uses it as the ``key``, so even a hot key sends its task just one row per batch.
    """

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_runs = [_runs_of(chunk, k) for chunk in iter_chunks([batch])]
            minimizers, versions, spans = map(
                np.concatenate, zip(*chunk_runs, strict=True)
            )
            order = np.argsort(minimizers, kind="stable")
            minimizers = minimizers[order]
            versions = versions[order]
            spans = spans[order]
            is_first = run_start_mask(minimizers)
            synthetic_keys = mix64((versions + spans).view(np.uint64))
            yield pa.record_batch(
                {
                    "key": np.where(is_first, minimizers, synthetic_keys).view(
                        np.int64
                    ),
                    "known": ~(is_first & np.roll(is_first, -1)),
                    "version": versions,
                    "span": spans,
                }
            )

    schema = "key long, known boolean, version long, span long"
    # Sort so that a retried task sees the same batches and assigns each run the same shuffle key.
    return (
        texts.select("version", "text")
        .sortWithinPartitions("version")
        .mapInArrow(find_runs, schema)
    )


def _runs_of(
    batch: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's minimizer, version and span (start and length packed in 32 bits each)."""
    words = Words(batch["text"])
    seed_words = (k + 1) // 2
    seeds = ngram_hashes(words.hashes(), seed_words)
    text_idx, window_starts = words.windows(k)
    minimizers = _sliding_minimum(seeds, k - seed_words + 1)[window_starts]
    is_run_start = run_start_mask(minimizers) | run_start_mask(text_idx)
    is_run_start[1:] |= (seeds[window_starts] == minimizers)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    start = window_starts[run_starts] - words.offsets[text_idx[run_starts]]
    length = np.diff(run_starts, append=len(window_starts)) + k - 1
    return (
        minimizers[run_starts],
        batch["version"].to_numpy()[text_idx[run_starts]],
        start << 32 | length,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_candidate_spans(runs: DataFrame) -> DataFrame:
    """Return, per version, the ``spans`` covered by windows whose minimizer is not unique."""

    def unpack_span(span: Column) -> Column:
        start = F.shiftright(span, 32)
        return F.struct(start.alias("start"), (start + span % (1 << 32)).alias("end"))

    key = F.col("key")
    window = Window.partitionBy(F.shiftright(key, 44)).orderBy(key)
    is_duplicate = (
        F.col("known")
        | (F.lag(key).over(window) == key)
        | (F.lead(key).over(window) == key)
    )
    return (
        runs.withColumn("repeats", is_duplicate)
        .filter("repeats")
        .groupBy("version")
        .agg(F.transform(F.collect_set("span"), unpack_span).alias("spans"))
    )


def _extract_segments(texts: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Extract the candidate spans' text, splitting long spans so each window is in one segment."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            words = Words(batch["text"])
            text_idx, start, end = _merge_spans(batch["spans"], words)
            counts = (end - start - k) // SEGMENT_EDGES + 1
            span_idx = counts_to_group_ids(counts)
            text_idx = text_idx[span_idx]
            start = start[span_idx] + SEGMENT_EDGES * concat_ranges(
                np.zeros_like(counts), counts
            )
            end = np.minimum(end[span_idx], start + SEGMENT_EDGES + k - 1)

            base = words.offsets[text_idx]
            bounds = zip(
                words.starts[base + start], words.ends[base + end - 1], strict=True
            )
            segments = [
                b" ".join(words.data[low:high].tobytes().split())
                for low, high in bounds
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "version": batch["version"].take(text_idx),
                    "start": start,
                    "text": pa.array(segments, pa.binary()).view(pa.string()),
                }
            )

    schema = "doc_id long, version long, start long, text string"
    return texts.join(candidates, "version").mapInArrow(extract, schema)


def _merge_spans(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's spans and return their text indices, starts and ends in sorted order."""
    # Leave a gap after each text so that spans from adjacent texts are never merged.
    bases = counts_to_offsets(words.counts + 1)
    base = bases[counts_to_group_ids(spans.value_lengths().fill_null(0).to_numpy())]
    starts, ends = (
        base + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    starts, ends = merge_intervals(starts, ends)
    text_idx = np.searchsorted(bases, starts, "right") - 1
    return text_idx, starts - bases[text_idx], ends - bases[text_idx]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_chunk(texts[chunk], spans[chunk])
            for chunk in chunk_slices(texts)
        ]
    )


def _remove_spans_in_chunk(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words(texts)
    text_idx, start, end = _merge_spans(spans, words)
    first = words.offsets[text_idx] + start
    last = words.offsets[text_idx] + end - 1
    is_suffix = end == words.counts[text_idx]
    byte_starts = np.where(
        is_suffix & (start > 0), words.ends[first - 1], words.starts[first]
    )
    byte_ends = np.where(
        is_suffix, words.ends[last], words.starts.take(last + 1, mode="clip")
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_offsets[1:] - 1] = False
    for byte_range in map(slice, byte_starts, byte_ends):
        keep_mask[byte_range] = False
    removed_bytes = np.bincount(text_idx, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )
    deduplicated = binary_array(
        np.diff(words.text_offsets) - 1 - removed_bytes, words.data[keep_mask]
    )
    removed_spans = pa.record_batch({"start": start, "end": end}).to_struct_array()
    return pa.record_batch(
        {
            "text": pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx, end - start, len(texts)).astype(
                np.int64
            ),
            "removed": list_array(
                np.bincount(text_idx, minlength=len(texts)), removed_spans
            ),
        }
    ).to_struct_array()
