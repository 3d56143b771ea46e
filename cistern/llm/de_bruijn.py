"""Duplicate span detection using the compacted paths of a word-level de Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. A
duplicated passage is a path of repeated edges that branches wherever an occurrence enters or
exits. The edges of a nonbranching path always occur together, so only its endpoints matter.

Edited copies of a frequent passage make it branch at almost every word. An occurrence is therefore
recorded only where it joins or diverges from the *source*, the first occurrence. The span between
two such boundaries is one *match*, regardless of how many paths it crosses, and one comparison with
the source verifies all of its windows. Periodic text would produce a boundary on every cycle, so
repeats within a segment are matched locally and excluded from the graph.

The input is a materialized table of *segments*: document slices of at most ``SEGMENT_EDGES``
windows, with columns ``doc_id``, ``version``, ``start`` (the offset in the document) and ``text``
(the words joined by single spaces). Windows get global *positions* that increase in document order.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cistern.llm.arrays import run_start_mask, iter_chunks, counts_to_group_ids
from cistern.llm.groups import with_group_aggregates
from cistern.llm.storage import Materializer
from cistern.llm.words import Words, ngram_hashes

SEGMENT_EDGES = 1024

_NO_EDGE = -1
_MATCH_SCHEMA = "at long, source long, n_edges long"


def find_duplicate_spans(
    segments: DataFrame, k: int, materialize: Materializer, hash_bits: int = 64
) -> DataFrame:
    """Return the spans (``doc_id``, ``version``, ``start``, ``end``) that duplicate earlier text.

    Edges are identified by ``hash_bits``-bit hashes. A collision produces a match whose words differ
    from its source. Its windows are then verified individually, so the result is unaffected.
    """
    indexed_segments = materialize(assign_segment_ids(segments))
    matches = find_source_matches(indexed_segments, k, materialize, hash_bits).union(
        find_intra_segment_matches(indexed_segments, k)
    )
    checked = _verify_matches(materialize(matches), indexed_segments, k, materialize)
    false_positives = checked.filter(
        ~F.col("is_later") & (F.col("at") != F.col("source"))
    )
    if not false_positives.isEmpty():
        checked = checked.union(
            _verify_matches(
                _explode_windows(false_positives), indexed_segments, k, materialize
            )
        )
    end = F.col("start") + F.col("n_edges") + k - 1
    return checked.filter("is_later").select(
        "doc_id", "version", "start", end.alias("end")
    )


def assign_segment_ids(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and add an id column, ``stretch``, that increases in document order."""
    ordered = segments.distinct().orderBy(
        F.asc_nulls_last("doc_id"), "version", "start"
    )
    return ordered.withColumn("stretch", F.monotonically_increasing_id())


def find_source_matches(
    segments: DataFrame, k: int, materialize: Materializer, hash_bits: int = 64
) -> DataFrame:
    """Find maximal runs of edges whose first occurrences are also consecutive.

    Each run has length ``n_edges``, starts at position ``at`` and first occurs at ``source``.
    """
    edges = _build_edges(segments, k, hash_bits)
    endpoints = materialize(
        _get_path_endpoints(compact_paths(materialize(_find_repeated_edges(edges))))
    )
    neighbour = F.when(F.col("opens"), F.col("previous")).otherwise(F.col("next"))
    # Both sides are shuffled only for this join, so AQE can split a skewed edge key.
    boundaries = edges.join(endpoints, "edge").filter(
        (F.col("at") != F.col("source")) & ~neighbour.eqNullSafe(F.col("straight_on"))
    )
    segment_window = Window.partitionBy(_segment_id("at")).orderBy(
        "at", F.desc("opens")
    )
    delta, source_delta = (
        F.lead(name).over(segment_window) - F.col(name) for name in ("at", "source")
    )
    n_edges = F.when(F.col("opens") & (delta == source_delta), delta + 1)
    return boundaries.select("at", "source", n_edges.alias("n_edges")).filter(
        F.isnotnull("n_edges")
    )


def find_intra_segment_matches(segments: DataFrame, k: int) -> DataFrame:
    """Find matches within each segment: runs of edges that repeat at the same lag."""

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            _, positions, lags = _walk(batch, k)
            run_starts = np.flatnonzero(run_start_mask(lags))
            n_edges = np.diff(run_starts, append=len(lags))
            matches = {
                "at": positions[run_starts],
                "source": (positions - lags)[run_starts],
                "n_edges": n_edges,
            }
            yield pa.record_batch(matches).filter(lags[run_starts] > 0)

    return segments.select("stretch", "text").mapInArrow(match_batches, _MATCH_SCHEMA)


def _walk(batch: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, position and lag of each window.

    The lag is the distance to the previous occurrence in the same segment, or 0 if there is none.
    """
    words = Words(batch["text"])
    row_ids, first_word = words.windows(k)
    hashes = ngram_hashes(words.hashes(), k)[first_word]
    positions = (
        batch["stretch"].to_numpy()[row_ids] * SEGMENT_EDGES
        + first_word
        - words.offsets[row_ids]
    )
    order = np.argsort(hashes, kind="stable")
    repeats = np.flatnonzero(
        ~(run_start_mask(hashes[order]) | run_start_mask(row_ids[order]))
    )
    lags = np.zeros(len(positions), np.int64)
    lags[order[repeats]] = order[repeats] - order[repeats - 1]
    return hashes, positions, lags


def _segment_id(position_expr: str) -> Column:
    return F.expr(f"({position_expr}) div {SEGMENT_EDGES}")


def _build_edges(segments: DataFrame, k: int, hash_bits: int) -> DataFrame:
    """Return ``edge``, ``at``, ``previous`` and ``next`` for each window's first use in a segment."""

    def extract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            hashes, positions, lags = _walk(batch, k)
            edges = (hashes[lags == 0] >> 64 - hash_bits).view(np.int64)
            positions = positions[lags == 0]
            is_run_start = run_start_mask(positions - np.arange(len(positions))) | (
                positions % SEGMENT_EDGES == 0
            )
            yield pa.record_batch(
                {
                    "edge": edges,
                    "at": positions,
                    "previous": np.where(is_run_start, _NO_EDGE, np.roll(edges, 1)),
                    "next": np.roll(np.where(is_run_start, _NO_EDGE, edges), -1),
                }
            )

    schema = "edge long, at long, previous long, next long"
    return segments.select("stretch", "text").mapInArrow(extract_edges, schema)


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return each repeated edge's count, first position and whether it has a unique successor."""
    successor_hash = F.hash("next")
    return (
        edges.groupBy("edge")
        .agg(
            F.count("*").alias("multiplicity"),
            F.min("at").alias("source"),
            (F.min(successor_hash) == F.max(successor_hash)).alias("one_way_on"),
        )
        .filter(F.col("multiplicity") > 1)
    )


def compact_paths(repeated_edges: DataFrame) -> DataFrame:
    """Return the first ``edge``, ``n_edges``, ``source`` and ``last_edge`` of nonbranching paths.

    Two edges are on the same path if the second is the only successor of the first and is no more
    frequent. Their source positions are then adjacent, so one self-join finds all such pairs, and
    the unmatched edges are the path endpoints. A path is an interval of source positions within one
    segment, so its endpoints pair up in sort order regardless of its length.
    """
    join_keys = ["node", "multiplicity"]
    can_extend = F.col("one_way_on") & ((F.col("source") + 1) % SEGMENT_EDGES != 0)
    incoming = repeated_edges.select(
        (F.col("source") + 1).alias("node"),
        F.when(can_extend, F.col("multiplicity")).otherwise(0).alias("multiplicity"),
        F.col("edge").alias("last_edge"),
    )
    outgoing = repeated_edges.select(
        F.col("source").alias("node"), "multiplicity", "edge"
    )
    endpoints = incoming.join(outgoing, join_keys, "full").filter(
        F.isnull("last_edge") | F.isnull("edge")
    )
    # Where one path ends and another starts, the end row has a null edge and so sorts first.
    segment_window = Window.partitionBy(
        _segment_id("node - int(edge IS NULL)")
    ).orderBy("node", "edge")
    return endpoints.select(
        "edge",
        (F.lead("node").over(segment_window) - F.col("node")).alias("n_edges"),
        F.col("node").alias("source"),
        F.lead("last_edge").over(segment_window).alias("last_edge"),
    ).filter(F.isnotnull("edge"))


def _get_path_endpoints(paths: DataFrame) -> DataFrame:
    """Return each path's first and last ``edge`` with its ``source``; ``opens`` marks the first.

    ``straight_on`` is the adjacent edge past that endpoint, if the source continues into another path.
    """
    segment_window = Window.partitionBy(_segment_id("source")).orderBy("source")
    start = F.col("source")
    end = F.col("source") + F.col("n_edges")
    with_neighbours = paths.withColumns(
        {
            "before": F.when(
                F.lag(end).over(segment_window) == start,
                F.lag("last_edge").over(segment_window),
            ),
            "after": F.when(
                F.lead(start).over(segment_window) == end,
                F.lead("edge").over(segment_window),
            ),
        }
    )
    start_row = (F.lit(True), "edge", start, "before")
    end_row = (F.lit(False), "last_edge", end - 1, "after")
    endpoints = F.stack(F.lit(2), *start_row, *end_row)
    return with_neighbours.select(
        endpoints.alias("opens", "edge", "source", "straight_on")
    )


def _explode_windows(matches: DataFrame) -> DataFrame:
    step = F.col("step")
    return matches.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_edges") - 1))
    ).select(
        (F.col("at") + step).alias("at"),
        (F.col("source") + step).alias("source"),
        F.lit(1).cast("long").alias("n_edges"),
    )


def _verify_matches(
    matches: DataFrame, segments: DataFrame, k: int, materialize: Materializer
) -> DataFrame:
    """Return match and source spans, with ``is_later`` set if an earlier span has the same words.

    Each source span is read once for all of its matches, so the number of spans read from a segment
    is bounded by its length, no matter how often it is duplicated.
    """

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_digest_spans(batch, k) for batch in iter_chunks(batches))

    spans_by_segment = (
        matches.withColumn("at", F.explode(F.array("at", "source")))
        .distinct()
        .groupBy(_segment_id("at").alias("stretch"))
        .agg(F.collect_list(F.struct("at", "source", "n_edges")).alias("spans"))
    )
    schema = f"{_MATCH_SCHEMA}, doc_id long, version long, start long, digest binary"
    spans = materialize(
        segments.join(spans_by_segment, "stretch").mapInArrow(digest_batches, schema)
    )
    with_earliest = with_group_aggregates(spans, "digest", "at", earliest=F.min("at"))
    is_later = F.col("at") > F.col("earliest")
    return materialize(
        with_earliest.withColumn("is_later", is_later).drop("digest", "earliest")
    )


def _digest_spans(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return one row per span, with its document offset and a digest of its words."""
    words = Words(batch["text"])
    row_ids = counts_to_group_ids(batch["spans"].value_lengths().to_numpy())
    positions, sources, n_edges = (
        field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    offset = positions % SEGMENT_EDGES
    first_word = words.offsets[row_ids] + offset
    last_word = first_word + n_edges + k - 2

    data = words.data.tobytes()
    bounds = zip(
        words.starts[first_word].tolist(), words.ends[last_word].tolist(), strict=True
    )
    digests = [
        hashlib.blake2b(data[start:end], digest_size=16).digest()
        for start, end in bounds
    ]
    return pa.record_batch(
        {
            "at": positions,
            "source": sources,
            "n_edges": n_edges,
            "doc_id": batch["doc_id"].take(row_ids),
            "version": batch["version"].take(row_ids),
            "start": batch["start"].to_numpy()[row_ids] + offset,
            "digest": pa.array(digests, pa.binary()),
        }
    )
