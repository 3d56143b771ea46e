"""An exact Jaccard self-join on word shingles, implemented as a distributed T-occurrence search.

A set of ``n`` shingles must share ``T = ceil(threshold * n)`` with any match, so every match appears
in one of its ``n - T + 1`` shortest posting lists (its *prefix*). The join runs in five steps:

1. Deduplicate identical sets into one node, so exact duplicates cost no more than one document.
2. Prune sets with more than ``n - T`` shingles found in no other set, since they cannot match.
   This eliminates most documents without shuffling their text.
3. Count the posting lists of the remaining sets. Sets that share a prefix list are assigned to the
   block of that list's smallest node, and large blocks are split into tiles of bounded size.
4. Search each tile with DivideSkip, emitting a spanning forest instead of all matching pairs.
5. Merge the forests into connected components.

Edges within a component are redundant. A large block is therefore first compared only with one of
its hash buckets (*lanes*), which connects most near-duplicates in linear time. Only the sets still
outside its main component are then compared with all the others.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cistern.llm.arrays import (
    binary_array,
    group_sums,
    iter_chunks,
    limit_arrow_batch_size,
    list_array,
)
from cistern.llm.columns import (
    document_order,
    select_versioned_text,
    same_document,
    unwrap_rows,
    version,
    wrap_rows,
)
from cistern.llm.divide_skip import InvertedIndex
from cistern.llm.groups import connected_components, with_group_aggregates
from cistern.llm.shingles import ShingleSets
from cistern.llm.storage import Materializer, scratch_tables, stored
from cistern.operators.lookup import bloom_prefilter

# A tile compares two buckets of a block. These are the approximate size limits per bucket.
SETS_PER_BUCKET = 256
SHINGLES_PER_BUCKET = 500_000
_MIN_SETS_PER_BUCKET = 48


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    lane_sets: int = SETS_PER_BUCKET,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``version``, ``n_shingles``, ``component_id`` (the
    smallest id in the connected component, including the row's own; null if all ids are null) and
    ``is_first`` (true for the document with that id, with ties broken by lowest version).

    ``count_links`` adds ``n_links``, the number of other rows a row matches, including duplicates.
    This requires finding every matching pair, which is quadratic in the size of a cluster.

    Texts with no words match nothing. Repeated rows count as duplicates of each other, and equal
    ids alone do not make a match. Shingles are compared by 64-bit hashes.
    """
    share = Fraction(str(threshold)).limit_denominator()
    if shingle_words < 1 or not 0 < share <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    spark = docs.sparkSession
    texts = select_versioned_text(docs)
    limit_arrow_batch_size(spark)
    with scratch_tables(spark) as materialize:
        with scratch_tables(spark) as materialize_temp:
            sampled_nodes = materialize_temp(_build_nodes(texts, shingle_words, share))
            unmatchable = materialize(_find_unmatchable_nodes(sampled_nodes, share))
            nodes = materialize(sampled_nodes.drop("witnesses"))
        sets = materialize(_deduplicate_sets(nodes))
        candidate_sets = materialize(sets.join(unmatchable, "node", "left_anti"))
        shingled = materialize(_with_shingles(candidate_sets, texts, shingle_words))
        bucketed = materialize(
            _assign_buckets(
                _build_prefix_lists(shingled, share, materialize), lane_sets
            )
        )

        def search(tiles: DataFrame) -> DataFrame:
            return materialize(_searched(tiles.join(shingled, "node"), share))

        matches = search(
            _build_tiles(
                bucketed, open_lanes=F.col("lanes") if count_links else F.lit(1)
            )
        )
        roots = connected_components(materialize(_build_forest(matches)), materialize)
        if count_links:
            sets = _with_link_counts(sets, matches)
        elif not (
            residual_tiles := materialize(
                _build_residual_tiles(bucketed, roots, lane_sets, materialize)
            )
        ).isEmpty():
            residual_matches = search(residual_tiles).select(roots.columns)
            roots = connected_components(
                materialize(_build_forest(roots.union(residual_matches))), materialize
            )
        return stored(
            _expand_to_documents(
                nodes, materialize(_with_representatives(sets, roots, materialize))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component found by :func:`jaccard_components`.

    Texts with no words are retained, but rows with the same id and text are always deduplicated.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    rows = wrap_rows(docs, doc_id=F.col("doc_id").cast("long"), version=version())
    distinct = rows.groupBy("doc_id", "version").agg(
        F.min_by("row", F.to_json(F.col("row").withField("text", F.lit("")))).alias(
            "row"
        )
    )
    duplicates = (
        components.filter(~F.col("is_first")).select("doc_id", "version").distinct()
    )
    return unwrap_rows(
        distinct.join(duplicates, same_document(distinct, duplicates), "left_anti")
    )


def _max_missing_shingles(share: Fraction) -> Column:
    """Return how many of a set's shingles a match can lack at Jaccard threshold ``share``."""
    return F.expr(
        f"n_shingles * {share.denominator - share.numerator} div {share.denominator}"
    )


def _build_nodes(texts: DataFrame, shingle_words: int, share: Fraction) -> DataFrame:
    """Build a ``node`` per row, with its shingle set's ``digest``, size and a ``witnesses`` sample.

    A sample can be enough to prove that a set has too many unique shingles. It consists of the
    hashes in a fixed part of the hash range, sized at twice the fraction that a match can lack.
    """
    max_sample_hash = np.uint64(min(2 * (1 - share), 1) * (2**64 - 1) // 1)

    def summarize_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            sets = ShingleSets(batch["text"], shingle_words)
            is_sampled = sets.hashes <= max_sample_hash
            sampled_hashes = sets.hashes[is_sampled].view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "digest": binary_array(np.full(len(batch), 2), sets.digests()),
                    "n_shingles": sets.sizes,
                    "witnesses": list_array(
                        group_sums(is_sampled, sets.offsets), sampled_hashes
                    ),
                }
            )

    schema = "doc_id long, version long, digest binary, n_shingles long, witnesses array<long>"
    return texts.mapInArrow(summarize_sets, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _deduplicate_sets(nodes: DataFrame) -> DataFrame:
    return (
        nodes.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("n_docs"),
            F.min(document_order()).alias("first"),
        )
    )


def _find_unmatchable_nodes(nodes: DataFrame, share: Fraction) -> DataFrame:
    """Find the nodes with too many unique shingles to match any other set."""
    sets = nodes.groupBy("digest").agg(
        F.min("node").alias("node"), F.first("witnesses").alias("witnesses")
    )
    postings = sets.select("node", F.explode("witnesses").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = frequencies.filter(F.col("n") == 1).groupBy("node").count()
    sizes = nodes.select("node", "n_shingles")
    return (
        unique_counts.join(sizes, "node")
        .filter(F.col("count") > _max_missing_shingles(share))
        .select("node")
    )


def _with_shingles(sets: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            shingle_sets = ShingleSets(batch["text"], shingle_words)
            shingles = list_array(
                shingle_sets.sizes, shingle_sets.hashes.view(np.int64)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    representatives = sets.select("node", "n_docs", "first.doc_id", "first.version")
    prefiltered = bloom_prefilter(texts, representatives, ["version"]).dropDuplicates(
        ["doc_id", "version"]
    )
    return (
        prefiltered.join(representatives, same_document(prefiltered, representatives))
        .select("node", "n_docs", "text")
        .mapInArrow(compute_shingles, "node long, n_docs long, shingles array<long>")
    )


def _build_prefix_lists(
    shingled: DataFrame, share: Fraction, keep: Materializer
) -> DataFrame:
    """Collect into ``short`` each set's prefix shingles that are in another prefix, with blocks.

    All sets use the same ordering, by posting list length and then by shingle. The first shingle
    shared by a matching pair is therefore in both prefixes, and the pair is counted in its block.
    """
    postings = shingled.select(
        "node",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.explode("shingles"),
    ).withColumnRenamed("col", "shingle")
    is_shared = F.col("length") > 1
    shared = with_group_aggregates(
        postings, "shingle", "node", is_shared, length=F.count("*")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("length", "shingle")))[
        "shingle"
    ]
    prefix_length = (
        _max_missing_shingles(share) + 1 - (F.col("n_shingles") - F.size("shared"))
    )
    prefix_postings = keep(
        shared.groupBy("node", "n_shingles")
        .agg(sorted_shingles.alias("shared"))
        .select(
            "node",
            "n_shingles",
            F.posexplode(
                F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
            ),
        )
        .withColumnRenamed("col", "shingle")
    )
    with_blocks = with_group_aggregates(
        prefix_postings,
        "shingle",
        "node",
        is_shared,
        length=F.count("*"),
        block=F.min("node"),
    )
    sorted_prefix = F.sort_array(F.collect_list(F.struct("pos", "shingle", "block")))
    return keep(
        with_blocks.groupBy("node", "n_shingles").agg(sorted_prefix.alias("short"))
    )


def _assign_buckets(prefix_lists: DataFrame, lane_sets: int) -> DataFrame:
    """Return one row per set and ``block``, with bucket id ``lane`` and bucket count ``lanes``."""
    entries = prefix_lists.select(
        "node",
        "n_shingles",
        F.col("short.shingle").alias("short_shingles"),
        F.col("short.block").alias("short_blocks"),
        F.explode(F.array_distinct("short.block")).alias("block"),
    )
    n_buckets = _required_bucket_count(entries, F.lit(True), lane_sets)
    with_bucket_counts = with_group_aggregates(
        entries, "block", "node", lanes=n_buckets
    )
    return with_bucket_counts.withColumn(
        "lane", F.pmod(F.xxhash64("node"), F.col("lanes"))
    )


def _required_bucket_count(
    entries: DataFrame, counts: Column, lane_sets: int
) -> Column:
    """Return an aggregate for the buckets needed by a block's sets that satisfy ``counts``."""
    n_sets = F.count_if(counts)
    n_shingles = F.sum(F.when(counts, F.col("n_shingles")))
    # Use smaller buckets for medium-sized blocks to spread their tiles across more tasks.
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallel_buckets = F.least(
        n_sets / _MIN_SETS_PER_BUCKET, F.lit(2 * math.sqrt(n_partitions))
    )
    return F.least(
        F.ceil(
            F.greatest(
                n_sets / lane_sets, n_shingles / SHINGLES_PER_BUCKET, parallel_buckets
            )
        ),
        n_sets,
    )


def _build_tiles(bucketed: DataFrame, open_lanes: Column) -> DataFrame:
    """Replicate sets to the tiles pairing each of the first ``open_lanes`` buckets with any bucket."""
    n_tiles = F.when(F.col("lane") < open_lanes, F.col("lanes")).otherwise(open_lanes)
    return bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        "node",
        "short_shingles",
        "short_blocks",
        "block",
        "lane",
        F.least("lane", "other").alias("low"),
        F.greatest("lane", "other").alias("high"),
    )


def _build_residual_tiles(
    bucketed: DataFrame, roots: DataFrame, lane_sets: int, keep: Materializer
) -> DataFrame:
    """Build the tiles that compare each large block's residual sets with the whole block.

    A residual set is one outside the block's main component. Any choice of main component gives a
    correct result; the median root picks the largest whenever one contains most of the block.
    """
    large_blocks = keep(_with_roots(bucketed.filter(F.col("lanes") > 1), roots))
    with_main_root = keep(
        with_group_aggregates(
            large_blocks, "block", "node", main=F.percentile_approx("root", 0.5)
        )
    )
    is_residual = F.col("root") != F.col("main")
    n_residual_buckets = F.col("stray_lanes")
    with_bucket_counts = with_group_aggregates(
        with_main_root,
        "block",
        "node",
        n_residual_buckets > 0,
        stray_lanes=_required_bucket_count(with_main_root, is_residual, lane_sets),
        main_lanes=_required_bucket_count(with_main_root, ~is_residual, lane_sets),
    )
    bucket = F.when(
        is_residual, F.pmod(F.xxhash64("node"), n_residual_buckets)
    ).otherwise(n_residual_buckets + F.pmod(F.xxhash64("node"), F.col("main_lanes")))
    rebucketed = with_bucket_counts.withColumns(
        {"lane": bucket, "lanes": n_residual_buckets + F.col("main_lanes")}
    )
    return _build_tiles(rebucketed, n_residual_buckets)


def _searched(tiles: DataFrame, share: Fraction) -> DataFrame:
    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, share)

    schema = "node long, root long, linked_docs long"
    return tiles.groupBy("block", "low", "high").applyInArrow(search, schema)


def _search_tile(tile: pa.Table, share: Fraction) -> pa.Table:
    """Return each matched set's matching document count and smallest connected node in this tile.

    A pair belongs to this tile if it has the tile's two buckets and its first shared posting list
    is assigned to the tile's block.
    """
    tile = tile.sort_by([("lane", "ascending"), ("node", "ascending")])
    nodes, buckets, n_docs = (
        tile[name].to_numpy() for name in ("node", "lane", "n_docs")
    )
    block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    index = InvertedIndex(shingles.flatten().to_numpy(), sizes)
    numerator = share.numerator
    denominator = share.denominator

    roots = nodes.copy()
    linked_docs = np.zeros(len(tile), np.int64)
    for query in np.flatnonzero(buckets == high).tolist():
        min_overlap = -(
            -numerator * (sizes + sizes[query]) // (numerator + denominator)
        )
        candidate_mask = (buckets == low) & (
            min_overlap <= np.minimum(sizes, sizes[query])
        )
        candidate_mask[query:] = False
        if candidate_mask.any():
            prefix_lists = index.lists_of(
                tile["short_shingles"][query].values.to_numpy()
            )
            in_block = np.append(
                tile["short_blocks"][query].values.to_numpy() == block, False
            )
            candidate_mask &= in_block[index.first_holding(prefix_lists)]
        if not candidate_mask.any():
            continue
        candidates, overlaps = index.search(
            query, int(min_overlap[candidate_mask].min()), candidate_mask
        )
        matches = candidates[overlaps >= min_overlap[candidates]]
        linked_docs[matches] += n_docs[query]
        linked_docs[query] += n_docs[matches].sum()
        merged_roots = np.unique(np.append(roots[matches], roots[query]))
        roots[np.isin(roots, merged_roots)] = merged_roots[0]
    result = pa.table({"node": nodes, "root": roots, "linked_docs": linked_docs})
    return result.filter(pa.array(linked_docs > 0))


def _build_forest(matches: DataFrame) -> DataFrame:
    return (
        matches.filter(F.col("root") < F.col("node")).select("node", "root").distinct()
    )


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    return sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _with_link_counts(sets: DataFrame, matches: DataFrame) -> DataFrame:
    link_counts = matches.groupBy("node").agg(F.sum("linked_docs").alias("n_links"))
    total_links = F.coalesce("n_links", F.lit(0)) + F.col("n_docs") - 1
    return sets.join(link_counts, "node", "left").withColumn("n_links", total_links)


def _with_representatives(
    sets: DataFrame, roots: DataFrame, keep: Materializer
) -> DataFrame:
    """Add a ``leader`` column holding the first document of each set's component."""
    with_leader = with_group_aggregates(
        keep(_with_roots(sets, roots)), "root", "node", leader=F.min("first")
    )
    return with_leader.drop("node", "root", "first", "n_docs")


def _expand_to_documents(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    representative = F.coalesce("leader", document_order())
    link_columns = (
        [F.coalesce("n_links", F.lit(0)).alias("n_links")]
        if "n_links" in sets.columns
        else []
    )
    # Both sides are materialized tables, so AQE can split a skewed digest key.
    return nodes.join(sets, "digest", "left").select(
        "doc_id",
        "version",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == document_order()).alias("is_first"),
        *link_columns,
    )
