"""Write a corpus as binary token shards that are already in shuffled training order.

The documents' token ids are concatenated into one stream and split into fixed-length sequences. A
keyed Feistel permutation assigns each sequence a slot, so the shuffle needs neither a global sort
nor a position table. Each range of slots is one partition, which its task streams to one shard.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cistern.llm.arrays import (
    binary_array,
    iter_chunks,
    limit_arrow_batch_size,
    counts_to_offsets,
)
from cistern.llm.columns import literal
from cistern.llm.feistel import FeistelPermutation
from cistern.llm.storage import scratch_tables, write_table
from cistern.llm.token_shards import LAYOUT_FILE, ShardLayout, shard_name
from cistern.llm.tokens import BroadcastTokenizer
from cistern.sources import files

SEQUENCES_PER_SHARD = 4096
WRITE_PASSES = 3

_MANIFEST_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    slot bigint, shard int, byte_offset bigint, ids_crc32 bigint"""


def write_training_order(
    docs: DataFrame,
    shard_dir: str,
    tokenizer_path: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    waves: int = WRITE_PASSES,
) -> DataFrame:
    """Write all texts as token shards in a new directory and return :func:`read_manifest`.

    Each text is followed by ``end_id``. Ids use two bytes if the vocabulary allows, otherwise four.
    Only the stream's last sequence is padded, with ``end_id``. A null text produces just
    ``end_id``, and duplicate rows are all written. The stream is ordered by input partition, then
    by document id, so the same input and key produce identical bytes.

    The shards are written in ``waves`` passes. Each pass scans the materialized ids and shuffles
    only its own part, so executors need disk for only that fraction of the corpus. A shard gets its
    final name once it is complete, and the layout file is written last. Executors write through
    PyArrow, so the directory must be on a shared file system that PyArrow supports.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    if files.list_names(spark, shard_dir):
        raise FileExistsError(f"{shard_dir} is not empty")
    limit_arrow_batch_size(spark)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    id_bytes = 2 if max(tokenizer.largest_id, end_id) < 1 << 16 else 4

    with scratch_tables(spark) as materialize:
        tokens = materialize(_tokenize_documents(docs, tokenizer, end_id, id_bytes))
        tokens_per_task = dict(tokens.groupBy("task").sum("doc_tokens").collect())
        n_tokens = sum(tokens_per_task.values())
        layout = ShardLayout(
            n_tokens, id_bytes, sequence_length, sequences_per_shard, key
        )
        pieces = _assign_slots(
            _split_into_pieces(tokens, tokens_per_task, layout, end_id), layout
        )
        shards_per_pass = max(1, -(-layout.n_shards // waves))
        for first_shard in range(0, max(1, layout.n_shards), shards_per_pass):
            manifest = _write_shards(
                pieces, first_shard, shards_per_pass, files.as_uri(spark, shard_dir)
            )
            write_table(manifest, f"{shard_dir}/manifest/from-shard-{first_shard}")
    files.create_text(spark, f"{shard_dir}/{LAYOUT_FILE}", json.dumps(asdict(layout)))
    return read_manifest(spark, shard_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the manifest, which has one row per piece (a document's tokens within one sequence).

    ``start`` and ``length`` locate the piece among the ``doc_tokens`` tokens of ``doc_id``.
    ``sequence_id`` is the sequence's index in the stream, and ``slot`` its index in training order.
    The piece's bytes start at ``byte_offset`` in ``shard`` and have the checksum ``ids_crc32``.
    """
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{shard_dir}/manifest", recursiveFileLookup=True
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: BroadcastTokenizer, end_id: int, id_bytes: int
) -> DataFrame:
    """Return each document's token ids and their offset within the task's output."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in iter_chunks(batches):
            ids, counts = tokenizer.encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "task": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "in_task": token_offset + counts_to_offsets(counts)[:-1],
                    "doc_tokens": counts,
                    "ids": binary_array(counts, ids.astype(f"<u{id_bytes}")),
                }
            )
            token_offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        tokenize,
        "doc_id bigint, task int, in_task bigint, doc_tokens bigint, ids binary",
    )


def _split_into_pieces(
    tokens: DataFrame,
    tokens_per_task: Mapping[int, int],
    layout: ShardLayout,
    end_id: int,
) -> DataFrame:
    """Return one row per piece with its ``bytes``. The stream's last piece includes the padding."""
    counts = (
        tokens_per_task.get(task, 0) for task in range(max(tokens_per_task, default=0))
    )
    task_starts = literal(list(accumulate(counts, initial=0)), "array<bigint>")
    length = layout.sequence_length
    id_bytes = layout.id_bytes
    doc_start = F.col("doc_start")
    doc_end = F.col("doc_start") + F.col("doc_tokens")
    piece_start = F.greatest(doc_start, F.col("sequence_start"))
    piece_end = F.least(doc_end, F.col("sequence_start") + length)

    ids = F.substring("ids", F.col("start") * id_bytes + 1, F.col("length") * id_bytes)
    padding = end_id.to_bytes(id_bytes, "little") * (-layout.n_tokens % length)
    is_last_piece = piece_end == layout.n_tokens
    sequence_starts = F.sequence(
        doc_start - doc_start % length, doc_end - 1, F.lit(length)
    )
    return (
        tokens.withColumn("doc_start", task_starts[F.col("task")] + F.col("in_task"))
        .withColumn("sequence_start", F.explode(sequence_starts))
        .withColumns(
            {"start": piece_start - doc_start, "length": piece_end - piece_start}
        )
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            F.expr(f"sequence_start div {length}").alias("sequence_id"),
            (piece_start % length).alias("offset"),
            F.crc32(ids).alias("ids_crc32"),
            F.when(is_last_piece, F.concat(ids, F.lit(padding)))
            .otherwise(ids)
            .alias("bytes"),
        )
    )


def _assign_slots(pieces: DataFrame, layout: ShardLayout) -> DataFrame:
    permutation = FeistelPermutation(layout.n_sequences, layout.key)

    @F.arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(sequence_ids.to_numpy()))

    slot_offset = F.col("slot") % layout.sequences_per_shard
    # Nondeterministic, so the optimizer does not re-evaluate the UDF for each write pass's filter.
    return pieces.withColumn(
        "slot", compute_slots.asNondeterministic()("sequence_id")
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "slot",
        F.expr(f"int(slot div {layout.sequences_per_shard})").alias("shard"),
        (slot_offset * layout.stride + F.col("offset") * layout.id_bytes).alias(
            "byte_offset"
        ),
        "ids_crc32",
        "bytes",
    )


def _write_shards(
    pieces: DataFrame, first_shard: int, n_shards: int, uri: str
) -> DataFrame:
    """Return the manifest for ``n_shards`` shards starting at ``first_shard``.

    The shard files are written as a side effect of evaluating the result.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_system, shard_dir = FileSystem.from_uri(uri)
        file_system.create_dir(shard_dir)
        # Retries are idempotent: each task attempt writes the same bytes to its own temp file.
        temp_path = f"{shard_dir}/.draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink:
            for batch in chain([first_batch], batches):
                sink.writelines(piece.as_buffer() for piece in batch["bytes"])
                yield batch.drop_columns("bytes")
        file_system.move(
            temp_path, f"{shard_dir}/{shard_name(first_batch['shard'][0].as_py())}"
        )

    return (
        pieces.filter(F.col("shard").between(first_shard, first_shard + n_shards - 1))
        .repartitionById(n_shards, F.col("shard") - first_shard)
        .sortWithinPartitions("byte_offset")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
