"""Pack tokenized documents into training sequences of nearly equal length.

A document is split only if it exceeds the sequence capacity. Each full-length piece becomes its
own sequence, and the remainders are bin-packed by multiway differencing. A pool of about 2,000
pieces packs almost as tightly as a much larger one, so each task packs its own partition in pools
and no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cistern.llm.arrays import iter_chunks, limit_arrow_batch_size
from cistern.llm.differencing import pack_bins
from cistern.llm.tokens import Encoder, BroadcastTokenizer

POOL_SIZE = 2048

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack into sequences of up to ``capacity`` tokens.

    The result has one row per piece: ``doc_id``, the ``start`` and ``length`` of the piece within
    its document of ``doc_tokens`` tokens, its ``token_ids`` as little-endian uint32 values, its
    ``sequence_id``, and its ``offset`` in that sequence. Pieces are contiguous from offset 0.

    Null text is encoded as just ``end_id``, and duplicate rows are each packed. Sequence ids are
    unique but not consecutive. They depend on the partitioning but not on row order within a
    partition, so task retries produce the same result.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        pool = []
        for batch in iter_chunks(batches):
            pieces = list(
                _split_into_pieces(batch, tokenizer.encoder(), end_id, capacity)
            )
            yield _to_record_batch(
                [[piece] for piece in pieces if piece.length == capacity], sequence_ids
            )
            pool += [piece for piece in pieces if piece.length < capacity]
            # Keep half a pool buffered so that the final pool is large enough to balance.
            while len(pool) >= 1.5 * pool_size:
                yield _to_record_batch(
                    _pack_sequences(pool[:pool_size], capacity), sequence_ids
                )
                del pool[:pool_size]
        yield _to_record_batch(_pack_sequences(pool, capacity), sequence_ids)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Sort by id hash so that duplicate texts do not fill a pool, unless they also share an id.
    sorted_texts = texts.sortWithinPartitions(F.xxhash64("doc_id"), "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each sequence's padded ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.rpad(token_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias(
                "token_ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, capacity: int
) -> Iterator[_Piece]:
    token_ids, token_counts = encoder.encode(batch["text"], end_id)
    tokenized_docs = np.split(token_ids, np.cumsum(token_counts))[:-1]
    for doc_id, doc_token_ids in zip(
        batch["doc_id"].to_pylist(), tokenized_docs, strict=True
    ):
        for start in range(0, len(doc_token_ids), capacity):
            chunk = doc_token_ids[start : start + capacity]
            yield _Piece(doc_id, start, len(chunk), len(doc_token_ids), chunk.tobytes())


def _pack_sequences(pool: list[_Piece], capacity: int) -> list[list[_Piece]]:
    bins = pack_bins([piece.length for piece in pool], capacity)
    return [[pool[index] for index in indices] for indices in bins]


def _to_record_batch(
    sequences: list[list[_Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))
