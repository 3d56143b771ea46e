"""File format and reader for the token shards written by :mod:`cistern.llm.training_order`.

A shard contains only fixed-length sequences of little-endian unsigned token ids, in slot order.
The file and byte offset of any slot can therefore be computed directly, and a reader needs only a
slot number to resume.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """How a stream of ``n_tokens`` ids of ``id_bytes`` each is split into sequences and shards."""

    n_tokens: int
    id_bytes: int
    sequence_length: int
    sequences_per_shard: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. All but the last are full."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def read_layout(shard_dir: str) -> ShardLayout:
    """Read the layout from a directory URI or absolute path. Incomplete output has no layout."""
    file_system, path = FileSystem.from_uri(shard_dir)
    with file_system.open_input_stream(f"{path}/{LAYOUT_FILE}") as source:
        return ShardLayout(**json.loads(source.read()))


def read_sequences(shard_dir: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``from_slot``, with one seek and no Spark session."""
    layout = read_layout(shard_dir)
    file_system, path = FileSystem.from_uri(shard_dir)
    first_shard, slot_offset = divmod(
        min(from_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with file_system.open_input_file(f"{path}/{shard_name(shard)}") as source:
            source.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := source.read(layout.stride):
                yield np.frombuffer(sequence, f"<u{layout.id_bytes}")
