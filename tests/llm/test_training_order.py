import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cistern.llm.feistel import FeistelPermutation
from cistern.llm.token_shards import read_layout, read_sequences, shard_name
from cistern.llm.tokens import tokenizer_file
from cistern.llm.training_order import write_training_order
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    generate_text,
    token_ids,
    add_edge_case_rows,
)
from tests.support.faults import Stopped, stop_before_publishing

VOCABULARY, END = "byte_bpe_50k.json", 50256


def write(spark, rows, output_dir, key="a", end_id=END, **options):
    docs_df = create_documents_df(spark, rows)
    vocab_path = tokenizer_file(VOCABULARY)
    return write_training_order(
        docs_df, str(output_dir), vocab_path, end_id, key, 64, 50, **options
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return add_edge_case_rows(
        make_document_rows(generate_text(rng, rng.randrange(80)) for _ in range(100))
    )


@pytest.fixture(scope="module")
def written(spark, rows, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token shards"))
    return output_dir, write(spark, rows, output_dir).collect()


def test_inverting_permutation_recovers_all_texts(rows, written):
    output_dir, manifest = written
    layout = read_layout(output_dir)
    sequences = np.array(list(read_sequences(output_dir)))
    assert sequences.shape == (layout.n_sequences, 64) and layout.n_shards > 3
    slots = FeistelPermutation(layout.n_sequences, layout.key).apply(
        np.arange(len(sequences))
    )
    stream = sequences[slots].ravel().tolist()
    assert set(stream[layout.n_tokens :]) <= {END}

    first_pieces = [piece for piece in manifest if piece.start == 0]
    starts = [
        64 * p.sequence_id + p.byte_offset % layout.stride // 2 for p in first_pieces
    ]
    documents = [
        stream[start : start + p.doc_tokens] for start, p in zip(starts, first_pieces)
    ]
    assert sorted(documents) == sorted(
        token_ids(VOCABULARY, [row["text"] for row in rows], END)
    )
    assert sum(map(len, documents)) == layout.n_tokens
    decode = Tokenizer.from_file(tokenizer_file(VOCABULARY)).decode
    texts = {
        (p.doc_id, decode(ids[:-1], False)) for p, ids in zip(first_pieces, documents)
    }
    assert texts == {(row["doc_id"], row["text"] or "") for row in rows}


def test_manifest_byte_offsets_locate_each_piece(written):
    output_dir, manifest = written
    for piece in manifest:
        content = Path(output_dir, shard_name(piece.shard)).read_bytes()[
            piece.byte_offset :
        ]
        assert zlib.crc32(content[: 2 * piece.length]) == piece.ids_crc32
        assert piece.slot == 50 * piece.shard + piece.byte_offset // 128


@pytest.mark.parametrize("slot", [1, 50, 123, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    output_dir, _ = written
    resumed = list(read_sequences(output_dir, slot))
    full_read = list(read_sequences(output_dir))
    assert np.array_equal(resumed, full_read[slot:])


def test_sequence_order_depends_only_on_key(spark, rows, written, tmp_path):
    write(spark, rows, tmp_path / "same", waves=1)
    write(spark, rows, tmp_path / "other", key="b")
    baseline, same_key, other_key = (
        [sequence.tolist() for sequence in read_sequences(str(output_dir))]
        for output_dir in (written[0], tmp_path / "same", tmp_path / "other")
    )
    assert baseline == same_key != other_key and sorted(baseline) == sorted(other_key)


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write(spark, make_document_rows([None]), tmp_path, end_id=70_000)
    assert [sequence.tolist() for sequence in read_sequences(str(tmp_path))] == [
        [70_000] * 64
    ]


def test_incomplete_output_cannot_be_read_or_overwritten(spark, rows, tmp_path):
    with stop_before_publishing("layout"), pytest.raises(Stopped):
        write(spark, rows, tmp_path, waves=1)
    with pytest.raises(FileNotFoundError):
        next(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write(spark, rows, tmp_path)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert write(spark, [], tmp_path).count() == 0
    assert list(read_sequences(str(tmp_path))) == []
