import random
from collections import defaultdict

import numpy as np

from cistern.llm.packing import assemble_sequences, pack_documents
from cistern.llm.tokens import tokenizer_file
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    generate_text,
    token_ids,
    add_edge_case_rows,
)
from tests.support.compare import assert_same_rows, get_physical_plan

VOCABULARY = "word_bpe_49k.json"
END = 1
CAPACITY = 128


def run_packing(docs_df, **options):
    return pack_documents(docs_df, tokenizer_file(VOCABULARY), END, CAPACITY, **options)


def make_corpus():
    rng = random.Random(0)
    texts = [generate_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(900)]
    return add_edge_case_rows(
        make_document_rows([*texts, "a " * (CAPACITY - 1), "a " * CAPACITY])
    )


def test_packs_each_token_once_with_high_utilization(spark):
    rows = make_corpus()
    pieces_df = run_packing(create_documents_df(spark, rows), pool_size=150)
    all_ids = token_ids(VOCABULARY, [row["text"] for row in rows], END)
    expected = [
        (
            row["doc_id"],
            start,
            len(ids),
            np.array(ids[start : start + CAPACITY], "<u4").tobytes(),
        )
        for row, ids in zip(rows, all_ids)
        for start in range(0, len(ids), CAPACITY)
    ]
    assert_same_rows(
        pieces_df.select("doc_id", "start", "doc_tokens", "token_ids"), expected
    )

    sequences = defaultdict(bytes)
    for piece in pieces_df.orderBy("offset").collect():
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert 4 * piece.length == len(piece.token_ids)
        sequences[piece.sequence_id] += piece.token_ids
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert sum(map(len, all_ids)) > 0.95 * CAPACITY * len(sequences)

    padding = np.full(CAPACITY, 7, "<u4").tobytes()
    padded = [(key, (ids + padding)[: 4 * CAPACITY]) for key, ids in sequences.items()]
    assembled_df = assemble_sequences(pieces_df, CAPACITY, pad_id=7)
    assert_same_rows(assembled_df.select("sequence_id", "token_ids"), padded)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = make_corpus()
    assert_same_rows(
        run_packing(create_documents_df(spark, rows, 1)),
        run_packing(create_documents_df(spark, rows[::-1], 1)),
    )


def test_packing_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        run_packing(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )


def test_empty_input_produces_no_pieces(spark):
    assert run_packing(create_documents_df(spark, [])).count() == 0
