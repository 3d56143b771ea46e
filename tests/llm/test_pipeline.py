"""End-to-end tests of the pipeline stages on a synthetic corpus with injected test cases."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cistern.llm.queries import read_documents
from cistern.llm.storage import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORDS,
    apply_random_edits,
    create_documents_df,
    make_document_rows,
    generate_text,
    token_ids,
    split_words,
)

CLEAN = range(120)
JUNK = range(120, 160)
COPIES = range(160, 170)
QUOTING = range(170, 175)
QUOTES_ONLY_DOC_ID = 175
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(spark, data_dir, rows, labels):
    docs_df = create_documents_df(spark, rows).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "score": F.lit("mine"),
            "copy": F.lit("mine"),
        }
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng, vocab = random.Random(0), WORDS[:300]
    texts = [generate_text(rng, 150, vocab) for _ in CLEAN]
    texts += [generate_text(rng, 60).replace(" ", "$$$ ") for _ in JUNK]
    texts += [apply_random_edits(rng, texts[n % 3], n % 2) for n in COPIES]
    passage = " ".join(texts[7].split()[40:100])
    return [
        *texts,
        *(f"{generate_text(rng, 90, vocab)} q{n} {passage}" for n in QUOTING),
        passage,
    ]


def test_each_stage_processes_previous_stage_output(spark, texts, tmp_path):
    rows = [
        row | {"source": "abc"[row["doc_id"] % 3]} for row in make_document_rows(texts)
    ]
    rows += [
        rows[9],
        *make_document_rows(EDGE_CASE_TEXTS, 1000),
        {"doc_id": None, "text": None},
    ]
    labels = [{"doc_id": n, "quality": int(n in CLEAN)} for n in (*CLEAN, *JUNK)]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    docs_df, stage_outputs = read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_documents(spark, data_dir).dtypes
        docs_df = stored(stage(spark, docs_df, data_dir))
        stage_outputs.append(
            [row for row in docs_df.collect() if row.doc_id in range(len(texts))]
        )
    filtered, deduplicated, trimmed, mixed, pieces = stage_outputs

    assert {row.doc_id for row in filtered} == {
        *CLEAN,
        *COPIES,
        *QUOTING,
        QUOTES_ONLY_DOC_ID,
    }
    assert sorted(row.doc_id for row in deduplicated) == [
        *CLEAN,
        *QUOTING,
        QUOTES_ONLY_DOC_ID,
    ]
    expected = {n: texts[n] for n in CLEAN} | {
        n: " ".join(texts[n].split()[:91]) for n in QUOTING
    }
    assert {row.doc_id: row.text for row in trimmed} == expected
    assert all(
        row.n_chars == len(row.text) and row.score == row.copy == "mine"
        for row in mixed
    )

    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts["a"] == 2 * sum(
        len(split_words(row.text)) for row in trimmed if row.source == "a"
    )
    assert word_counts["b"] == pytest.approx(2 * word_counts["c"], abs=225)
    all_ids = token_ids("word_bpe_49k.json", [row.text for row in mixed], 1)
    assert sum(piece.length for piece in pieces) == sum(map(len, all_ids))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
