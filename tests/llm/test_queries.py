"""Integration tests that run the queries on the sample corpus."""

import re
import zlib
from collections import Counter
from statistics import mean

import duckdb
import numpy as np
import pytest

from cistern.llm import queries, queries_sql
from tests.llm.support import ascii_lower, token_ids, split_words
from tests.support.compare import assert_same_rows
from tests.support.data import read_rows


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def quality(sample_dir):
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.deduplicated_texts, queries_sql.DEDUPLICATED_TEXTS),
    ],
    ids=["near_duplicate_components", "deduplicated_texts"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_document_shards(spark, sample_dir, texts):
    rows = queries.document_shards(spark, sample_dir).collect()
    digests = {
        key: (len(t.encode()) + 8, zlib.crc32(t.encode())) for key, t in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == digests
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_quality_scores_predict_held_out_labels(spark, sample_dir, texts, quality):
    rows = queries.quality_scores(spark, sample_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    for label in (0, 1):
        group = [
            row for row in rows if row.held_out and quality.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in group) >= 0.9


def test_packed_pieces(spark, sample_dir, texts):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    ids = dict(zip(texts, token_ids("word_bpe_49k.json", texts.values(), 1)))
    for row in rows:
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(piece),
            len(ids[row.doc_id]),
        )
    n_tokens = sum(map(len, ids.values()))
    n_sequences = len({row.sequence_id for row in rows})
    assert n_tokens == sum(row.length for row in rows) > 0.98 * 2048 * n_sequences


def test_source_mix(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.01
    )


def test_license_mentions(spark, sample_dir, texts):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = queries.license_mentions(spark, sample_dir).collect()
    for row in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[row.doc_id])
        )
        ngrams = {
            (n, " ".join(words[n : n + size]))
            for n in range(len(words))
            for size in (2, 3)
        }
        starts = [start for start, ngram in ngrams if ngram in phrases]
        labels = sorted({phrases[ngram] for _, ngram in ngrams if ngram in phrases})
        match_stats = len(starts), min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), *match_stats, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
    assert len(rows) == len(texts) and {"mit", "gpl", ""} <= {
        row.labels for row in rows
    }


def test_training_shards_contain_every_document(spark, sample_dir, texts):
    lengths_df = (
        queries.write_training_shards(spark, sample_dir).groupBy("doc_id").sum("length")
    )
    expected = map(len, token_ids("byte_bpe_50k.json", texts.values(), 0))
    assert dict(lengths_df.collect()) == dict(zip(texts, expected))


def test_quality_verdicts_agree_with_unseen_labels(spark, sample_dir, quality):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    for label in (0, 1):
        group = [
            row
            for row in rows
            if not row.base_failed and quality.get(row.doc_id) == label
        ]
        assert mean(row.kept == label for row in group) >= 0.97
