import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cistern.llm.mcd import Mcd, fit_robust_estimates
from cistern.llm.quality_rules import evaluate_quality
from cistern.llm.storage import stored
from cistern.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    add_edge_case_rows,
    split_words,
)


def reference_quality_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(re.findall("[A-Z]", text)),
        sum(c.isascii() and not c.isalnum() for c in "".join(words)),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "B ",
        "é#",
        "<|> ",
        "\n",
        "\r\n",
        " \n",
        "x y\n",
        "a b c d e f g h ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 8,
        "a " * 9,
        generate_text(rng, 100_000),
    ]
    actual = (
        create_documents_df(spark, make_document_rows(texts))
        .select("text", text_statistics(F.col("text")))
        .collect()
    )
    assert [tuple(counts) for _, counts in actual] == [
        reference_quality_counts(text) for text, _ in actual
    ]


def test_group_estimates_are_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    centers = {"near": (0, 0), "far": (50, -7)}
    groups = {
        name: np.vstack(
            [
                rng.multivariate_normal(center, covariance, 4000),
                rng.normal(np.add(center, (2.5, -2.5)), 0.1, (1000, 2)),
            ]
        )
        for name, center in centers.items()
    } | {"constant": np.ones((50, 2))}
    rows = [
        {"group": name, "x": x.tolist()}
        for name, points in groups.items()
        for x in points
    ]
    points_df = stored(spark.createDataFrame(pa.Table.from_pylist(rows)))
    for row in fit_robust_estimates(points_df, Mcd([0.01, 0.01]), stored).collect():
        whitener = np.reshape(row.whitener, (2, 2))
        expected = covariance if row.group in centers else 1e-4 * np.eye(2)
        assert row.center == pytest.approx(centers.get(row.group, (1, 1)), abs=0.06)
        assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(
            expected, rel=0.15, abs=1e-9
        )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(1)

    def make_document(source, style):
        # The table and all-caps styles are synthetic examples of low-quality text.
        text = generate_text(rng, rng.randint(40, 300))
        styled = {
            "plain": text,
            "table": text.replace(" ", " | "),
            "shouted": text.upper(),
        }[style]
        return {"text": styled, "lang": "en", "source": source, "style": style}

    styles = {
        "web": ["plain"] * 150 + ["table", "shouted"] * 15,
        None: ["table"] * 50 + ["plain"] * 5,
        "tiny": ["plain", "shouted"],
    }
    docs = [
        make_document(source, style)
        for source, group in styles.items()
        for style in group
    ]
    docs.append(
        make_document("web", "plain")
        | {"text": f"{generate_text(rng, 30)} " * 2, "style": "looped"}
    )
    rows = add_edge_case_rows([row | {"doc_id": n} for n, row in enumerate(docs)])

    results = evaluate_quality(create_documents_df(spark, rows), min_peers=40).collect()
    assert len(results) == len(rows)
    assert all(
        row.distance is None and not row.kept for row in results if row.base_failed
    )
    results_by_id = {row.doc_id: row for row in results}
    for doc_id, row in enumerate(docs):
        assert results_by_id[doc_id].kept == (row["style"] == styles[row["source"]][0])
        assert results_by_id[doc_id].base_failed == (row["style"] == "looped")
        assert ("source" in results_by_id[doc_id].peers) == (row["source"] != "tiny")


@pytest.mark.parametrize("lengths", [[], [19, 20]])
def test_applies_only_base_rules_when_input_is_too_small(spark, lengths):
    docs_df = create_documents_df(
        spark, make_document_rows(generate_text(random.Random(0), n) for n in lengths)
    )
    results = evaluate_quality(docs_df).select("n_words", "kept", "distance").collect()
    assert sorted(map(tuple, results)) == [(n, n >= 20, None) for n in lengths]
