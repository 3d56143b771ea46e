import random

import numpy as np
import pyarrow as pa
import pytest

from cistern.llm.classifier import (
    Features,
    Ftrl,
    QualityModel,
    score_quality,
    train_classifier,
)
from tests.llm.support import (
    WORDS,
    create_documents_df,
    make_document_rows,
    generate_text,
    add_edge_case_rows,
)
from tests.support.compare import get_physical_plan


def example(rng, is_high_quality):
    """Generate synthetic prose or deliberately corrupted low-quality text."""
    if is_high_quality:
        return generate_text(rng, 60, WORDS[:200])
    words = generate_text(rng, 20).split()
    return rng.choice(
        [" ### ".join(words), " ".join(w for w in words for _ in range(5))]
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return make_document_rows(example(rng, n % 4 > 0) for n in range(600))


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(400)]
    return spark.createDataFrame(
        [*label_rows, label_rows[0], (0, 1), (None, 1), (5, None), (6, 7), (9999, 0)],
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def model(spark, rows, labels):
    return train_classifier(
        create_documents_df(spark, add_edge_case_rows(rows)), labels, shards=3
    )


def test_classifies_held_out_documents_accurately(model, rows):
    scores = model.probabilities(pa.array([row["text"] for row in rows[400:]]))
    assert np.mean((scores >= 0.5) == (np.arange(400, 600) % 4 > 0)) >= 0.98


def test_scores_every_row_using_only_its_text(spark, model, rows):
    docs = create_documents_df(spark, add_edge_case_rows(rows))
    scored_df = score_quality(docs, model, name="size")
    assert scored_df.columns == docs.columns
    texts, scores = zip(*scored_df.select("text", "size").collect())
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    expected_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert scores == pytest.approx(expected_scores)
    assert (
        get_physical_plan(scored_df.filter("size > 0.5")).count("ArrowEvalPython") == 1
    )


def test_long_text_is_not_truncated(model):
    clean_text = generate_text(random.Random(1), 200_000, WORDS[:200])
    clean_score, corrupted_score = model.probabilities(
        pa.array([clean_text, clean_text + " ### x" * 1000])
    )
    assert corrupted_score < clean_score


def test_model_is_partition_independent_and_serializable(spark, model, rows, labels):
    retrained_model = train_classifier(
        create_documents_df(spark, add_edge_case_rows(rows)[::-1], 5), labels, shards=3
    )
    restored_model = QualityModel.from_bytes(retrained_model.to_bytes())
    assert restored_model.features == model.features
    assert np.array_equal(restored_model.weights, model.weights)


def test_training_respects_max_examples(spark, labels):
    docs = create_documents_df(
        spark, make_document_rows(f"word{n}" for n in range(400))
    )
    capped_model = train_classifier(docs, labels, max_examples=5, epochs=1, shards=1)
    assert np.count_nonzero(capped_model.weights[:-1]) == 5


def test_scores_default_to_half_without_training_data(spark, labels):
    untrained_model = train_classifier(create_documents_df(spark, []), labels, epochs=1)
    assert list(untrained_model.probabilities(pa.array(["any", None]))) == [0.5, 0.5]
    assert score_quality(create_documents_df(spark, []), untrained_model).count() == 0


def test_ftrl_without_regularization_matches_adagrad():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for values, label in zip(rng.normal(size=(30, 4)), rng.integers(2, size=30)):
        optimizer.learn(state, np.arange(4), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert optimizer.weights(state) == pytest.approx(weights)
    assert not Ftrl(l1=100).weights(state).any()


def test_features_are_l2_normalized_distinct_ngrams():
    offsets, _, values = Features().of(pa.array(["a b a, b", None, "a"]))
    assert list(np.diff(offsets)) == [3 + 4, 0, 1]
    assert np.square(values).sum() == pytest.approx(2)
