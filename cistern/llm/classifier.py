"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training uses the per-coordinate update from McMahan et al. (2013). Examples are partitioned into a
fixed number of shards. In each epoch, every shard trains in its own task from the same initial
state. The state is additive over examples, so shards are merged by summing their deltas. Its size
depends only on the number of hash buckets.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cistern.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    group_sums,
    limit_arrow_batch_size,
    chunk_slices,
)
from cistern.llm.storage import scratch_tables
from cistern.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class Features:
    """Hashed, case-sensitive n-grams of 1 to ``max_n`` tokens, including punctuation tokens."""

    max_n: int = 2
    hash_bits: int = 18

    @property
    def slots(self) -> int:
        """The number of weights: one per hash bucket, plus a trailing bias term."""
        return (1 << self.hash_bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized n-gram counts in CSR format: row offsets, indices and values."""
        words = Words(texts, split_punctuation=True)
        hashes = words.hashes()
        keys = []
        for n in range(1, self.max_n + 1):
            row_ids, starts = words.windows(n)
            ngrams = ngram_hashes(hashes, n)[starts]
            if n == 2:
                # Repeated-word bigrams share a bucket, so repetition generalizes to unseen words.
                ngrams[hashes[starts] == hashes[starts + 1]] = GOLDEN_GAMMA
            keys.append(
                row_ids << self.hash_bits
                | (ngrams >> 64 - self.hash_bits).view(np.int64)
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(run_start_mask(keys))
        values = np.diff(run_starts, append=len(keys)).astype(np.float64)
        keys = keys[run_starts]
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << self.hash_bits)
        norms = np.sqrt(group_sums(values * values, offsets, np.float64))
        indices = keys & (1 << self.hash_bits) - 1
        return offsets, indices, values / np.repeat(norms, np.diff(offsets))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with a learning rate (``alpha``, ``beta``) and L1/L2 penalties.

    The state has one column per weight and two rows: the adjusted gradient sum (``z``) and the
    sum of squared gradients (``n``).
    """

    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the sparse weights that minimize the cumulative regularized loss."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example."""
        active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        z, n = active_state
        new_n = n + gradient * gradient
        state[0, indices] = z + gradient - weights * (new_n**0.5 - n**0.5) / self.alpha
        state[1, indices] = new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier: the feature configuration and its weights."""

    features: Features
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text. Texts with no words use only the bias."""
        margins = []
        for chunk in chunk_slices(texts):
            offsets, indices, values = self.features.of(texts[chunk])
            margins.append(
                group_sums(self.weights[indices] * values, offsets, np.float64)
            )
        return _sigmoid(np.concatenate(margins) + self.weights[-1])

    def to_bytes(self) -> bytes:
        """Serialize the model as a compressed NumPy archive."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, weights=self.weights, **vars(self.features))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "QualityModel":
        """Deserialize a model written by :meth:`to_bytes`."""
        archive = np.load(io.BytesIO(content))
        return cls(
            Features(int(archive["max_n"]), int(archive["hash_bits"])),
            archive["weights"],
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 40_000,
    epochs: int = 3,
    shards: int = 12,
    features: Features = Features(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on documents joined to their 0/1 ``labels`` by ``doc_id``.

    Samples at most ``max_examples`` documents, taking those with the smallest id hashes. Null ids
    and labels other than 0 or 1 are ignored. Duplicate ids resolve to the minimum label and the
    first text in sort order. With no training examples, every document scores 0.5. The model is
    independent of the row order and partitioning of both inputs.
    """
    limit_arrow_batch_size(docs.sparkSession)
    state = np.zeros((2, features.slots))
    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(
            _select_training_examples(docs, labels, label_col, max_examples)
        )
        for epoch in range(epochs):
            shuffle_key = F.xxhash64(F.lit(epoch), "doc_id")
            shard = F.pmod(shuffle_key, F.lit(shards)).cast("int")
            sharded_examples = examples.withColumns(
                {"turn": shuffle_key, "shard": shard}
            )
            state = _run_epoch(sharded_examples, shards, state, features, optimizer)
    return QualityModel(features, optimizer.weights(state).astype(np.float32))


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add a non-null predicted probability for each document's full text, without a shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    features = model.features
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(features, broadcast_weights.value).probabilities(texts)
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a score filter.
    return docs.withColumn(name, predict_probability.asNondeterministic()("text"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margin))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    numeric_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    sampled_labels = (
        numeric_labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _run_epoch(
    examples: DataFrame,
    shards: int,
    state: np.ndarray,
    features: Features,
    optimizer: Ftrl,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        sorted_shard = shard.sort_by("turn")
        texts = sorted_shard["text"].combine_chunks()
        labels = sorted_shard["label"].to_pylist()
        for chunk in chunk_slices(texts):
            offsets, indices, values = features.of(texts[chunk])
            for start, end, label in zip(
                offsets[:-1], offsets[1:], labels[chunk], strict=True
            ):
                with_bias = np.append(indices[start:end], -1), np.append(
                    values[start:end], 1
                )
                optimizer.learn(local_state, *with_bias, label)
        delta = (local_state - broadcast_state.value).astype("<f4")
        return pa.table(
            {"shard": sorted_shard["shard"][:1], "added": [delta.tobytes()]}
        )

    by_shard = examples.repartitionById(shards, "shard").groupBy("shard")
    deltas = by_shard.applyInArrow(train_shard, "shard int, added binary").collect()
    broadcast_state.destroy()
    return sum(
        (np.frombuffer(row.added, "<f4").reshape(2, -1) for row in sorted(deltas)),
        state,
    )
