"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

N-grams are built from three representations of each word: its lowercase form, its shape (case,
length and trailing punctuation), and a flag for whether it repeats an earlier phrase. The last two
let the model generalise from a few hundred labels to words not seen in training.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from lanewise.llm.batches import slice_by_bytes, map_texts, utf8_bytes
from lanewise.llm.columns import null_to_empty
from lanewise.llm.sampling import hash_sample
from lanewise.llm.words import (
    factorize_keys,
    rolling_hashes,
    splitmix64,
    is_repeat_occurrence,
    split_words,
)
from lanewise.sources.scratch import materialize, scratch_scope

# Index of the constant feature present in every text. Its weight is the intercept.
BIAS_FEATURE = 0
PHRASE_WORDS = 3


@dataclass(frozen=True)
class ClassifierParams:
    """Hyperparameters for feature extraction and training.

    Attributes:
        hash_bits: Feature hash width. The model has ``2**hash_bits`` weights.
        max_ngram: Maximum n-gram length, in words.
        alpha: Scale of the per-coordinate learning rates.
        beta: Smoothing term that damps the learning rate of rarely seen features.
        l1: L1 regularisation strength, the threshold for a weight to become non-zero.
        l2: L2 regularisation strength.
        epochs: Number of passes over the training examples.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        shard_bytes: Target bytes of text per training task. The per-task models are averaged.
    """

    hash_bits: int = 20
    max_ngram: int = 2
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0
    epochs: int = 4
    max_examples: int = 50_000
    shard_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier, stored as its non-zero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray
    params: ClassifierParams

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed over the full text.

        Null or empty text is scored from the intercept alone. Identical texts get identical scores.
        """
        return map_texts(text, self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        weights = np.zeros(2**self.params.hash_bits)
        weights[self.features] = self.weights
        matrix = extract_ngram_features(texts, self.params)
        margins = np.bincount(
            matrix.rows, weights[matrix.columns] * matrix.values, len(texts)
        )
        return pa.array(_sigmoid(margins))


class FtrlOptimizer:
    """Follow-the-regularised-leader (FTRL) optimizer with two accumulators per feature."""

    def __init__(self, params: ClassifierParams) -> None:
        self.params = params
        self.pull = np.zeros(2**params.hash_bits)
        self.squared_gradients = np.zeros(2**params.hash_bits)

    def weights(self, features: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far."""
        params, z = self.params, self.pull[features]
        inverse_lr = (
            params.beta + np.sqrt(self.squared_gradients[features])
        ) / params.alpha
        return (np.clip(z, -params.l1, params.l1) - z) / (inverse_lr + params.l2)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the accumulators from one example. Its feature indices must be unique."""
        weights = self.weights(features)
        gradient = (_sigmoid(weights @ values) - label) * values
        old_sum_sq = self.squared_gradients[features]
        new_sum_sq = old_sum_sq + gradient**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self.params.alpha
        self.pull[features] += gradient - sigma * weights
        self.squared_gradients[features] = new_sum_sq


def train_classifier(
    docs: DataFrame, labels: DataFrame, params: ClassifierParams = ClassifierParams()
) -> QualityModel:
    """Fit a model to ``docs (doc_id, text)`` and ``labels (doc_id, label)``.

    Labels other than 0 and 1, null ids and extra columns are ignored. Examples are deduplicated on
    text and label so that duplicates cannot dominate training. With no training examples, every
    text scores 0.5. The model does not depend on how the input is partitioned.
    """
    valid = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sample = hash_sample(valid, xxhash64("doc_id"), params.max_examples)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    with scratch_scope():
        examples = materialize(
            texts.join(broadcast(sample), "doc_id").drop("doc_id").distinct()
        )
        text_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
        shard_models = (
            examples.repartition(math.ceil(text_bytes / params.shard_bytes), "text")
            .sortWithinPartitions(xxhash64("text"), "label")
            .mapInArrow(
                lambda batches: _fit_shard(batches, params),
                "feature BIGINT, weight DOUBLE, examples BIGINT",
            )
        )
        fraction = col("examples") / max(examples.count(), 1)
        avg_model = (
            shard_models.groupBy("feature")
            .agg(F.sum(col("weight") * fraction))
            .toArrow()
        )
    return QualityModel(avg_model[0].to_numpy(), avg_model[1].to_numpy(), params)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at or above the threshold.

    Existing columns with those names are overwritten. Does not shuffle.
    """
    score = model.score("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows whose text scores at or above the threshold, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)


def extract_ngram_features(texts: pa.Array, params: ClassifierParams) -> SparseRows:
    """Return one row of hashed n-gram features per text, valued ``sqrt(count / word count)``."""
    words = split_words(texts)
    word_hashes = words.hashes(lower=True)
    phrase_hashes = rolling_hashes(word_hashes ^ splitmix64(words.owners), PHRASE_WORDS)
    is_repeat = np.zeros(len(word_hashes), dtype=bool)
    in_same_doc = words.owners[: len(phrase_hashes)] == words.owners[PHRASE_WORDS - 1 :]
    is_repeat[PHRASE_WORDS - 1 :] = (
        is_repeat_occurrence(factorize_keys(phrase_hashes)) & in_same_doc
    )
    shape_hashes = splitmix64(_encode_word_shapes(words.vocabulary) + 2)[words.codes]

    bits = params.hash_bits
    packed_coords = [np.arange(len(texts)) << bits | BIAS_FEATURE]
    for tokens in (word_hashes, shape_hashes, splitmix64(is_repeat)):
        for n in range(1, params.max_ngram + 1):
            hashes, doc_indices = words.ngrams(tokens, n)
            features = np.maximum(
                (hashes >> (64 - bits)).astype(np.int64), BIAS_FEATURE + 1
            )
            packed_coords.append(doc_indices << bits | features)
    packed_coords, counts = np.unique(np.concatenate(packed_coords), return_counts=True)
    rows = packed_coords >> bits
    columns = (packed_coords & (2**bits - 1)).astype(np.int32)
    values = np.where(
        columns == BIAS_FEATURE, 1, np.sqrt(counts / np.maximum(words.counts, 1)[rows])
    )
    return SparseRows(rows, columns, values)


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's length (in buckets of 3), case and trailing punctuation as an integer."""
    shapes = np.minimum(pc.utf8_length(vocabulary).to_numpy() // 3, 7).astype(np.int64)
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = shapes * 2 + predicate(vocabulary).to_numpy(zero_copy_only=False)
    data, offsets = utf8_bytes(vocabulary)
    punctuation = np.array(
        [0 if byte > 127 or chr(byte).isalnum() else byte for byte in range(256)]
    )
    return shapes * 128 + punctuation[np.append(0, data)[offsets[1:]]]


def _fit_shard(
    batches: Iterator[pa.RecordBatch], params: ClassifierParams
) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            labels = batch["label"][chunk].to_pylist()
            matrix = extract_ngram_features(batch["text"][chunk], params)
            row_offsets = np.searchsorted(matrix.rows, np.arange(len(labels) + 1))
            for (start, stop), label in zip(pairwise(row_offsets), labels):
                examples.append(
                    (matrix.columns[start:stop], matrix.values[start:stop], label)
                )

    optimizer = FtrlOptimizer(params)
    for example in examples * params.epochs:
        optimizer.learn(*example)
    features = np.flatnonzero(np.abs(optimizer.pull) > params.l1)
    yield pa.record_batch(
        {
            "feature": features,
            "weight": optimizer.weights(features),
            "examples": np.full(len(features), len(examples)),
        }
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
