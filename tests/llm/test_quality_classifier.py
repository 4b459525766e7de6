"""Tests for the quality classifier: FTRL updates, held-out accuracy and edge cases."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import queries
from lanewise.llm.quality_classifier import (
    ClassifierParams,
    FtrlOptimizer,
    extract_ngram_features,
    drop_low_quality_documents,
    train_classifier,
    with_quality,
)
from lanewise.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    generate_text,
)


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 60) for seed in range(300)] + [
        generate_low_quality_text(seed) for seed in range(90)
    ]
    label_rows = [(doc_id, int(doc_id < 300)) for doc_id in range(390)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
    ]
    params = ClassifierParams(shard_bytes=60_000)
    return train_classifier(
        create_documents_df(spark, texts, label=0),
        create_labels_df(spark, label_rows),
        params,
    )


def test_vectorised_ftrl_update_matches_per_coordinate_reference():
    params = ClassifierParams(hash_bits=3)
    rng = random.Random(0)
    optimizer = FtrlOptimizer(params)
    linear_terms = [0.0] * 8
    grad_sq_sums = [0.0] * 8

    def reference_weight(i):
        if abs(linear_terms[i]) <= params.l1:
            return 0.0
        learning_rate = params.alpha / (params.beta + math.sqrt(grad_sq_sums[i]))
        return -(linear_terms[i] - math.copysign(params.l1, linear_terms[i])) / (
            1 / learning_rate + params.l2
        )

    for _ in range(200):
        example = {i: rng.random() for i in rng.sample(range(8), 3)}
        label = int(0 in example)
        optimizer.learn(
            np.array(list(example)), np.array(list(example.values())), label
        )
        error = (
            1
            / (1 + math.exp(-sum(reference_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            grad_norm_delta = math.sqrt(grad_sq_sums[i] + (error * x) ** 2) - math.sqrt(
                grad_sq_sums[i]
            )
            linear_terms[
                i
            ] += error * x - grad_norm_delta / params.alpha * reference_weight(i)
            grad_sq_sums[i] += (error * x) ** 2
    assert optimizer.weights(np.arange(8)) == pytest.approx(
        [reference_weight(i) for i in range(8)]
    )
    assert reference_weight(0) > 1


def test_features_are_independent_of_other_texts_in_batch():
    single = extract_ngram_features(pa.array(["a b c a b c"]), ClassifierParams())
    batched = extract_ngram_features(
        pa.array(["c a b", "a b c a b c", "", "a b c"]), ClassifierParams()
    )
    assert batched.columns[batched.rows == 1].tolist() == single.columns.tolist()
    assert batched.values[batched.rows == 1].tolist() == single.values.tolist()


def test_shard_averaged_model_drops_only_low_quality_held_out_texts(spark, model):
    texts = [generate_text(seed, 80) for seed in range(1000, 1030)] + [
        generate_low_quality_text(s) for s in range(1000, 1030)
    ]
    filtered_df = drop_low_quality_documents(
        create_documents_df(spark, texts, source="s"), model
    )
    assert filtered_df.columns == ["doc_id", "text", "source"]
    assert collect_column_by_doc_id(filtered_df, "text") == texts[:30]


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = generate_text(1, 2000)
    texts = [prefix, prefix + " spam" * 50_000]
    assert collect_column_by_doc_id(
        with_quality(create_documents_df(spark, texts), model), "predicted"
    ) == [1, 0]


def test_scores_edge_case_rows_and_overwrites_conflicting_columns(spark, model):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [*range(len(EDGE_CASE_TEXTS))] * 2, score="old"
    )
    scored_df = with_quality(docs_df, model)
    scores = collect_column_by_doc_id(scored_df, "score")
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    assert scores[::2] == scores[1::2] and len(set(scores[:6])) == 1
    assert all(0 <= score <= 1 for score in scores)


def test_model_trained_on_empty_corpus_returns_neutral_score(spark):
    untrained_model = train_classifier(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_column_by_doc_id(
        with_quality(create_documents_df(spark, ["a b"]), untrained_model), "score"
    ) == [0.5]
    assert with_quality(create_documents_df(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, recorded):
    held_out_df = queries.quality_scores(spark, recorded).filter("held_out")
    rows = held_out_df.join(read_corpus(spark, recorded, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.95
