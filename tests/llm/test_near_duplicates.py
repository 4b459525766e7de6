"""Tests for near-duplicate clustering against a brute-force pairwise alignment."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm import order_minhash
from lanewise.llm.near_duplicates import (
    NearDuplicateParams,
    drop_near_duplicates,
    assign_duplicate_clusters,
)
from tests.comparison import find_reference_components
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    property_test_settings,
    generate_text,
)

sequence_strategy = st.lists(st.integers(0, 5), min_size=1, max_size=40)


def reference_similarity(left, right):
    row = np.zeros(len(right) + 1, dtype=int)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row[-1] / (len(left) + len(right) - row[-1])


def compute_shingles(*texts):
    return order_minhash.shingle_sequences(pa.array(texts), 5)


@property_test_settings
@given(sequence_strategy, sequence_strategy)
def test_banded_alignment_and_bitmap_bound_agree_with_full_alignment(left, right):
    left, right = (np.array(side, np.uint64) << 40 for side in (left, right))
    similarity = reference_similarity(left, right)
    assert order_minhash.meets_similarity_threshold(left, right, similarity)
    assert not order_minhash.meets_similarity_threshold(left, right, similarity + 1e-6)

    sketches = [
        (
            np.array([len(sequence)]),
            np.array([order_minhash.parity_bitmap(sequence)], object),
        )
        for sequence in (left, right)
    ]
    assert (
        order_minhash.similarity_upper_bounds(*sketches[0], *sketches[1]) >= similarity
    )


def test_bucket_collision_rate_tracks_similarity_and_is_order_sensitive():
    text = generate_text(1, 600)
    paragraphs = [text[start : start + 400] for start in range(0, len(text), 400)]
    original, edited, reordered = compute_shingles(
        text, replace_random_words(text, 1, 13), "".join(paragraphs[::-1])
    )

    def collision_rate(other):
        return np.mean(
            np.equal(
                *(order_minhash.order_minhash(s, 3000, 4) for s in (original, other))
            )
        )

    assert collision_rate(edited) == pytest.approx(
        reference_similarity(original, edited) ** 4, abs=0.03
    )
    assert (
        np.isin(original, reordered).mean() > 0.9 and collision_rate(reordered) < 0.02
    )


def test_similarity_depends_on_shingle_frequency():
    few_repeats, many_repeats = compute_shingles(
        "a b c d e f " * 3, "a b c d e f " * 30
    )
    assert not order_minhash.meets_similarity_threshold(few_repeats, many_repeats, 0.5)


def test_clusters_match_pairwise_alignment_when_buckets_are_split(spark):
    rng = random.Random(3)
    base_text = generate_text(1, 120)
    texts = [
        replace_random_words(base_text, seed, rng.randint(0, 3)) for seed in range(70)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=generate_text(2, 120),
    )
    texts += [
        f"{generate_text(seed, 50)} {generate_text(3, 70)}" for seed in range(10, 25)
    ]
    halves = generate_text(4, 60), generate_text(5, 60)
    texts += [
        replace_random_words(" ".join(halves[::step]), seed, 1)
        for seed in range(3)
        for step in (1, -1)
    ]
    rng.shuffle(texts)

    sequences = compute_shingles(*texts)
    edges = [
        (a, b)
        for a, b in itertools.combinations_with_replacement(range(len(texts)), 2)
        if np.isin(sequences[a], sequences[b]).mean() >= 0.8
        and reference_similarity(sequences[a], sequences[b]) >= 0.8
    ]
    expected = [
        (doc_id, min(c), len(c), doc_id != min(c))
        for c in find_reference_components(edges)
        for doc_id in c
    ]
    clusters_df = assign_duplicate_clusters(
        create_documents_df(spark, texts), NearDuplicateParams(block_rows=3)
    )
    assert sorted(clusters_df.collect()) == sorted(expected)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = generate_text(7, 30_000)
    spam_text = "buy now " * 3000
    rows = [
        (5, long_text),
        (4, replace_random_words(long_text, 0, 300)),
        (4, replace_random_words(long_text, 0, 300)),
        (None, long_text),
        (None, "alone"),
        (6, None),
        (7, ""),
        (8, "Two  words"),
        (9, "two\nwords"),
        (10, "two other words"),
        (11, spam_text),
        (12, f"{spam_text} today {spam_text[:80]}"),
    ]
    doc_ids, texts = zip(*rows)
    docs_df = create_documents_df(spark, texts, doc_ids, digest="d", class_id=0, row=1)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        ((*rows[i], "d", 0, 1) for i in (1, 4, 5, 7, 9, 10)), key=str
    )


def test_empty_input_returns_no_clusters(spark):
    assert assign_duplicate_clusters(create_documents_df(spark, [])).collect() == []
