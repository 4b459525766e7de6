"""Tests for benchmark decontamination and its BM25 search. All questions are synthetic."""

import math
import re

import numpy as np
import pytest

from lanewise.llm.bm25 import K1, B, InvertedIndex, build_bm25_postings
from lanewise.llm.decontamination import (
    LeakParams,
    drop_contaminated,
    split_answers,
    with_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8, 1.5])
def test_index_search_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(5)
    weights = rng.random((60, 400)) ** 6 * (
        rng.random((60, 400)) < 2 / np.arange(2, 62)[:, None]
    )
    terms, entries = np.nonzero(weights)
    index = InvertedIndex(terms, entries, weights[terms, entries])

    query_terms = rng.integers(0, 70, (200, 12))
    cursors = index.first_cursors(query_terms.ravel())
    query_ids = np.repeat(np.arange(200), 12)
    actual = index.search(query_ids[cursors >= 0], cursors[cursors >= 0], threshold)

    scores = np.array(
        [weights[np.unique(row[row < 60])].sum(axis=0) for row in query_terms]
    )
    expected = {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold))}
    assert len(actual) == len(expected) > 0
    assert {
        (query_id, entry): score for query_id, entry, score in actual
    } == pytest.approx(expected)


def test_weights_are_normalized_by_bm25_self_score(spark):
    entries_df = spark.createDataFrame(
        [(0, [1, 1, 2]), (1, [2])], "entry int, terms array<long>"
    )
    length_norm = K1 * (1 - B + B * 3 / 2)
    rare = math.log(2) * 2 / (2 + length_norm)
    common = math.log(1.2) / (1 + length_norm)
    expected = {
        (1, 0): rare / (rare + common),
        (2, 0): common / (rare + common),
        (2, 1): 1,
    }
    assert {
        row[:2]: row[2] for row in build_bm25_postings(entries_df).collect()
    } == pytest.approx(expected)


def test_splits_items_into_question_and_answer(spark):
    qa_pairs = [
        ("Why? How?", " Thus. So."),
        ("Why? Answer:", " Why not?"),
        ("One. Two.\n", "Three. "),
        ("Only one.", ""),
    ]
    items_df = create_documents_df(spark, [*map("".join, qa_pairs), None]).toDF(
        "item_id", "text"
    )
    assert [row[1:] for row in sorted(split_answers(items_df).collect())] == [
        *qa_pairs,
        ("", ""),
    ]


def test_detects_leaks_at_any_offset_in_any_shard_without_false_positives(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 3)
    long_question = generate_text(3, 600)
    items = [
        (1, question, answer),
        (2, long_question, None),
        (3, "What is two and two?", "Four"),
    ]
    items += [
        (1, question, answer),
        (4, None, None),
        (None, generate_text(4, 20), ""),
        (5, generate_text(4, 20), ""),
    ]
    filler = generate_text(9, 20_000)
    expected_by_text = {
        **{
            f"{generate_text(offset, offset)} {question} {answer}": [(1, 1, 1)]
            for offset in range(10, 27)
        },
        f"{filler} {question.upper().replace(' ', ' - ')}": [(1, 1, 0)],
        f"{question} So it is: {answer} {filler}": [(1, 1, 1)],
        f"{generate_text(8, 99)} {replace_random_words(question, 1, 1)}": [
            (1, pytest.approx(0.9, abs=0.1), 0)
        ],
        " ".join(long_question.split()[200:260]): [(2, 0.1, 0)],
        "what is two and two - four": [(3, 1, 1)],
        generate_text(4, 20): [(None, 1, 0), (5, 1, 0)],
        f"What is two and two? Four. {generate_text(8, 99)}": [],
        " ".join(question.split()[::-1]): [],
        " ".join(question.split()[:10]): [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs_df = create_documents_df(
        spark, list(expected_by_text) * 2, leaks=0, contaminated="?"
    )
    result_df = with_leaks(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA), LeakParams(shard_words=400)
    )
    rows = sorted(result_df.collect())
    actual = [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in rows
    ]
    assert actual == list(expected_by_text.values()) * 2
    assert [row.contaminated for row in rows] == list(map(bool, actual))


def generate_words(seed, num_words):
    return re.findall(r"\w+", generate_text(seed, num_words))


def reference_overlaps(question, answer, text):
    """Compute the question and answer overlap ratios by brute force, without an index.

    Return ``None`` if the text is not a leak under the default thresholds.
    """
    item_words = question + answer
    matched_positions = set()
    for offset, words in ((0, item_words), (0, question), (len(question), answer)):
        ngram_size = min(5, len(words))
        for i in range(len(words) - ngram_size + 1):
            if f" {' '.join(words[i : i + ngram_size])} " in f" {text} ":
                matched_positions.update(range(offset + i, offset + i + ngram_size))
    question_matches = sum(i < len(question) for i in matched_positions)
    is_leak = (
        question_matches >= max(len(question) / 2, 8)
        or len(matched_positions) >= max(min(len(item_words) / 2, 50), 8)
        or len(matched_positions) == len(item_words) >= len(text.split()) / 2
    )
    return (
        (
            question_matches / len(question),
            (len(matched_positions) - question_matches) / max(len(answer), 1),
        )
        if is_leak
        else None
    )


def test_leak_detection_matches_brute_force_for_all_excerpts(spark):
    sizes = [
        (24, 8),
        (8, 9),
        (9, 30),
        (14, 2),
        (3, 13),
        (4, 4),
        (2, 1),
        (3, 0),
        (20, 0),
    ]
    items = [
        (generate_words(i, q), generate_words(50 + i, a))
        for i, (q, a) in enumerate(sizes)
    ]
    texts = []
    for question, answer in items:
        item_words = question + answer
        for start in range(len(item_words)):
            padding = ["pad"] * start
            texts += [
                padding + item_words[start : stop + 1]
                for stop in range(start, len(item_words))
            ]
            fragments = [
                item_words[i : i + 5] + ["pad"] * 200
                for i in range(start, len(item_words), 6)
            ]
            texts += [sum(fragments[::-1], []), fragments[0] + answer]
        texts += [[*answer, "pad", *question], question + ["pad"] * 500 + answer]
    texts = [" ".join(words) for words in texts]
    expected = [
        [
            (item_id, *overlaps)
            for item_id, item in enumerate(items)
            if (overlaps := reference_overlaps(*item, text))
        ]
        for text in texts
    ]
    assert {leak[0] for leaks in expected for leak in leaks} == set(range(len(items)))

    rows = [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)]
    result_df = with_leaks(
        create_documents_df(spark, texts), spark.createDataFrame(rows, ITEM_SCHEMA)
    )
    actual = [row.leaks for row in sorted(result_df.collect())]
    assert [
        [(leak.item_id, *leak[2:]) for leak in leaks] for leaks in actual
    ] == expected
    scores = [leak.score for leaks in actual for leak in leaks]
    assert 0 < min(scores) < LeakParams().min_score and max(scores) == pytest.approx(1)


def test_searches_shards_sequentially_and_merges_hits(spark):
    questions = [generate_text(seed, 30) for seed in range(12)]
    items_df = spark.createDataFrame(
        [(*item, None) for item in enumerate(questions)], ITEM_SCHEMA
    )
    texts = [*questions, " ".join(questions), "clean", None] * 2
    docs_df = create_documents_df(spark, texts, [7] * len(texts))
    sharded_params = LeakParams(shard_words=100)
    unsharded_df = with_leaks(docs_df, items_df)
    sharded_df = with_leaks(docs_df, items_df, sharded_params)

    def count_searches_in_plan(df):
        return df._jdf.queryExecution().simpleString().count("over_slices(")

    assert (
        count_searches_in_plan(sharded_df) == count_searches_in_plan(unsharded_df) > 0
    )
    assert sharded_df.dtypes == unsharded_df.dtypes
    assert sorted(map(str, sharded_df.collect())) == sorted(
        map(str, unsharded_df.collect())
    )
    clean_rows = drop_contaminated(docs_df, items_df, sharded_params).collect()
    assert sorted(clean_rows, key=str) == [(7, "clean")] * 2 + [(7, None)] * 2


def test_empty_benchmark_drops_no_documents(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEM_SCHEMA)
    assert collect_column_by_doc_id(
        drop_contaminated(
            create_documents_df(spark, ["a b", None]), empty_benchmark_df
        ),
        "text",
    ) == ["a b", None]
    assert drop_contaminated(
        create_documents_df(spark, []), empty_benchmark_df
    ).isEmpty()
