"""Tests for PII detection and the LSTM-CRF tagger. All addresses and numbers are synthetic."""

import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.lstm_crf import Network, viterbi_decode, compute_crf_gradients
from lanewise.llm.personal_data import (
    find_pattern_spans,
    redact_personal_data,
    train_on_synthetic_data,
    with_personal_data,
)
from lanewise.llm.surrogates import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    property_test_settings,
    generate_text,
)

FRAGMENTS = [*"a@._-+ (0é٣", "b.c", "@d.e", "255.", "256.", "1.1", "0000000", "+1"]


def passes_luhn(digits):
    doubled = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 14 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def compute_path_score(path, scores, transitions):
    transition_score = sum(
        transitions[tag_pair] for tag_pair in itertools.pairwise(path)
    )
    return scores[np.arange(len(path)), path].sum() + transition_score


@pytest.fixture(scope="module")
def tagger(spark):
    return train_on_synthetic_data(
        create_documents_df(
            spark, [generate_text(seed, 100) for seed in range(300)] + EDGE_CASE_TEXTS
        )
    )


@settings(property_test_settings, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8))
def test_pattern_spans_match_reference_regexes(tokens):
    assert find_pattern_spans("".join(tokens)) == reference_pii_spans("".join(tokens))


def test_long_runs_are_matched_in_linear_time():
    text = "@ " + "a" * 500_000 + " " + "0" * 500_000 + "1.2.3.4"
    assert find_pattern_spans(text) == [(500_003, len(text), "ip")]


def test_crf_loss_matches_brute_force_sum_over_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    tags = [0, 2, 2, 1, 0]
    paths = itertools.product(range(3), repeat=5)
    normalizer = sum(
        np.exp(compute_path_score(list(path), scores, transitions)) for path in paths
    )
    loss, *_ = compute_crf_gradients(
        scores[:, :, None], transitions, np.array(tags)[:, None]
    )
    assert loss == pytest.approx(
        np.log(normalizer) - compute_path_score(tags, scores, transitions)
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_decode_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal([1.5, 0, 0], 2, (7, 3))
    transitions = rng.uniform(-1, 1, (3, 3))
    padded = np.pad(scores, [(1, 1), (0, 0)])
    paths = itertools.product(range(3), repeat=7)
    best_path = max(
        paths, key=lambda path: compute_path_score([0, *path, 0], padded, transitions)
    )
    assert tuple(viterbi_decode(scores, transitions)) == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(2 * array.astype(float) for array in Network.untrained(3, 2, 3, rng).arrays())
    )
    symbols = rng.integers(0, 5, (6, 2))
    tags = rng.integers(0, 3, (6, 2))
    loss, gradients = network.gradients(symbols, tags)
    for weights, gradient in zip(network.arrays(), gradients.arrays()):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        loss_delta = network.gradients(symbols, tags)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_exact_span_precision_and_recall_on_held_out_data(spark, tagger):
    held_out_df = create_documents_df(
        spark, [generate_text(seed, 100) for seed in range(1000, 1050)]
    )
    examples = generate_synthetic_examples(held_out_df, 300, 400).collect()
    predicted = [
        set(spans) for spans in tagger.spans([example.text for example in examples])
    ]
    expected = [
        {(start, end, kind) for kind, start, end in example.spans}
        for example in examples
    ]
    true_positives = sum(len(pred & gold) for pred, gold in zip(predicted, expected))
    assert (
        true_positives / sum(map(len, expected)) > 0.9
        and true_positives / sum(map(len, predicted)) > 0.9
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    small_window_tagger = replace(
        tagger, params=replace(tagger.params, window_chars=50)
    )
    prefix = "word " * 30
    texts = [f"{prefix[offset:]}(212) 555-0147 and so on" for offset in range(60)]
    starts = [len(prefix) - offset for offset in range(60)]
    assert small_window_tagger.spans(texts) == [
        [(start, start + 14, "phone")] for start in starts
    ]


def test_tagger_supplements_patterns_without_flagging_clean_text(spark, tagger):
    expected = [
        ("email", "ann@mail.example.org", True),
        ("card", "4242 4242 4242 4242", True),
        ("card", "5839 2047 1936 5521", False),
        ("ssn", "219-09-9999", False),
        ("ip", "192.0.2.17", True),
    ]
    text = f"{EDGE_CASE_TEXTS[-1]} " + " and then ".join(
        value for _, value, _ in expected
    )
    texts = [
        text,
        text,
        "It cost $12.50 on 2021-03-14 in version 2.0.",
        *EDGE_CASE_TEXTS,
    ]
    spans_by_doc = collect_column_by_doc_id(
        with_personal_data(create_documents_df(spark, texts, personal_data=0), tagger),
        "personal_data",
    )
    assert [
        (s["kind"], text[s["start"] : s["end"]], s["by_pattern"])
        for s in spans_by_doc[0]
    ] == expected
    assert spans_by_doc[1] == spans_by_doc[0] and not any(spans_by_doc[2:])


def test_redaction_uses_pii_kind_as_placeholder(spark, tagger):
    docs_df = create_documents_df(
        spark, ["\U0001f697 write to ann@192.0.2.17 or call (212) 555-0147 now", None]
    )
    expected = ["\U0001f697 write to <EMAIL> or call <PHONE> now", ""]
    assert (
        collect_column_by_doc_id(redact_personal_data(docs_df, tagger), "text")
        == expected
    )


def test_tagger_trained_on_empty_corpus_predicts_no_spans(spark):
    untrained_tagger = train_on_synthetic_data(create_documents_df(spark, []))
    assert untrained_tagger.spans(["call (212) 555-0147", ""]) == [[], []]
    assert with_personal_data(
        create_documents_df(spark, []), untrained_tagger
    ).isEmpty()
