"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, inline

from lanewise.llm.randomness import ENCODINGS, run_randomness_tests
from lanewise.llm.secret_scan import (
    SECRET_KINDS,
    benjamini_hochberg,
    redact_secrets,
    with_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NON_SECRET_TOKENS = """
    internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    getElementsByTagNameAndNamespace test_the_quick_brown_fox_jumps usr/share/doc/python3/examples
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 a1b2c3d4e5f6g7h8i9j0k1l2
    MAXIMUM_NUMBER_OF_OPEN_FILES 2024-01-15-quarterly-report-final 000000000000000000000001
""".split()


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def key(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


@pytest.fixture(scope="module")
def keys():
    rng = random.Random(1)
    key_specs = [
        ("base62", 32),
        ("base64", 40),
        ("base64url", 43),
        ("upper_hex", 40),
        ("base32", 52),
    ]
    return [key(rng, *spec) for spec in key_specs for _ in range(40)]


@pytest.fixture(scope="module")
def scanned(spark, keys):
    """Scan an edge-case corpus and map each text to its detected secret spans."""
    rng = random.Random(8)
    tokens = [
        "token",
        "API_KEY",
        "apikey",
        "toKen",
        "PassWd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ]
    tokens += [
        "AKIA",
        "abcd",
        "ABC123",
        "0123456789abcdef",
        "\U0001f697",
        "é",
        "/",
        ".",
        "secret=",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        *NON_SECRET_TOKENS,
        "é token=12345678 " * 3000,
        key(rng, "hex", 40),
    ]
    texts += [f"é see {secret}, then" for secret in keys] + [
        f"files/shared/by/link/{keys[0]}/download/now"
    ]
    scanned_df = with_secrets(
        create_documents_df(spark, texts + texts[:5], secrets=0, value=0)
    )
    assert scanned_df.columns == ["doc_id", "text", "value", "secrets"]
    assert not re.search(
        "Python|Arrow|Exchange", scanned_df._jdf.queryExecution().simpleString()
    )
    rows = scanned_df.collect()
    assert len(rows) == len(texts) + 5
    return {row.text: [span[:3] for span in row.secrets] for row in rows}


def test_pattern_spans_match_reference_regexes(scanned):
    for text, spans in scanned.items():
        assert [
            span for span in spans if span[0] != "random"
        ] == reference_secret_spans(text or ""), text
    assert {span[0] for spans in scanned.values() for span in spans} == set(
        SECRET_KINDS
    )


def test_detects_random_keys_and_ignores_non_secret_tokens(scanned, keys):
    detected = [
        scanned[f"é see {secret}, then"] == [("random", 6, 6 + len(secret))]
        for secret in keys
    ]
    assert statistics.mean(detected) >= 0.95
    assert scanned[f"files/shared/by/link/{keys[0]}/download/now"] == [
        ("random", 21, 53)
    ]
    assert [text for text in NON_SECRET_TOKENS + EDGE_CASE_TEXTS if scanned[text]] == []


def test_pattern_matched_key_is_not_reported_twice(scanned):
    assert all(
        len({span[1:] for span in spans}) == len(spans) for spans in scanned.values()
    )


def test_randomness_statistics_are_calibrated_on_random_tokens(spark):
    rng = random.Random(2)
    tokens = [
        key(rng, encoding, 48)
        for encoding in ("hex", "base62", "lower")
        for _ in range(400)
    ]
    stats_df = create_documents_df(spark, tokens).select(
        "text", inline(array(run_randomness_tests(col("text"))))
    )
    rows = stats_df.collect()
    for row in rows[::50]:
        alphabet, counts = ENCODINGS[row.encoding], Counter(row.text)
        expected_count = 48 / len(alphabet)
        assert row.chi_squared == pytest.approx(
            sum((counts[s] - expected_count) ** 2 / expected_count for s in alphabet)
        )
    for name in ("uniformity_z", "runs_z", "serial_z"):
        scores = [row[name] for row in rows]
        assert (statistics.mean(scores), statistics.stdev(scores)) == pytest.approx(
            (0, 1), abs=0.1
        )


def test_benjamini_hochberg_threshold_tightens_with_more_non_significant_tokens():
    three_sigma, five_sigma = 60, 100
    assert (
        benjamini_hochberg({three_sigma: 5, five_sigma: 5, 0: 10}, 0.01) == three_sigma
    )
    assert (
        benjamini_hochberg({three_sigma: 5, five_sigma: 5, 0: 10_000}, 0.01)
        == five_sigma
    )
    assert benjamini_hochberg({three_sigma: 5, 0: 10_000}, 0.01) is None


def test_duplicate_non_secret_tokens_do_not_affect_key_detection(spark):
    rng = random.Random(3)
    # The keys and paths are synthetic.
    texts = [key(rng, "base62", 24) for _ in range(100)]
    identifier = "getElementsByTagNameInOrder"
    paths = [identifier, f"docs/{identifier}/index_of_all_the_other_pages"]
    baseline_spans, spans_with_duplicates = (
        collect_column_by_doc_id(
            with_secrets(create_documents_df(spark, texts + paths * num_copies)),
            "secrets",
        )[: len(texts)]
        for num_copies in (1, 3000)
    )
    assert sum(map(bool, baseline_spans)) >= 90
    assert spans_with_duplicates == baseline_spans


def test_redaction_replaces_secrets_and_preserves_surrounding_text(spark):
    expected = {
        None: None,
        "": "",
        "token: short": "token: short",
        f'\ufeff\U0001f697 token = "{"ab12" * 8}"\ufeff é': '\ufeff\U0001f697 token = "#"\ufeff é',
        "AKIA" + "X" * 16: "#",
        f"password=x{'0' * 32}x and {'f' * 40}": "password=# and #",
    }
    redacted_df = redact_secrets(
        create_documents_df(spark, list(expected)), placeholder="#"
    )
    assert collect_column_by_doc_id(redacted_df, "text") == list(expected.values())


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(create_documents_df(spark, [])).collect() == []
