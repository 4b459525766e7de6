"""Tests for repetition metrics against a pure-Python reference implementation."""

import random
import re
from collections import defaultdict

import pytest

from lanewise.llm.repetition import RepetitionRules, with_repetition
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_repetition_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    first_index_by_line = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicate_lines = [
        line for i, line in enumerate(lines) if first_index_by_line[line] < i
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(duplicate_lines))
        / max(len("".join(lines)), 1),
    }

    def covered_indices(starts, n):
        return {i for start in starts for i in range(start, start + n)}

    def char_fraction(starts, n):
        return sum(len(words[i]) for i in covered_indices(starts, n)) / max(
            metrics["word_chars"], 1
        )

    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[i : i + n])].append(i)
        repeated = [starts for starts in starts_by_ngram.values() if len(starts) > 1]
        if n < 5:
            metrics[f"top_{n}gram_share"] = max(
                (char_fraction(positions, n) for positions in repeated), default=0
            )
        else:
            metrics[f"dup_{n}gram_share"] = char_fraction(
                [i for positions in repeated for i in positions[1:]], n
            )
        if n == 5:
            metrics["n_repeat_words"] = len(
                covered_indices([i for positions in repeated for i in positions], n)
            )
    return metrics


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    tokens = [
        "a",
        "bb",
        "é#",
        "<c>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "a b a b a ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randrange(80))) for _ in range(300)
    ]
    rows = collect_rows(with_repetition(create_documents_df(spark, texts * 2)))
    assert len(rows) == 2 * len(texts)
    expected = {text: reference_repetition_metrics(text or "") for text in texts}
    for row in rows:
        metrics = expected[row["text"]]
        assert {name: row[name] for name in metrics} == pytest.approx(metrics)


def test_filter_results_at_threshold_boundaries(spark):
    def make_unique_words(count):
        return " ".join(f"word{i}" for i in range(count))

    expected = {
        None: (True, False, []),
        make_unique_words(9): (True, False, []),
        make_unique_words(10): (False, True, []),
        f"a b c d e {make_unique_words(40)} a b c d e": (False, True, []),
        f"a b c d e {make_unique_words(39)} a b c d e": (True, False, []),
        f"ok\n{generate_text(1, 15).replace(chr(10), ' ')}\nok": (
            False,
            False,
            ["dup_line_share"],
        ),
    }
    rows = with_repetition(create_documents_df(spark, list(expected))).collect()
    assert {
        row.text: (row.base_failed, row.kept, row.broken_rules) for row in rows
    } == expected


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    rules = RepetitionRules(top_ngram={}, dup_ngram={3: 0.5})
    (row,) = collect_rows(
        with_repetition(
            create_documents_df(spark, ["a b"], [None], kept="?", n_words="?"), rules
        )
    )
    assert (
        row["doc_id"],
        row["n_words"],
        row["kept"],
        row["dup_3gram_share"],
    ) == (None, 2, False, 0)
    assert with_repetition(create_documents_df(spark, [])).isEmpty()
