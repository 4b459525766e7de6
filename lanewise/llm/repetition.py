"""Repetition quality filters, based on the fraction of characters in repeated n-grams and lines.

The default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from lanewise.llm.batches import (
    to_struct_array,
    sizes_to_offsets,
    map_texts,
    utf8_bytes,
)
from lanewise.llm.columns import with_struct_fields
from lanewise.llm.words import (
    ROLLING_HASH_BASE,
    Words,
    factorize_keys,
    splitmix64,
    is_repeat_occurrence,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. A value equal to its threshold passes.

    Attributes:
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum percentage of words in five-word windows that occur more than
            once, including the first occurrence (base rule).
        top_ngram: For each n, the maximum fraction of word characters in any one repeated n-gram.
        dup_ngram: For each n, the maximum fraction of word characters in n-grams that duplicate an
            earlier one.
        dup_lines: Maximum fraction of lines that duplicate an earlier one, ignoring blank lines.
        dup_line_chars: Maximum fraction of line characters in those duplicate lines.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    top_ngram: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngram: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20

    def limits(self) -> dict[str, float]:
        """Return the thresholds keyed by metric column name."""
        return {
            "dup_line_share": self.dup_lines,
            "dup_line_char_share": self.dup_line_chars,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngram.items()},
            **{f"dup_{n}gram_share": limit for n, limit in self.dup_ngram.items()},
        }


def with_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over the full ``text`` and evaluate the rules, without a shuffle.

    Words are split on ASCII whitespace, and characters are counted as code points. Adds:

    - ``n_words``, ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` and
      ``n_repeat_words``;
    - one ``*_share`` column per threshold, and ``broken_rules``, the names of those that exceed it;
    - ``base_failed``, and ``kept``, which is true if the text passes the base rules and all others.

    Existing columns with those names are overwritten. Null or empty text gets 0 for every metric
    and fails the minimum word count. Rows are evaluated independently, so duplicates are preserved.
    """
    limits = rules.limits()
    fields = [f"{name} BIGINT" for name in COUNT_COLUMNS] + [
        f"{name} DOUBLE" for name in limits
    ]
    metrics = map_texts(
        "text",
        lambda texts: _compute_repetition_metrics(texts, rules),
        ", ".join(fields),
    )

    n_words = col("n_words")
    exceeds_repeat_limit = (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | exceeds_repeat_limit
    violations = array_compact(
        array(*(when(col(name) > limit, name) for name, limit in limits.items()))
    )
    return with_struct_fields(docs, metrics).withColumns(
        {
            "broken_rules": violations,
            "base_failed": base_failed,
            "kept": ~base_failed & (size(violations) == 0),
        }
    )


def _compute_repetition_metrics(
    texts: pa.Array, rules: RepetitionRules
) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    metrics = {
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        **_compute_line_metrics(texts),
        **_compute_word_metrics(split_words(texts), rules),
    }
    return to_struct_array(
        **{name: metrics[name].astype(np.int64) for name in COUNT_COLUMNS},
        **{name: metrics[name] for name in rules.limits()},
    )


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    chars = pc.utf8_length(lines).to_numpy()
    has_word = (chars > 0) & ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)
    is_dup = has_word & is_repeat_occurrence(
        factorize_keys(doc_indices << 32 | factorize_keys(lines))
    )

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts))

    return {
        "n_dup_lines": sum_by_doc(is_dup),
        "dup_line_share": sum_by_doc(is_dup) / np.maximum(sum_by_doc(has_word), 1),
        "dup_line_char_share": sum_by_doc(chars * is_dup)
        / np.maximum(sum_by_doc(chars * has_word), 1),
    }


def _compute_word_metrics(
    words: Words, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.bounds])
    denominator = np.maximum(word_chars, 1)
    metrics = {"n_words": words.counts, "word_chars": word_chars}

    def sum_by_doc(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[starts], values, len(word_chars))

    max_n = max([REPEAT_WINDOW, *rules.top_ngram, *rules.dup_ngram])
    for n, starts, group_ids in _find_repeated_ngrams(words, max_n):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_doc(
                starts, _non_overlapping_ends(starts, n) - starts
            )
        if n in rules.dup_ngram:
            dup_starts = starts[is_repeat_occurrence(group_ids)]
            chars = (
                char_offsets[_non_overlapping_ends(dup_starts, n)]
                - char_offsets[dup_starts]
            )
            metrics[f"dup_{n}gram_share"] = sum_by_doc(dup_starts, chars) / denominator
        if n in rules.top_ngram:
            # Sort by (n-gram, position) so overlaps are only trimmed within the same n-gram.
            keys = np.sort(group_ids.astype(np.int64) << 32 | starts)
            ngram_ids = keys >> 32
            sorted_starts = keys % 2**32
            ends = _non_overlapping_ends(keys, n) % 2**32
            coverage = np.bincount(
                ngram_ids, char_offsets[ends] - char_offsets[sorted_starts]
            )
            max_coverage = np.zeros(len(word_chars))
            np.maximum.at(
                max_coverage, words.owners[sorted_starts], coverage[ngram_ids]
            )
            metrics[f"top_{n}gram_share"] = max_coverage / denominator
    return metrics


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, group_ids)`` of the n-grams repeated within a text, for n up to ``max_n``.

    Equal n-grams in a text share a group id. An n-gram can only repeat if its prefix does, so each
    iteration extends the rolling hashes of the repeated (n-1)-grams by one word.
    """
    tokens = splitmix64(words.owners << 32 | words.codes)
    text_ends = words.bounds[words.owners + 1]
    starts = np.arange(len(tokens))
    hashes = np.zeros_like(tokens)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + tokens[starts + n - 1]
        group_ids = factorize_keys(hashes)
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, group_ids[is_repeated]


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the ends of sorted windows, clipped to the next start to avoid double counting."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
