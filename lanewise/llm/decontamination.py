"""Detect documents contaminated with benchmark items.

A document leaks an item if their shared n-grams cover enough of the question and answer. Every
n-gram of every item is indexed, weighted by its maximum contribution to a leak, and each document
is run as a query. Retrieval therefore finds every match that verification would accept, regardless
of where the copied text starts or how it is fragmented.

Leaks are scored with BM25. The item is split into segments, and the document into passages of twice
that length with 50% overlap, so a copied segment is fully contained in some passage.
"""

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from lanewise.llm.batches import to_list_array, sizes_to_offsets, code_points, map_texts
from lanewise.llm.bm25 import SCORE_TOLERANCE, InvertedIndex, build_bm25_postings
from lanewise.llm.columns import null_to_empty, text_digest
from lanewise.llm.words import Words, hash_strings, rolling_hashes, split_words
from lanewise.sources.scratch import broadcast_if_small, keeps_only_result, materialize

LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
LEAKS_TYPE = "ARRAY<STRUCT<item_id BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE>>"

# Temporary columns for materialized hits: the text digest and its leaks.
_HIT_COLUMNS = ("_leaking_text_digest", "_leaks_of_earlier_shards")

# Question/answer boundaries in priority order. The answer starts after an "Answer:" label, after
# the last question mark, or at the last sentence.
QUESTION_END_PATTERNS = (r"\b(?:(?i:answer)|A)\s*:", r"\?", r"[.!]\s(?=\s*\S)")


@dataclass(frozen=True)
class LeakParams:
    """Thresholds and tuning parameters for leak detection.

    Attributes:
        segment_words: Length of a scored segment. Passages are twice as long.
        min_score: Initial normalized BM25 threshold when searching for a leak's best passage. It
            is lowered until a passage matches, so it affects only performance.
        run_words: N-gram size. Words count as matched if they are part of a shared n-gram.
        min_overlap: Fraction of the question, or of the whole item, that must match for a leak.
        min_words: Minimum number of matched words. Fewer may be coincidental, so they count as a
            leak only if they cover the whole item and at least half the document.
        sure_words: Number of matched words that counts as a leak regardless of item length.
        shard_words: Approximate maximum item words per index. Larger benchmarks are sharded.
    """

    segment_words: int = 16
    min_score: float = 0.6
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    sure_words: int = 50
    shard_words: int = 1_000_000


class ItemIndex:
    """A shard of benchmark items with an inverted index of their n-grams."""

    def __init__(self, items: pa.Table, params: LeakParams) -> None:
        self.params = params
        self.items = items.combine_chunks()
        ngrams, entries, weights = [], [], []
        for item_idx in range(len(items)):
            ngram_weights = _compute_ngram_weights(*self._parts(item_idx), params)
            ngrams += ngram_weights.keys()
            entries += [item_idx] * len(ngram_weights)
            weights += ngram_weights.values()
        lengths, hashes = np.array(ngrams, np.int64).reshape(-1, 2).T
        self.run_lengths = np.unique(lengths).tolist()
        self.index = InvertedIndex(
            hashes, np.array(entries, np.int64), np.array(weights)
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked items for each text."""
        words = split_terms(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_idx, _ in self._retrieve(words, hashes):
            terms = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]].view(
                np.int64
            )
            if overlaps := _verify_leak(*self._parts(item_idx), terms, self.params):
                item_id = self.items["item_id"][item_idx].as_py()
                leaks[text_idx].append(
                    (item_id, self._score(item_idx, terms), *overlaps)
                )
        return pa.array(leaks, pa.list_(LEAK_ARROW_TYPE))

    def _parts(self, item_idx: int) -> list[np.ndarray]:
        return [
            self.items[part][item_idx].values.to_numpy()
            for part in ("question", "answer")
        ]

    def _retrieve(
        self, words: Words, hashes: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return all ``(text, item, score)`` candidates with enough shared n-grams for a leak."""
        query_cursors = [np.zeros((2, 0), np.int64)]
        for length in self.run_lengths:
            ngrams, text_indices = words.ngrams(hashes, length)
            cursors = self.index.first_cursors(ngrams.view(np.int64))
            query_cursors.append(
                np.stack([text_indices[cursors >= 0], cursors[cursors >= 0]])
            )
        return self.index.search(*np.hstack(query_cursors), 1 - SCORE_TOLERANCE)

    def _score(self, item_idx: int, terms: np.ndarray) -> float:
        """Return the highest BM25 score of any passage against any segment of the leaked item."""
        postings = self.items["postings"][item_idx].values
        index = InvertedIndex(*(field.to_numpy() for field in postings.flatten()))
        cursors = index.first_cursors(terms)
        positions = np.flatnonzero(cursors >= 0)
        passage_ids = positions // self.params.segment_words
        cursors = cursors[positions]

        # Passages overlap, so each word also belongs to the second half of the previous passage.
        query_ids = np.append(passage_ids, passage_ids[passage_ids > 0] - 1)
        cursors = np.append(cursors, cursors[passage_ids > 0])
        threshold = self.params.min_score
        while not (hits := index.search(query_ids, cursors, threshold)) and len(
            query_ids
        ):
            threshold /= 2
        return max((score for _, _, score in hits), default=0.0)


def split_answers(items: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` rows into ``(item_id, question, answer)``."""
    text = null_to_empty("text")
    candidates = (
        nullif(regexp_extract(text, f"(?s)^.*{pattern}", 0), lit(""))
        for pattern in QUESTION_END_PATTERNS
    )
    question = coalesce(*candidates, text)
    answer = substr(text, F.length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def with_leaks(
    docs: DataFrame, items: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Check each document's full ``text`` against ``items (item_id, question, answer)``.

    Adds ``contaminated`` and ``leaks``, an array of leaked items sorted by ``item_id``, each with
    its best passage ``score``, ``question_overlap`` and ``answer_overlap``. Matching ignores case,
    punctuation and whitespace. Documents are scanned once per benchmark shard, and are shuffled
    only if there are multiple shards and their hits are too large to broadcast.

    Null or empty texts and items never match. A missing answer has overlap 0. Duplicate items count
    once, identical items with different IDs are all reported, and duplicate documents are
    preserved. Existing ``contaminated`` and ``leaks`` columns are replaced.
    """
    docs_with_hits, leaks = _search_shards(docs, items, params)
    return docs_with_hits.withColumns(
        {"contaminated": size(leaks) > 0, "leaks": leaks}
    ).drop(*_HIT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Drop the rows that ``with_leaks`` would flag, preserving all input columns."""
    docs_with_hits, leaks = _search_shards(docs, items, params)
    return docs_with_hits.filter(size(leaks) == 0).drop(*_HIT_COLUMNS)


def build_item_shards(
    items: DataFrame, params: LeakParams = LeakParams()
) -> list[DataFrame]:
    """Materialize the items as size-bounded shards, with benchmark-wide term weights."""
    indexed_items = _with_postings(items, params)
    total_words = indexed_items.agg(F.sum(size("question") + size("answer"))).first()[0]
    num_shards = math.ceil((total_words or 1) / params.shard_words)
    return [
        indexed_items.filter(pmod(xxhash64("item"), num_shards) == i)
        for i in range(num_shards)
    ]


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into case-folded alphanumeric terms."""
    casefolded = [text.casefold() for text in texts.to_pylist()]
    codes = code_points("".join(casefolded))
    char_map = np.bincount(codes, minlength=1).astype(np.uint32)
    for code in np.flatnonzero(char_map):
        char_map[code] = (
            code if unicodedata.category(chr(code))[0] in "LMN" else ord(" ")
        )
    normalized = char_map.take(codes).tobytes().decode("utf-32-le")
    offsets = sizes_to_offsets([len(text) for text in casefolded]).tolist()
    return split_words(
        pa.array(
            [normalized[start:end] for start, end in pairwise(offsets)], pa.string()
        )
    )


def _search_shards(
    docs: DataFrame, items: DataFrame, params: LeakParams
) -> tuple[DataFrame, Column]:
    """Return the documents joined to the earlier shards' hits, and an expression for all leaks.

    Every shard except the last runs in a separate pass that materializes its hits and releases the
    broadcast. The last shard is searched lazily, so no task needs more than one shard.
    """
    sc = docs.sparkSession.sparkContext
    *earlier_shards, last_shard = build_item_shards(items, params)
    hits = _find_shard_hits(docs, earlier_shards, params) if earlier_shards else None
    leaks = _detect_leaks(sc.broadcast(last_shard.toArrow()), params)
    if hits is not None:
        digest, earlier_leaks = map(col, _HIT_COLUMNS)
        docs = docs.join(
            broadcast_if_small(hits), text_digest("text") == digest, "left"
        )
        leaks = concat(leaks, coalesce(earlier_leaks, array()))
    return docs, sort_array(leaks)


@keeps_only_result
def _find_shard_hits(
    docs: DataFrame, shards: list[DataFrame], params: LeakParams
) -> DataFrame:
    """Return the digest and leaks of each distinct text that leaks an item from these shards."""
    digest_col, leaks_col = _HIT_COLUMNS
    shard_hits = []
    for shard in shards:
        shard_bc = docs.sparkSession.sparkContext.broadcast(shard.toArrow())
        try:
            # Filter inside an array to drop clean texts. A row filter would evaluate the UDF twice.
            leaks = F.filter(
                array(_detect_leaks(shard_bc, params)), lambda x: size(x) > 0
            )
            hits = docs.select(
                text_digest("text").alias(digest_col), explode(leaks).alias(leaks_col)
            )
            shard_hits.append(materialize(hits.dropDuplicates([digest_col])))
        finally:
            shard_bc.destroy()
    grouped_hits = reduce(DataFrame.union, shard_hits).groupBy(digest_col)
    return grouped_hits.agg(flatten(collect_list(leaks_col)).alias(leaks_col))


def _detect_leaks(shard_bc: Broadcast, params: LeakParams) -> Column:
    """Return a column of the shard's items leaked by ``text``. The index is built once per task."""
    index_cache = []

    def search(texts: pa.Array) -> pa.Array:
        if not index_cache:
            index_cache.append(ItemIndex(shard_bc.value, params))
        return index_cache[0].leaks(texts)

    return map_texts("text", search, LEAKS_TYPE)


@keeps_only_result
def _with_postings(items: DataFrame, params: LeakParams) -> DataFrame:
    """Deduplicate items, drop those with no terms, and add ``postings (term, segment, weight)``."""
    hashed_cols = [
        map_texts(name, _hash_terms, "array<bigint>").alias(name)
        for name in ("question", "answer")
    ]
    items = materialize(
        items.select(col("item_id").cast("long"), *hashed_cols)
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    postings = build_bm25_postings(
        _segment_items(items, concat("question", "answer"), params.segment_words)
    )
    postings_agg = collect_list(struct("term", "entry.segment", "weight")).alias(
        "postings"
    )
    return items.join(postings.groupBy("entry.item").agg(postings_agg), "item")


def _hash_terms(texts: pa.Array) -> pa.Array:
    words = split_terms(texts)
    return to_list_array(words.hashes().view(np.int64), words.bounds)


def _segment_items(items: DataFrame, terms: Column, length: int) -> DataFrame:
    """Split each item into ``(entry, terms)`` segments. The last may overlap the previous one."""
    starts = sequence(lit(0), size(terms) - 1, lit(length))
    last_start = greatest(size(terms) - length, lit(0))
    segments = transform(
        starts, lambda pos: F.slice(terms, least(pos, last_start) + 1, length)
    )
    return (
        items.filter(size(terms) > 0)
        .select("item", posexplode(segments).alias("segment", "terms"))
        .select(struct("item", "segment").alias("entry"), "terms")
    )


def _leak_thresholds(
    question_len: int, item_len: int, params: LeakParams
) -> tuple[float, float]:
    """Return the matched-word thresholds for the question and for the whole item."""
    item_threshold = min(params.min_overlap * item_len, params.sure_words)
    return max(params.min_overlap * question_len, params.min_words), max(
        item_threshold, params.min_words
    )


def _compute_ngram_weights(
    question: np.ndarray, answer: np.ndarray, params: LeakParams
) -> Counter:
    """Return n-gram weights keyed by ``(length, hash)``, scaled so any leak sums to at least 1.

    A question or answer shorter than one n-gram, such as "yes", may appear in most texts. It is
    assumed to match and is not indexed, unless such short parts alone can amount to a leak.
    """
    item_terms = np.append(question, answer)
    threshold = max(
        min(*_leak_thresholds(len(question), len(item_terms), params), len(item_terms)),
        1,
    )
    short_parts = [
        part for part in (question, answer) if 0 < len(part) < params.run_words
    ]
    if (short_word_count := sum(map(len, short_parts))) < threshold:
        threshold, short_parts = threshold - short_word_count, []
    weights = Counter()
    for part, length in [
        (item_terms, params.run_words),
        *((part, len(part)) for part in short_parts),
    ]:
        for ngram in (
            rolling_hashes(part.view(np.uint64), length).view(np.int64).tolist()
        ):
            weights[length, ngram] += length / threshold
    return weights


def _verify_leak(
    question: np.ndarray, answer: np.ndarray, terms: np.ndarray, params: LeakParams
) -> tuple[float, float] | None:
    """Return the question and answer overlap ratios, or None if ``terms`` do not leak the item."""
    item_len = len(question) + len(answer)
    is_matched = _overlap_mask(
        np.append(question, answer), terms, params.run_words
    ) | np.append(
        _overlap_mask(question, terms, params.run_words),
        _overlap_mask(answer, terms, params.run_words),
    )
    question_matches = is_matched[: len(question)].sum()
    item_matches = is_matched.sum()
    question_threshold, item_threshold = _leak_thresholds(
        len(question), item_len, params
    )
    is_leak = (
        question_matches >= question_threshold
        or item_matches >= item_threshold
        or item_matches == item_len >= len(terms) / 2
    )
    overlaps = question_matches / max(len(question), 1), (
        item_matches - question_matches
    ) / max(len(answer), 1)
    return overlaps if is_leak else None


def _overlap_mask(part: np.ndarray, terms: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words in ``part`` covered by an n-gram that also occurs in ``terms``.

    A part shorter than ``ngram_size`` is treated as a single n-gram.
    """
    ngram_size = min(ngram_size, len(part))
    if not ngram_size:
        return np.zeros(0, dtype=bool)
    ngrams, text_ngrams = (
        rolling_hashes(seq.view(np.uint64), ngram_size) for seq in (part, terms)
    )
    return np.convolve(np.isin(ngrams, text_ngrams), np.ones(ngram_size)) > 0
