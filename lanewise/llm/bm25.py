"""A BM25 inverted index with block-max WAND search for all matches above a score threshold.

The search follows Ding and Suel, "Faster top-k document retrieval using block-max indexes"
(2011), with the live-block prefilter from Dimopoulos, Nepomnyachiy and Suel, "A candidate filtering
mechanism for fast top-k query processing on modern CPUs" (2013). Each step is vectorized across
thousands of queries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, log1p, size

from lanewise.llm.batches import sizes_to_offsets
from lanewise.sources.scratch import broadcast_if_small, materialize

# Standard BM25 parameters for term frequency saturation and length normalization.
K1 = 1.2
B = 0.75

POSTINGS_PER_BLOCK = 16

# Number of entry ranges in the prefilter. Each posting list stores its maximum weight per range,
# quantized to one byte by rounding up.
ENTRY_RANGES = 128

# Floating-point tolerance, needed because upper bounds and scores are summed in different orders.
SCORE_TOLERANCE = 1e-7


def build_bm25_postings(entries: DataFrame) -> DataFrame:
    """Build ``(term, entry, weight)`` postings from ``(entry, terms)`` rows.

    BM25 weights are normalized by the entry's score against itself. Query scores therefore range
    from 0 to 1, and a single threshold works regardless of entry length or term rarity.
    """
    num_entries, avg_length = entries.agg(F.count("*"), avg(size("terms"))).first()
    term_freqs = (
        entries.select(
            "entry", size("terms").alias("length"), explode("terms").alias("term")
        )
        .groupBy("entry", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = materialize(term_freqs.groupBy("term").agg(F.count("*").alias("df")))
    tf, doc_freq = col("tf"), col("df")
    idf = log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * tf
        * (K1 + 1)
        / (tf + K1 * (1 - B + B * col("length") / (avg_length or 1)))
    )
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("entry"))
    return term_freqs.join(broadcast_if_small(doc_freqs), "term").select(
        "term", "entry", normalized_weight.alias("weight")
    )


class InvertedIndex:
    """Posting lists with per-list and per-block maximum weights.

    A cursor is the index of a posting. Postings are ordered by entry, so sorting cursors
    numerically gives the order WAND requires. Each list ends with a zero-weight sentinel posting
    for an entry past the last one, which stops a cursor from advancing into another list.
    """

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
    ) -> None:
        """Build the index from parallel arrays of term hashes, zero-based entry IDs and weights."""
        self.terms, list_ids = np.unique(terms, return_inverse=True)
        self.postings = len(terms)
        self.past_last = int(entries.max(initial=-1)) + 1
        entry_order = np.argsort(entries)
        all_list_ids = np.arange(len(self.terms))
        self.lists = np.append(list_ids[entry_order], all_list_ids)
        self.entries = np.append(
            entries[entry_order], np.full_like(all_list_ids, self.past_last)
        )
        self.weights = np.append(weights[entry_order], np.zeros(len(all_list_ids)))

        # Sort cursors by (list, entry) for binary search, and record each cursor's sorted position.
        keys = self.lists << 32 | self.entries
        self.in_lists = np.argsort(keys)
        self.keys, ranks = keys[self.in_lists], np.argsort(self.in_lists)
        self.following = np.roll(self.in_lists, -1)[ranks]
        list_starts = self.keys.searchsorted(all_list_ids << 32)
        self.heads = self.in_lists[list_starts]

        def segmented_max(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
            segment_ids = starts.searchsorted(ranks, side="right") - 1
            return np.maximum.reduceat(values[self.in_lists], starts)[segment_ids]

        block_starts = np.sort(
            ranks[(ranks - list_starts[self.lists]) % POSTINGS_PER_BLOCK == 0]
        )
        self.list_max = segmented_max(self.weights, list_starts)
        self.block_max = segmented_max(self.weights, block_starts)
        self.block_last = segmented_max(self.entries, block_starts)

        self.weight_unit = weights.max(initial=SCORE_TOLERANCE) / 250
        self.range_max = np.zeros((len(self.terms), ENTRY_RANGES), np.uint8)
        quantized = np.ceil(weights / self.weight_unit).astype(np.uint8)
        np.maximum.at(
            self.range_max,
            (list_ids, entries * ENTRY_RANGES // self.past_last),
            quantized,
        )

    def first_cursors(self, terms: np.ndarray) -> np.ndarray:
        """Return the first cursor of each term's posting list, or -1 if the term is not indexed."""
        list_ids = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        return np.append(self.heads, -1)[list_ids]

    def search(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` that meets the threshold, which must be positive.

        ``query_ids`` and ``cursors`` are parallel arrays pairing each query with its
        ``first_cursors``. Duplicate terms within a query count once.
        """
        hits = []
        pairs = np.sort(query_ids << 32 | cursors)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        pairs = pairs[self._has_live_range(pairs >> 32, pairs & 0xFFFFFFFF, threshold)]
        while len(pairs):
            pairs = np.sort(
                self._step(pairs >> 32, pairs & 0xFFFFFFFF, threshold, hits)
            )
        return hits

    def _has_live_range(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the cursors whose query could meet the threshold in any entry range."""
        starts = np.flatnonzero(np.diff(query_ids, prepend=-1))
        sizes = np.diff(starts, append=len(query_ids))
        longest_first = np.argsort(-sizes)
        list_ids = self.lists.take(cursors)
        starts = starts[longest_first]
        upper_bounds = np.zeros(
            (len(sizes), ENTRY_RANGES), np.min_scalar_type(255 * sizes.max(initial=1))
        )
        for i in range(sizes.max(initial=0)):
            count = np.count_nonzero(sizes > i)
            upper_bounds[:count] += self.range_max.take(
                list_ids.take(starts[:count] + i), axis=0
            )
        is_live = (
            upper_bounds.max(axis=1) * self.weight_unit >= threshold - SCORE_TOLERANCE
        )
        return is_live[np.argsort(longest_first)].repeat(sizes)

    def _step(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float, hits: list
    ) -> np.ndarray:
        """Advance each query past its pivot and return the remaining packed (query, cursor) pairs.

        The pivot is the first entry at which the cumulative list maxima meet the threshold; a query
        with no pivot is finished. The pivot is scored only if its block maxima also meet the
        threshold, and matches are appended to ``hits``. Otherwise no entry can match until one of
        those blocks ends or the next list's cursor is reached, so the cursors skip to that point.
        """
        starts = np.append(0, np.flatnonzero(query_ids[1:] != query_ids[:-1]) + 1)
        stops = np.append(starts[1:], len(query_ids))
        cumulative_bounds = np.cumsum(self.list_max.take(cursors))
        bound_offsets = cumulative_bounds[starts] - self.list_max[cursors[starts]]
        pivot_indices = cumulative_bounds.searchsorted(
            bound_offsets + threshold - SCORE_TOLERANCE
        )
        has_pivot = pivot_indices < stops
        starts = starts[has_pivot]
        stops = stops[has_pivot]
        active_ids = query_ids[starts]
        pivots = self.entries[cursors[pivot_indices[has_pivot]]]

        # A query's leading cursors are those at or before its pivot.
        past_pivots = self.entries.searchsorted(pivots, side="right")
        splits = (query_ids << 32 | cursors).searchsorted(
            active_ids << 32 | past_pivots
        )
        sizes = splits - starts
        offsets = sizes_to_offsets(splits - starts)[:-1]
        cursor_pivots = pivots.repeat(sizes)
        leading = self._advance(
            cursors.take(_concat_ranges(starts, splits)), cursor_pivots
        )

        is_candidate = (
            np.add.reduceat(self.block_max.take(leading), offsets)
            >= threshold - SCORE_TOLERANCE
        )
        is_scored = is_candidate.repeat(sizes) & (
            self.entries.take(leading) == cursor_pivots
        )
        scores = np.add.reduceat(self.weights.take(leading) * is_scored, offsets)
        is_hit = scores >= threshold
        hits.extend(
            zip(*(values[is_hit].tolist() for values in (active_ids, pivots, scores)))
        )

        next_entries = self.entries[cursors.take(splits, mode="clip")]
        skip_limits = np.where(splits < stops, next_entries, self.past_last)
        block_ends = np.minimum.reduceat(self.block_last.take(leading), offsets) + 1
        targets = np.where(
            is_candidate, pivots + 1, np.minimum(block_ends, skip_limits)
        )
        leading = self._advance(leading, targets.repeat(sizes))
        advanced = (active_ids.repeat(sizes) << 32 | leading).compress(
            leading < self.postings
        )
        unchanged = active_ids.repeat(stops - splits) << 32 | cursors.take(
            _concat_ranges(splits, stops)
        )
        return np.append(advanced, unchanged)

    def _advance(self, cursors: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first entry in its list at or after the target.

        Most cursors need only one step, so that is tried before a binary search.
        """
        lagging = np.flatnonzero(self.entries.take(cursors) < targets)
        cursors[lagging] = next_cursors = self.following.take(cursors.take(lagging))
        lagging = lagging.compress(
            self.entries.take(next_cursors) < targets.take(lagging)
        )
        seek_keys = self.lists.take(cursors.take(lagging)) << 32 | targets.take(lagging)
        cursors[lagging] = self.in_lists.take(self.keys.searchsorted(seek_keys))
        return cursors


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(stops - starts)
