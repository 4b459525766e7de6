"""Sketching and pairwise alignment of word shingle sequences.

The similarity of two sequences is the fraction of matching columns in their optimal alignment using
only insertions and deletions. This equals their Jaccard similarity when the shared shingles appear
in the same order. Reordering passages lowers it.

Order MinHash is from Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019).
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lanewise.llm.words import (
    ROLLING_HASH_BASE,
    rolling_hashes,
    splitmix64,
    split_words,
)

MAX_RANKS_PER_BATCH = 2**22
PARITY_BITS_PER_SHINGLE = 4
MAX_PARITY_BITS = 2**18

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
SIMILARITY_TOLERANCE = 1e-9


def shingle_sequences(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each lowercased text's shingle hashes. Texts with too few words yield one shingle."""
    words = split_words(texts)
    tokens = words.hashes(lower=True)
    shingles = rolling_hashes(tokens, shingle_words)
    return [
        (
            shingles[start : stop - shingle_words + 1]
            if stop - start >= shingle_words
            else rolling_hashes(
                np.append(ROLLING_HASH_BASE, tokens[start:stop]), stop - start + 1
            )
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    indices = np.arange(len(shingles))
    is_first = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = indices - np.maximum.accumulate(indices * is_first)
    return splitmix64(shingles + occurrences)


def order_minhash(shingles: np.ndarray, num_bands: int, band_size: int) -> np.ndarray:
    """Compute one LSH bucket per band by hashing its lowest-ranked labelled shingles in text order.

    Each band uses ``band_size`` shingles. Two texts with similarity ``s`` share a band's bucket
    with a probability of about ``s ** band_size``.
    """
    labelled = label_occurrences(shingles).astype(np.uint32)
    buckets = splitmix64(np.arange(num_bands))
    permutations = buckets.astype(np.uint32) | 1
    band_size = min(band_size, len(shingles))
    bands_per_batch = max(MAX_RANKS_PER_BATCH // len(shingles), 1)
    min_indices = np.empty((band_size, num_bands), dtype=np.int64)
    for start in range(0, num_bands, bands_per_batch):
        ranks = permutations[start : start + bands_per_batch, None] * labelled
        for indices in min_indices[:, start : start + bands_per_batch]:
            indices[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), indices] = 2**32 - 1
    for selected in shingles[np.sort(min_indices, axis=0)]:
        buckets = (buckets ^ (buckets >> 32)) * ROLLING_HASH_BASE + selected
    return buckets.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a power-of-two-sized bitmap where each labelled shingle flips the bit it hashes to.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    number of differing shingles (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    target_bits = max(PARITY_BITS_PER_SHINGLE * len(shingles), 64)
    num_bits = min(2 ** math.ceil(math.log2(target_bits)), MAX_PARITY_BITS)
    flips = np.bincount(
        (label_occurrences(shingles) % num_bits).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flips & 1).tobytes()


def similarity_upper_bounds(
    left_sizes: np.ndarray,
    left_bitmaps: np.ndarray,
    right_sizes: np.ndarray,
    right_bitmaps: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the similarity of every (left, right) pair of texts."""
    differences = np.abs(left_sizes[:, None] - right_sizes)
    right_stacks = _stack_by_width(right_bitmaps)
    for rows, left in _stack_by_width(left_bitmaps):
        for columns, right in right_stacks:
            width = min(left.shape[1], right.shape[1])
            folded = _fold_bitmaps(right, width)
            for row, bitmap in zip(rows, _fold_bitmaps(left, width)):
                hamming_distances = np.bitwise_count(folded ^ bitmap).sum(
                    axis=1, dtype=np.int32
                )
                differences[row, columns] = np.maximum(
                    differences[row, columns], hamming_distances
                )
    totals = left_sizes[:, None] + right_sizes
    return (totals - differences) / (totals + differences) + SIMILARITY_TOLERANCE


def _stack_by_width(bitmaps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group bitmaps by width, returning each group's indices and its matrix of 64-bit words."""
    indices_by_width: dict[int, list[int]] = {}
    for i, bitmap in enumerate(bitmaps):
        indices_by_width.setdefault(len(bitmap), []).append(i)
    stacks = []
    for indices in indices_by_width.values():
        words = np.frombuffer(b"".join(bitmaps[indices]), np.uint64)
        stacks.append((np.array(indices), words.reshape(len(indices), -1)))
    return stacks


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold the bitmaps to ``width`` words, equivalent to building them at that width."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


def meets_similarity_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Check whether the similarity of two shingle sequences is at least ``threshold``."""
    min_matches = math.ceil(
        threshold * (len(left) + len(right)) / (1 + threshold) - SIMILARITY_TOLERANCE
    )
    # Shingles found in only one text can never match. Dropping them first leaves few edits.
    left, right = left.tolist(), right.tolist()
    shared = set(left).intersection(right)
    left, right = (
        [shingle for shingle in side if shingle in shared] for side in (left, right)
    )
    if left == right:
        return len(left) >= min_matches
    shorter, longer = sorted([left, right], key=len)
    return _fits_in_band(shorter, longer, len(shorter) - min_matches)


def _fits_in_band(shorter: list[int], longer: list[int], max_deletions: int) -> bool:
    """Check whether ``shorter`` is a subsequence of ``longer`` within ``max_deletions`` deletions.

    Tracks the furthest point reached on each diagonal, in a band that widens by one on both sides
    per deletion (Wu, Manber, Myers and Miller, "An O(NP) sequence comparison algorithm", 1990).
    """
    num_rows, num_columns = len(shorter), len(longer)
    delta = num_columns - num_rows
    furthest = [-1] * (delta + 2 * max(max_deletions, 0) + 3)
    for deletions in range(max_deletions + 1):
        for diagonal in (
            *range(-deletions, delta),
            *range(delta + deletions, delta - 1, -1),
        ):
            column = max(furthest[diagonal - 1] + 1, furthest[diagonal + 1])
            stop = min(num_columns, num_rows + diagonal)
            while column < stop and shorter[column - diagonal] == longer[column]:
                column += 1
            furthest[diagonal] = column
        if furthest[delta] >= num_columns:
            return True
    return False
