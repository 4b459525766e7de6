"""Word tokenization of text batches into flat arrays, and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lanewise.llm.batches import sizes_to_offsets

# Rolling hash multiplier: 2^64 divided by the golden ratio.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: The distinct words, so that string operations run only once for each.
        codes: Each word's index in the vocabulary.
        owners: Index of the text that each word belongs to.
        bounds: Offset of each text's first word, followed by the total word count.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return each word's hash, which is stable across tasks."""
        vocabulary = pc.utf8_lower(self.vocabulary) if lower else self.vocabulary
        return hash_strings(vocabulary)[self.codes]

    def ngrams(self, tokens: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each n-gram within a text, given one token per word."""
        hashes = rolling_hashes(tokens, n)
        text_indices = self.owners[: len(hashes)]
        in_same_text = text_indices == self.owners[n - 1 :]
        return hashes[in_same_text], text_indices[in_same_text]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on runs of ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return Words(encoded.dictionary, codes[is_word], text_indices, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective 64-bit mixer, to each value."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def rolling_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``n`` hashed tokens."""
    hashes = tokens
    for offset in range(1, n):
        hashes = hashes[:-1] * ROLLING_HASH_BASE + tokens[offset:]
    return hashes


def factorize_keys(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(keys).indices.to_numpy()


def is_repeat_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return whether each code from ``factorize_keys`` has occurred earlier in the array."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
