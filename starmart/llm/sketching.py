"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import math

import numpy as np

from starmart.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    hash_ngrams,
    sorted_distinct,
    hash_words,
)

_EMPTY = np.iinfo(np.uint64).max
# The round index is stored above this many random bits, so earlier rounds always compare lower.
_VALUE_BITS = np.uint64(44)
_VALUE_MASK = (np.uint64(1) << _VALUE_BITS) - np.uint64(1)
_BIN_BITS = np.uint64(64) - _VALUE_BITS


def shingle_set(text: str, length: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of `length` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `length` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = hash_words(text.encode().lower().split())
    return sorted_distinct(
        hash_ngrams(word_hashes, max(min(length, len(word_hashes)), 1))
    )


def compute_similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute a similarity sketch with `size` bins for a non-empty set.

    Two sketches match in each bin with probability equal to the Jaccard similarity of their sets.
    Each of the first `size` rounds hashes every element to a bin and a value, keeping the minimum
    per bin. Round `size + i` assigns all elements to bin `i`, so no bin stays empty. Later rounds
    cannot change a full sketch, so the expected cost is O(n + size log size), versus O(n size) for
    MinHash. The number of matching bins satisfies the same Chernoff bounds.
    """
    sketch = np.full(size, _EMPTY)
    batch_size = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, batch_size):
        rounds = np.arange(start, min(start + batch_size, 2 * size), dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bins = ((hashes >> _VALUE_BITS) * np.uint64(size)) >> _BIN_BITS
        if start + batch_size > size:
            bins = np.where(rounds < size, bins, rounds - np.uint64(size))
        values = (rounds << _VALUE_BITS) | (hashes & _VALUE_MASK)
        np.minimum.at(sketch, bins.ravel().view(np.int64), values.ravel())
        if sketch.max() < _EMPTY:
            break
    return sketch


def compute_band_keys(sketch: np.ndarray, num_bands: int) -> np.ndarray:
    """Split a sketch into `num_bands` equal LSH bands and return a signed hash for each."""
    bin_hashes = mix64(sketch + np.arange(len(sketch), dtype=np.uint64) * GOLDEN_GAMMA)
    return bin_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
