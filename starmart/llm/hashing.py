"""64-bit hashing of words and word n-grams."""

import re
import unicodedata
from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(f"[^\\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
# Fast path: text with only ASCII and Latin letters is split using a byte translation table.
_NON_LATIN = re.compile("[\x80-\xbf\xd7\xf7\u0250-\U0010ffff]")
_ASCII_SEPARATORS = bytes(
    x if x > 127 or chr(x).isalnum() else ord(" ") for x in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def tokenize_words(text: str) -> list[bytes]:
    """Split text into alphanumeric UTF-8 tokens after NFKC normalization and case folding."""
    text = unicodedata.normalize("NFKC", text).casefold()
    if not text.isascii() and _NON_LATIN.search(text):
        text = " ".join(_WORD.findall(text))
    return text.encode().translate(_ASCII_SEPARATORS).split()


def hash_words(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram in order, or an empty array for fewer than `n` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than `np.unique` on per-document arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
