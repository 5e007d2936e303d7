"""Filter rows by a set of keys while avoiding a shuffle of non-matching rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000

# Blocked Bloom filter: each key sets one bit per 64-bit word of its block (0.3% false positives).
_WORDS_PER_BLOCK, _KEYS_PER_BLOCK = 4, 16
_HASHED_TYPES = ("string", "binary", "int", "bigint", "date")


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if the count is at most `max_rows`. Assumes narrow, fixed-width rows."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def with_keys(
    df: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Semi-join `df` to `keys` on all columns of `keys`, which is evaluated multiple times."""
    key_count = keys.count()
    candidates = _prefilter_by_keys(df, keys, key_count, max_rows)
    return (
        candidates
        if key_count <= max_rows
        else candidates.join(keys, keys.columns, "left_semi")
    )


def likely_with_keys(
    df: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter like `with_keys`, allowing false positives. Never shuffles `df`, for any key count."""
    return _prefilter_by_keys(df, keys, keys.count(), max_rows)


def exclude_keys(
    df: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Anti-join `df` to `keys`, returning unmatched rows, including those with a null key."""
    return df.join(broadcast_if_small(keys, max_rows), keys.columns, "left_anti")


def _prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int, max_rows: int
) -> DataFrame:
    """Filter with a broadcast semi-join or a Bloom filter of at most `max_rows` blocks."""
    if key_count <= max_rows:
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    # Equal values have equal hashes only if their types are the same.
    hash_cols = [
        name
        for name, dtype in keys.dtypes
        if dtype in _HASHED_TYPES and (name, dtype) in df.dtypes
    ]
    if not hash_cols:
        return df
    key_hash = F.xxhash64(*hash_cols)
    num_blocks = max(min(key_count // _KEYS_PER_BLOCK, max_rows), 1)
    block_id = F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % num_blocks
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_WORDS_PER_BLOCK)
    )
    bit_masks = {
        f"_word_{n}": F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), offset.cast("int")
        )
        for n, offset in enumerate(bit_offsets)
    }
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_filter = keys.groupBy(block_id.alias("_block")).agg(*word_aggs)
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    return df.join(
        F.broadcast(bloom_filter),
        [block_id == F.col("_block"), *bit_checks],
        "left_semi",
    )
