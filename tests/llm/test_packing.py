"""Tests for tokenization, packing and matrix output against reference implementations."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing, token_shards
from starmart.llm.encoding import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    NO_COALESCE_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)

CAPACITY = 128
ROWS = [
    (n, generate_text(n, random.Random(n).choice([1, 5, 5, 5, 12, 20, 30, 90])))
    for n in range(300)
]
ROWS += EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)


@pytest.fixture(scope="module")
def expected_pieces():
    """Return a Counter of the expected (doc_id, piece, start, length, checksum) tuples."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    pieces = Counter()
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = sorted({0, *range(len(ids), 0, -CAPACITY)})
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            pieces[
                doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())
            ] += 1
    return pieces


def reference_best_fit(lengths, capacity, loads=()):
    loads = list(loads)
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def reference_match_packing(lengths, capacity):
    large_lengths = sorted(x for x in lengths if 3 * x > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [x for x in large_lengths if x + loads[-1] <= capacity]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    return reference_best_fit(
        [x for x in lengths if 3 * x <= capacity], capacity, loads
    )


def validate_sequence_loads(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("starmart.llm.encoding._MAX_REMEMBERED_WORDS", 50)
    path = resolve_tokenizer_path(name)
    encoder = Encoder(path, 2)
    tokenizer = Tokenizer.from_file(path)
    fragments = [*"   \n\tabé1.'漢\x00\x1c\x85 ᠎ ", "'s", "<|endoftext|>"]
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == [*expected, 2]


def test_batch_encoding_matches_per_text_encoding(monkeypatch):
    monkeypatch.setattr("starmart.llm.encoding._BYTES_AT_ONCE", 5000)
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encoder = Encoder(path, 2)
    tokenizer = Tokenizer.from_file(path)
    # Fragments for generating synthetic garbled text.
    fragments = [*"   \n\n\r\t1.,'|<àÿ×я漢😀\x01\x85\xa0\u2003\u3000"]
    fragments += ["the", "Ab", "'ll", "<|endoftext|>"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == expected


def test_word_cache_is_context_independent():
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json"), 2)
    words = [first + second for first in "abcdef" for second in "ghijk"]
    encoder.encode(" ".join(f"{left}.\n{right}" for left in words for right in words))
    assert len(encoder._words) < 3 * len(words)


@pytest.mark.parametrize("seed", range(20))
def test_packers_match_reference_implementations(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 9, 30, 64])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(12)], k=rng.randrange(200)
    )

    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in packing.plan_slots(Counter(lengths), capacity)
        for sequence, slot_index in (
            divmod(n, slots.per_sequence) for n in range(slots.pieces)
        )
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert validate_sequence_loads(placements) == reference_match_packing(
        lengths, capacity
    )

    sequences = token_shards.best_fit_decreasing(lengths, capacity)
    assert sorted(piece for pieces in sequences for piece in pieces) == list(
        range(len(lengths))
    )
    loads = sorted(sum(lengths[piece] for piece in pieces) for pieces in sequences)
    assert loads == reference_best_fit(lengths, capacity)


def test_slot_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 1025)}
    slots = packing.plan_slots(histogram, 1024)
    assert len(slots) < 10_000 and sum(x.pieces for x in slots) == sum(
        histogram.values()
    )


def test_distributed_packing_matches_local_reference(
    spark, settings, encoder, expected_pieces
):
    with settings(NO_COALESCE_CONF):
        rows = packing.pack_documents(
            create_documents_df(spark, ROWS), encoder, CAPACITY
        ).collect()
    assert Counter(row[:5] for row in rows) == expected_pieces
    loads = validate_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_match_packing([row.length for row in rows], CAPACITY)


def test_rejects_length_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_sequences(spark.range(1, 10).toDF("length"), ["length"], 8)


def test_matrices_round_trip_all_token_ids(spark, tmp_path, encoder, expected_pieces):
    matrices_df = token_shards.write_matrices(
        create_documents_df(spark, ROWS),
        str(tmp_path / "out"),
        encoder,
        CAPACITY,
        7,
        shard_bytes=100_000,
    )
    manifest = token_shards.build_segment_manifest(matrices_df).collect()
    assert Counter(row[:5] for row in manifest) == expected_pieces
    loads = validate_sequence_loads(
        (row[5:8], row.offset, row.length) for row in manifest
    )
    assert (
        len({row.shard for row in manifest}) > 1
        and len(loads) < 1.02 * sum(loads) / CAPACITY
    )

    for row in matrices_df.collect():
        ids, positions = map(token_shards.load_array, (row.input_ids, row.position_ids))
        assert (
            ids.shape == positions.shape == (len(ids), CAPACITY)
            and ids.dtype == np.uint16
        )
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, ids.size)
        for segment, (start, end) in zip(
            row.segments, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions.ravel()[start:end].tolist() == list(range(end - start))
            assert segment is not None or set(ids.ravel()[start:end]) == {7}


def test_empty_input_returns_no_rows(spark, tmp_path, encoder):
    empty_df = create_documents_df(spark, [])
    assert packing.pack_documents(empty_df, encoder).collect() == []
    matrices_df = token_shards.write_matrices(empty_df, str(tmp_path / "out"), encoder)
    assert token_shards.build_segment_manifest(matrices_df).collect() == []
