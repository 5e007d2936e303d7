"""Bin packing of documents into as few fixed-length sequences as possible, by large-item matching.

A sequence fits at most two chunks longer than a third of its capacity, so those are paired first
by greedy matching. Shorter chunks are then placed with best-fit decreasing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, whose
size depends only on the capacity. Each chunk maps to a slot by its rank among chunks of the same
length. The result equals packing the whole corpus at once, regardless of partitioning.
"""

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.encoding import Encoder, compute_chunk_bounds
from starmart.llm.tasks import (
    parse_arrow_schema,
    select_id_and_text,
    map_row_batches,
    to_record_batch,
)
from starmart.operators.narrowing import broadcast_if_small
from starmart.operators.ranking import running_totals
from starmart.sources.scratch import materialize_as_parquet


class Slots(NamedTuple):
    """Slots for `pieces` equal-length chunks across consecutive sequences, `per_sequence` in each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


def pack_documents(
    documents: DataFrame, encoder: Encoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a `sequence_id` and `offset`.

    The other output columns are `doc_id`, `piece`, `start` (token offset in the document), `length`
    and `ids_crc32`, a checksum of the token ids as little-endian 32-bit integers that lets a loader
    verify it produced the same chunk. Only documents longer than `capacity` are split. Null or
    empty text encodes to just the EOS token. Every row is packed, even with a null or duplicate
    `doc_id`. Other input columns are ignored; empty input returns no rows.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def split_into_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        doc_ids, texts = zip(*rows)
        for doc_id, token_ids in zip(
            doc_ids, broadcast_encoder.value.encode_all(texts)
        ):
            for chunk_idx, (start, end) in enumerate(
                compute_chunk_bounds(len(token_ids), capacity)
            ):
                yield doc_id, chunk_idx, start, end - start, zlib.crc32(
                    token_ids[start:end].astype("<u4")
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    chunks = materialize_as_parquet(
        map_row_batches(select_id_and_text(documents), split_into_chunks, schema)
    )
    return assign_sequences(chunks, ["doc_id", "piece", "ids_crc32"], capacity)


def assign_sequences(
    chunks: DataFrame, order_by: Sequence[str], capacity: int
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Rows of equal length are assigned slots in `order_by` order. `chunks` is scanned several times.
    """
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    schema = parse_arrow_schema(", ".join(f"{name} long" for name in Slots._fields))
    slot_table = pa.Table.from_batches(
        [to_record_batch(plan_slots(histogram, capacity), schema)]
    )
    slots = broadcast_if_small(chunks.sparkSession.createDataFrame(slot_table))

    ranked = running_totals(
        chunks.select("length", F.struct("*").alias("row")),
        [F.col("row")[name] for name in order_by],
        {"rank": F.lit(1)},
        within=["length"],
    )
    slot_idx = F.col("rank") - 1 - F.col("first_rank")
    return (
        ranked.join(slots, "length")
        .withColumn("place", slot_idx)
        .filter("place >= 0 AND place < pieces")
        .select(
            F.col("row")
            .withField("sequence_id", F.expr("first_sequence + place div per_sequence"))
            .withField("offset", F.expr("first_offset + place % per_sequence * length"))
            .alias("row")
        )
        .select("row.*")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate a slot for every chunk, given a histogram of chunk lengths."""
    allocator = _SlotAllocator(capacity)
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    for lengths, num_sequences in pair_large_chunks(large_counts, capacity):
        allocator.open_with(lengths, num_sequences)
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        allocator.best_fit(length, histogram[length])
    return allocator.slots


def pair_large_chunks(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Greedily pair the longest remaining chunk with the longest one that fits alongside it.

    Yields the one or two chunk lengths in a sequence and the number of such sequences. Any chunk
    that fits with a given chunk also fits with a shorter one, so this is a maximum matching.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining, reverse=True)
    for i, length in enumerate(lengths):
        for other_length in lengths[i:]:
            if not remaining[length]:
                break
            num_pairs = (
                remaining[length] // 2
                if other_length == length
                else min(remaining[length], remaining[other_length])
            )
            if num_pairs and length + other_length <= capacity:
                remaining[length] -= num_pairs
                remaining[other_length] -= num_pairs
                yield [length, other_length], num_pairs
        if remaining[length]:
            yield [length], remaining.pop(length)


class _SlotAllocator:
    """Tracks allocated slots and keeps open sequences sorted by ascending remaining capacity."""

    def __init__(self, capacity: int):
        self.slots: list[Slots] = []
        self._capacity = capacity
        self._open: list[_SequenceRange] = []
        self._sequences = 0
        self._placed: Counter[int] = Counter()

    def open_with(self, lengths: Sequence[int], num_sequences: int) -> None:
        seq_range = self._new_run(num_sequences)
        for length in lengths:
            seq_range = self._fill(seq_range, length, 1)
        self._keep(seq_range)

    def best_fit(self, length: int, num_chunks: int) -> None:
        # A sequence remains the best fit until it runs out of room, so fill it in one step.
        while num_chunks:
            best_fit_idx = bisect_left(self._open, (length,))
            if best_fit_idx < len(self._open):
                seq_range = self._open.pop(best_fit_idx)
            else:
                seq_range = self._new_run(
                    max(num_chunks // (self._capacity // length), 1)
                )
            per_sequence = min(seq_range.gap // length, num_chunks)
            num_used = min(seq_range.sequences, num_chunks // per_sequence)
            self._keep(
                self._fill(
                    _SequenceRange(seq_range.gap, seq_range.first, num_used),
                    length,
                    per_sequence,
                )
            )
            self._keep(
                _SequenceRange(
                    seq_range.gap,
                    seq_range.first + num_used,
                    seq_range.sequences - num_used,
                )
            )
            num_chunks -= num_used * per_sequence

    def _new_run(self, num_sequences: int) -> _SequenceRange:
        self._sequences += num_sequences
        return _SequenceRange(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _fill(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        num_chunks = seq_range.sequences * per_sequence
        offset = self._capacity - seq_range.gap
        self.slots.append(
            Slots(
                length,
                self._placed[length],
                num_chunks,
                per_sequence,
                seq_range.first,
                offset,
            )
        )
        self._placed[length] += num_chunks
        return seq_range._replace(gap=seq_range.gap - length * per_sequence)

    def _keep(self, seq_range: _SequenceRange) -> None:
        if seq_range.gap and seq_range.sequences:
            insort(self._open, seq_range)
