"""Sequence packing into token matrices for training, using best-fit decreasing (Ding et al., 2024).

Document chunks are hash-partitioned into shards of bounded size, so token ids are shuffled once and
long documents or large sources are spread across all shards. Each shard is packed independently
and written to Parquet, with one row per matrix of sequences:

| Column | Description |
|---|---|
| `shard`, `matrix` | The shard id and the matrix index within that shard |
| `input_ids` | A right-padded `.npy` array of shape (sequences, capacity) |
| `position_ids` | A `.npy` array of the same shape, restarting from 0 for each segment |
| `cu_seqlens` | Cumulative segment lengths over the flattened matrix, from 0 to its size |
| `segments` | Each segment's `doc_id`, `piece` (chunk index) and `start`; null for padding |
"""

import io
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.encoding import Encoder, compute_chunk_bounds
from starmart.llm.tasks import (
    parse_arrow_schema,
    select_id_and_text,
    map_row_batches,
    map_rows,
    to_record_batch,
)

MATRIX_SCHEMA = (
    "shard long, matrix int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, piece: int, start: long>>"
)
# Readers load all matrices in a row group into memory at once.
_ROW_GROUP_BYTES = 8 << 20


class CapacityTree:
    """A segment tree of open sequences by free space, for O(log n) best-fit lookups.

    Leaf `c` stores `c` while any sequence has exactly that much free space. Each internal node
    stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, seq_id: int, free_space: int) -> None:
        self._sequences[free_space].append(seq_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and free space, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        seq_id = self._sequences[free_space].pop()
        self._update(free_space)
        return seq_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack chunks and return each sequence's chunk indices. Equal lengths keep input order."""
    tree = CapacityTree(capacity)
    sequences: list[list[int]] = []
    for chunk_id in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        seq_id, free_space = tree.take_tightest(lengths[chunk_id]) or (
            len(sequences),
            capacity,
        )
        if seq_id == len(sequences):
            sequences.append([])
        sequences[seq_id].append(chunk_id)
        if free_space > lengths[chunk_id]:
            tree.add(seq_id, free_space - lengths[chunk_id])
    return sequences


def write_matrices(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    capacity: int = 1024,
    pad_id: int = 0,
    rows_per_matrix: int = 64,
    shard_bytes: int = 24 << 20,
) -> DataFrame:
    """Pack all documents into matrices, write them to `path` and return the written table.

    `path` must not exist. Each shard holds the tokens of about `shard_bytes` of text. Documents
    longer than `capacity` are chunked without dropping tokens. Null or empty text encodes to just
    the EOS id. Every row is written, even with a null or duplicate `doc_id`. Other columns are
    ignored, and empty input yields no rows.
    """
    spark = documents.sparkSession
    texts_df = select_id_and_text(documents)
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    dtype = encoder.dtype
    schema = parse_arrow_schema(MATRIX_SCHEMA)

    def encode_and_chunk(rows: Iterable[tuple]) -> Iterator[tuple]:
        doc_ids, texts = zip(*rows)
        for doc_id, ids in zip(doc_ids, broadcast_encoder.value.encode_all(texts)):
            for chunk_id, (start, end) in enumerate(
                compute_chunk_bounds(len(ids), capacity)
            ):
                yield doc_id, chunk_id, start, ids[start:end].tobytes()

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        )
        chunks = [np.frombuffer(ids.as_buffer(), dtype) for ids in shard["ids"]]
        metadata = shard.select(["doc_id", "piece", "start"]).to_pylist()
        sequences = best_fit_decreasing([len(ids) for ids in chunks], capacity)
        packed_rows = (
            [(metadata[i], chunks[i]) for i in sequence] for sequence in sequences
        )
        return pa.Table.from_batches(
            to_record_batch(
                [(shard_id, matrix_id, *_build_matrix(rows, capacity, pad_id))], schema
            )
            for matrix_id, rows in enumerate(batched(packed_rows, rows_per_matrix))
        )

    (
        map_row_batches(
            texts_df, encode_and_chunk, "doc_id long, piece int, start long, ids binary"
        )
        .withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(num_shards))
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, MATRIX_SCHEMA)
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .parquet(path, compression="zstd")
    )
    return spark.read.schema(MATRIX_SCHEMA).parquet(path)


def load_array(content: bytes) -> np.ndarray:
    """Deserialise an `input_ids` or `position_ids` value into a NumPy array."""
    return np.load(io.BytesIO(content))


def build_segment_manifest(matrices: DataFrame) -> DataFrame:
    """Return one row per packed chunk, with its location and the CRC-32 of its 32-bit token ids."""
    schema_ddl = (
        "doc_id long, piece int, start long, length long, ids_crc32 long, "
        "shard long, matrix int, matrix_row int, offset int"
    )
    projected_df = matrices.select(
        "shard", "matrix", "input_ids", "cu_seqlens", "segments"
    )
    return map_rows(projected_df, _list_segments, schema_ddl)


def _list_segments(
    shard: int,
    matrix: int,
    input_ids: bytes,
    bounds: list[int],
    segments: list[dict | None],
) -> Iterator[tuple]:
    ids = load_array(input_ids).astype("<u4")
    for metadata, start, end in zip(segments, bounds, bounds[1:]):
        if metadata is not None:
            checksum = zlib.crc32(ids.ravel()[start:end])
            row, offset = divmod(start, ids.shape[1])
            yield *metadata.values(), end - start, checksum, shard, matrix, row, offset


def _build_matrix(
    rows: Sequence[list[tuple[dict, np.ndarray]]], capacity: int, pad_id: int
) -> tuple:
    """Pad packed sequences and return `input_ids`, `position_ids`, `cu_seqlens` and `segments`."""
    segments: list[tuple[dict | None, np.ndarray]] = []
    for row in rows:
        segments += row
        if pad_length := capacity - sum(len(ids) for _, ids in row):
            segments.append((None, np.full(pad_length, pad_id, row[0][1].dtype)))
    metadata, id_arrays = zip(*segments)
    lengths = [len(ids) for ids in id_arrays]
    bounds = np.cumsum([0, *lengths], dtype=np.int32)
    positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    positions = positions.astype(np.min_scalar_type(capacity))
    return (
        _to_npy_bytes(np.concatenate(id_arrays), capacity),
        _to_npy_bytes(positions, capacity),
        bounds,
        metadata,
    )


def _to_npy_bytes(values: np.ndarray, capacity: int) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values.reshape(-1, capacity))
    return buffer.getvalue()
