"""Cosine nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that neighbours of neighbours are likely neighbours. Each round runs a local join
on every node's neighbourhood (its neighbours and nearest reverse neighbours): Spark joins members
to their vectors, tasks score the new pairs, and each node keeps its best candidates.

Neighbourhoods are hash-partitioned into blocks, so a vector is shuffled once per block however many
neighbourhoods use it. To limit skew, exact duplicates collapse to one node, a neighbourhood has at
most 2 * `degree` members, and hub nodes are split across the blocks of their neighbourhoods.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import flatten_list_column, build_list_column, map_rows
from starmart.operators.ranking import top_per_group
from starmart.sources.scratch import materialize_as_parquet

_BLOCK_NODES = 8192
_FEWEST_BLOCK_NODES = 256
_FEWEST_BLOCKS = 8
# Blocks shrink proportionally for vectors with more dimensions than this.
_BLOCK_DIMENSION = 64
_NUM_RANDOM_NEIGHBOURHOODS = 3
# A node is in about 2 * degree neighbourhoods, so a few candidates from each are enough.
_CANDIDATES_PER_NEIGHBOURHOOD = 2
_NEIGHBOURHOOD_BATCH_SIZE = 32
# Subtracted from a score to mask it, putting it well below any valid cosine similarity.
_NO_CANDIDATE = 8
_NODE_SCHEMA = "digest long, node long, unit binary, coarse binary"
_CANDIDATE_SCHEMA = "node long, neighbours array<long>, scores array<float>"
_NEIGHBOUR_LIST_SCHEMA = f"{_CANDIDATE_SCHEMA}, fresh array<boolean>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index over vectors of the same `dimension`.

    `rows` holds each vector's `vec_id`, `embedding` and `digest`. `nodes` has one row per digest:
    its lowest id as `node`, the float32 `unit` vector, its `links` and its `block`.
    """

    rows: DataFrame
    nodes: DataFrame
    dimension: int
    blocks: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a non-null, non-zero, finite embedding, and add its `digest`."""
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    ).select(
        F.col("vec_id").cast("long"),
        embedding.alias("embedding"),
        F.xxhash64(embedding).alias("digest"),
    )


def assign_block(node: Column | str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(num_blocks)).alias("block")


def encode_unit_vector(embedding: list[float]) -> bytes:
    vector = np.array(embedding)
    vector /= np.abs(vector).max()
    return (vector / np.linalg.norm(vector)).astype("<f4").tobytes()


def decode_unit_vectors(encoded: pa.ChunkedArray, dtype: str = "<f4") -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), dtype).reshape(len(encoded), -1)


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_rounds: int = 12,
    convergence_threshold: float = 0.25,
) -> NeighbourGraph:
    """Index the valid (`vec_id`, `embedding`) rows that have the most common dimension.

    Stops when the fraction of new neighbours drops below `convergence_threshold`, or after
    `max_rounds`. Each node links to its `degree` nearest neighbours and up to `degree` reverse
    neighbours.
    """
    valid_vectors = materialize_as_parquet(filter_valid_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimension, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    min_blocks = min(num_vectors // _FEWEST_BLOCK_NODES, _FEWEST_BLOCKS)
    num_blocks = max(
        math.ceil(num_vectors * max(dimension / _BLOCK_DIMENSION, 1) / _BLOCK_NODES),
        min_blocks,
        1,
    )

    distinct_vectors = valid_vectors.groupBy("digest").agg(
        F.min("vec_id"), F.first("embedding")
    )
    nodes = materialize_as_parquet(map_rows(distinct_vectors, _as_node, _NODE_SCHEMA))
    coarse_vectors = nodes.select("node", "coarse")
    random_neighbourhoods = _init_random_neighbourhoods(nodes, 2 * degree)
    candidates = _generate_candidates(
        random_neighbourhoods,
        coarse_vectors,
        num_blocks,
        degree,
        math.ceil(degree / _NUM_RANDOM_NEIGHBOURHOODS),
    )
    neighbour_lists = _update_neighbour_lists(candidates, num_blocks, degree)
    for _ in range(max_rounds):
        candidates = _generate_candidates(
            _build_neighbourhoods(neighbour_lists, degree),
            coarse_vectors,
            num_blocks,
            degree,
            _CANDIDATES_PER_NEIGHBOURHOOD,
        )
        current_neighbours = neighbour_lists.select(
            "node", "neighbours", "scores", F.lit(False).alias("is_offer")
        )
        neighbour_lists = _update_neighbour_lists(
            current_neighbours.unionByName(candidates), num_blocks, degree
        )
        update_rate = (
            neighbour_lists.select(F.explode("fresh"))
            .agg(F.avg(F.col("col").cast("int")))
            .first()[0]
        )
        if (update_rate or 0) < convergence_threshold:
            break

    neighbourhoods = _build_neighbourhoods(neighbour_lists, degree)
    links = neighbourhoods.groupBy(F.col("circle").alias("node")).agg(
        F.collect_set("node").alias("links")
    )
    linked_nodes = (
        nodes.drop("coarse")
        .join(links, "node", "left")
        .select("*", assign_block("node", num_blocks))
    )
    return NeighbourGraph(
        valid_vectors, materialize_as_parquet(linked_nodes), dimension, num_blocks
    )


def top_k_per_node(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each node's top `k` distinct neighbours, by node then descending score.

    Duplicate pairs keep their first occurrence, and ties go to the lower neighbour id.
    """
    order = np.lexsort((neighbours, nodes))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(nodes[order]) != 0) | (np.diff(neighbours[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((-scores[order], nodes[order]))]
    in_top_k = np.ones(len(order), bool)
    in_top_k[k:] = nodes[order[k:]] != nodes[order[:-k]]
    return order[in_top_k]


def _as_node(digest: int, node: int, embedding: list[float]) -> Iterator[tuple]:
    # Half precision is enough to choose neighbours, and halves the largest shuffle.
    unit_vector = encode_unit_vector(embedding)
    yield digest, node, unit_vector, np.frombuffer(unit_vector, "<f4").astype(
        "<f2"
    ).tobytes()


def _init_random_neighbourhoods(nodes: DataFrame, target_size: int) -> DataFrame:
    """Assign each node to a few pseudo-random neighbourhoods of about `target_size` members."""
    num_neighbourhoods = max(nodes.count() // target_size, 1)
    neighbourhood_ids = (
        F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(num_neighbourhoods))
        + seed * num_neighbourhoods
        for seed in range(_NUM_RANDOM_NEIGHBOURHOODS)
    )
    return nodes.select(
        F.explode(F.array(*neighbourhood_ids)).alias("circle"),
        "node",
        F.lit(True).alias("fresh"),
    )


def _build_neighbourhoods(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with its `degree` nearest reverse neighbours."""
    edges = neighbour_lists.select(
        "node", F.inline(F.arrays_zip("neighbours", "scores", "fresh"))
    )
    incoming = top_per_group(edges, ["neighbours"], [F.desc("scores"), "node"], degree)
    return edges.selectExpr("node AS circle", "neighbours AS node", "fresh").union(
        incoming.select("neighbours", "node", "fresh")
    )


def _generate_candidates(
    neighbourhoods: DataFrame,
    vectors: DataFrame,
    num_blocks: int,
    degree: int,
    candidates_per_neighbourhood: int,
) -> DataFrame:
    """Score the new pairs in each neighbourhood and return the top candidates per node and block."""

    def score_block(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        node_ids = members["node"].to_numpy()
        src, dst, scores = map(
            np.concatenate,
            zip(*_run_local_joins(members, candidates_per_neighbourhood)),
        )
        top_k = top_k_per_node(src, dst, scores, degree)
        return _group_by_node(
            node_ids[src[top_k]], neighbours=node_ids[dst[top_k]], scores=scores[top_k]
        )

    return (
        neighbourhoods.groupBy("node", assign_block("circle", num_blocks))
        .agg(
            F.collect_list(F.when(F.col("fresh"), F.col("circle"))).alias("new_in"),
            F.collect_list(F.when(~F.col("fresh"), F.col("circle"))).alias("old_in"),
        )
        .join(vectors, "node")
        .groupBy("block")
        .applyInArrow(score_block, _CANDIDATE_SCHEMA)
        .withColumn("is_offer", F.lit(True))
    )


def _run_local_joins(
    members: pa.Table, candidates_per_neighbourhood: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each member's best new pairs per neighbourhood as (row, candidate row, score) arrays."""
    vectors = decode_unit_vectors(members["coarse"], "<f2").astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row_indices, is_new in _batch_neighbourhoods(members):
        batch_vectors = vectors[row_indices]
        scores = batch_vectors @ np.ascontiguousarray(batch_vectors.transpose(0, 2, 1))
        skip_mask = (~is_new[:, :, None] & ~is_new[:, None, :]) | np.eye(
            row_indices.shape[1], dtype=bool
        )
        scores -= np.float32(_NO_CANDIDATE) * skip_mask
        neighbourhood_idx, member_idx = np.indices(row_indices.shape)
        for _ in range(candidates_per_neighbourhood):
            best_idx = neighbourhood_idx, member_idx, scores.argmax(axis=2)
            is_valid = scores[best_idx] > -_NO_CANDIDATE / 2
            yield row_indices[is_valid], row_indices[neighbourhood_idx, best_idx[2]][
                is_valid
            ], scores[best_idx][is_valid]
            scores[best_idx] = -_NO_CANDIDATE


def _batch_neighbourhoods(members: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-sized neighbourhoods as member row indices and new-member flags."""
    new_in, new_counts = flatten_list_column(members["new_in"])
    old_in, old_counts = flatten_list_column(members["old_in"])
    member_indices = np.arange(members.num_rows)
    row_indices = np.concatenate(
        [np.repeat(member_indices, new_counts), np.repeat(member_indices, old_counts)]
    )
    _, neighbourhood_indices = np.unique(np.r_[new_in, old_in], return_inverse=True)
    # Deduplicate memberships, since mutual neighbours are listed twice.
    membership_keys, first_indices = np.unique(
        neighbourhood_indices * members.num_rows + row_indices, return_index=True
    )
    row_indices = row_indices[first_indices]
    is_new = first_indices < len(new_in)
    sizes = np.bincount(membership_keys // members.num_rows)
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        positions = offsets[sizes == size, None] + np.arange(size)
        for batch in np.array_split(
            positions, math.ceil(len(positions) / _NEIGHBOURHOOD_BATCH_SIZE)
        ):
            yield row_indices[batch], is_new[batch]


def _update_neighbour_lists(
    candidates: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Keep each node's `degree` nearest candidates, marking newly added neighbours as `fresh`."""

    def keep_nearest(block: pa.Table) -> pa.Table:
        block = block.sort_by("is_offer")
        (neighbours, counts), (scores, _) = flatten_list_column(
            block["neighbours"]
        ), flatten_list_column(block["scores"])
        nodes, is_new = (
            np.repeat(block[name].to_numpy(), counts) for name in ("node", "is_offer")
        )
        top_k = top_k_per_node(nodes, neighbours, scores, degree)
        return _group_by_node(
            nodes[top_k],
            neighbours=neighbours[top_k],
            scores=scores[top_k],
            fresh=is_new[top_k],
        )

    by_block = candidates.select("*", assign_block("node", num_blocks)).groupBy("block")
    return materialize_as_parquet(
        by_block.applyInArrow(keep_nearest, _NEIGHBOUR_LIST_SCHEMA)
    )


def _group_by_node(nodes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per node, collecting each column into a list. `nodes` must be sorted."""
    unique_nodes, counts = np.unique(nodes, return_counts=True)
    list_columns = {
        name: build_list_column(column, counts) for name, column in columns.items()
    }
    return pa.table({"node": unique_nodes, **list_columns})
