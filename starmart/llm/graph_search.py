"""Approximate nearest-neighbour search using greedy beam search over a neighbour graph.

All queries are processed as one batch. Each iteration joins the unexpanded nodes of every beam to
their neighbours, scores those in the blocks that store their vectors, and keeps the top candidates
per query. Beams only improve, so an evicted node can never re-enter and no visited set is needed.
To handle skew, hot blocks are replicated and their queries are distributed by a salt (`lane`).

The required beam width grows with table size. Recall is therefore measured against brute-force
results for a sample of queries, and the search resumes with double the width until it meets the
recall target.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.neighbour_graph import (
    NeighbourGraph,
    assign_block,
    decode_unit_vectors,
    encode_unit_vector,
    filter_valid_vectors,
)
from starmart.llm.tasks import flatten_list_column, map_rows
from starmart.operators.narrowing import broadcast_if_small, with_keys
from starmart.operators.ranking import top_per_group
from starmart.sources.scratch import materialize_as_parquet

_NUM_ENTRY_POINTS = 256
_VISITORS_PER_LANE = 50_000
_NUM_PROBE_QUERIES = 400


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 192,
    exclude_own: bool = True,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`).

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision
    cosine similarity of the original vectors. Ties are broken by lowest id. The beam width starts
    at `beam_width` and doubles until estimated recall reaches `min_recall`, falling back to brute
    force once it covers the whole graph. `exclude_own` excludes rows with the query's own id.

    Rows rejected by `filter_valid_vectors` or whose dimension differs from the graph's are dropped.
    Ids are deduplicated, extra columns are ignored, and empty inputs produce an empty result.
    """
    valid_queries = filter_valid_vectors(queries).filter(
        F.size("embedding") == graph.dimension
    )
    encoded_queries = materialize_as_parquet(
        map_rows(
            valid_queries.dropDuplicates(["vec_id"]),
            _as_query,
            "query_id long, wanted array<double>, digest long, unit binary",
        )
    )
    # Over-fetch by 2x to allow for ranking differences caused by single-precision scores.
    num_candidates = 2 * (k + 1)
    width = max(beam_width, num_candidates)
    ground_truth = _compute_ground_truth(graph, encoded_queries, k)
    initial_beams = materialize_as_parquet(
        _advance_beams(
            graph,
            encoded_queries,
            _select_entry_points(graph, encoded_queries),
            None,
            width,
        )
    )
    beams = _beam_search(graph, encoded_queries, initial_beams, width)
    while _estimate_recall_lower_bound(beams, ground_truth) < min_recall:
        width *= 2
        if width >= graph.nodes.count():
            beams = _brute_force_search(graph, encoded_queries, num_candidates)
            break
        reopened_beams = beams.withColumns(
            {"open": F.lit(True), "floor": F.lit(None).cast("float")}
        )
        beams = _beam_search(graph, encoded_queries, reopened_beams, width)

    top_nodes = top_per_group(
        beams, ["query_id"], [F.desc("score"), "node"], num_candidates
    )
    matched_digests = materialize_as_parquet(
        top_nodes.join(graph.nodes, "node").select("query_id", "digest")
    )
    matched_rows = with_keys(graph.rows, matched_digests.select("digest")).distinct()
    candidates = (
        matched_digests.join(
            top_per_group(matched_rows, ["digest"], ["vec_id"], k + 1), "digest"
        )
        .join(encoded_queries.select("query_id", "wanted"), "query_id")
        .filter(F.col("vec_id") != F.col("query_id") if exclude_own else F.lit(True))
        .groupBy("query_id", "vec_id")
        .agg(
            F.max(cosine_similarity(F.col("wanted"), F.col("embedding"))).alias("score")
        )
    )
    nearest = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return nearest.select("query_id", F.col("posicao").alias("rank"), "vec_id", "score")


def cosine_similarity(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(
            F.zip_with(x, y, lambda p, q: p * q),
            F.lit(0.0),
            lambda acc, product: acc + product,
        )

    return F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _as_query(vec_id: int, embedding: list[float], digest: int) -> Iterator[tuple]:
    yield vec_id, embedding, digest, encode_unit_vector(embedding)


def _beam_search(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, width: int
) -> DataFrame:
    """Advance the beams until no unexpanded nodes remain."""
    while beams.filter("open").count():
        beams = materialize_as_parquet(
            _advance_beams(
                graph, queries, _get_frontier_edges(graph, beams), beams, width
            )
        )
    return beams


def _brute_force_search(
    graph: NeighbourGraph, queries: DataFrame, limit: int
) -> DataFrame:
    """Score all nodes block by block and return the `limit` nearest for each query."""

    def score_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        if block_queries.num_rows and block.num_rows:
            node_ids = block["node"].to_numpy()
            vectors = decode_unit_vectors(block["unit"])
            query_ids = block_queries["query_id"].to_pylist()
            cutoff_index = max(len(node_ids) - limit, 0)
            for query_id, query_vector in zip(
                query_ids, decode_unit_vectors(block_queries["unit"])
            ):
                # Match the rounding in `_score_candidates` so scores are comparable to beam scores.
                scores = (vectors * query_vector).sum(axis=1)
                top_indices = np.flatnonzero(
                    scores >= np.partition(scores, cutoff_index)[cutoff_index]
                )
                top_indices = top_indices[
                    np.lexsort((node_ids[top_indices], -scores[top_indices]))[:limit]
                ]
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        node_ids[top_indices],
                        scores[top_indices],
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "node", "score"]
        )

    all_block_ids = F.explode(
        F.sequence(F.lit(0), F.lit(graph.blocks - 1).cast("long"))
    )
    block_requests = queries.select("query_id", "unit", all_block_ids.alias("block"))
    salted_requests, salted_blocks = _salt_blocks(graph, block_requests)
    cogrouped = salted_requests.groupBy("block", "lane").cogroup(
        salted_blocks.groupBy("block", "lane")
    )
    candidates = cogrouped.applyInArrow(
        score_block, "query_id long, node long, score float"
    )
    return top_per_group(candidates, ["query_id"], [F.desc("score"), "node"], limit)


def _compute_ground_truth(
    graph: NeighbourGraph, queries: DataFrame, k: int
) -> DataFrame:
    """Return the count (`due`) and minimum score (`least`) of each probe query's exact neighbours.

    The query's `own` node is excluded because the search starts there, so it would inflate recall.
    """
    probes = materialize_as_parquet(
        queries.orderBy(F.xxhash64("query_id", "digest"), "query_id").limit(
            _NUM_PROBE_QUERIES
        )
    )
    self_matches = graph.nodes.join(
        F.broadcast(probes.select("query_id", "digest")), "digest"
    )
    exact_neighbours = (
        _brute_force_search(graph, probes, k + 1)
        .join(
            self_matches.select("query_id", F.col("node").alias("own")),
            "query_id",
            "left",
        )
        .filter("node IS DISTINCT FROM own")
    )
    return materialize_as_parquet(
        top_per_group(exact_neighbours, ["query_id"], [F.desc("score"), "node"], k)
        .groupBy("query_id", "own")
        .agg(F.count("*").alias("due"), F.min("score").alias("least"))
    )


def _estimate_recall_lower_bound(beams: DataFrame, ground_truth: DataFrame) -> float:
    """Return mean probe recall minus two standard errors, so it generalises to all queries."""
    is_hit = (F.col("score") >= F.col("least")) & ~F.col("node").eqNullSafe(
        F.col("own")
    )
    num_probes, mean, stddev = (
        beams.join(F.broadcast(ground_truth), "query_id")
        .select("query_id", "due", is_hit.alias("hit"))
        # Include probes with no search results so they count as zero recall.
        .union(ground_truth.select("query_id", "due", F.lit(False)))
        .groupBy("query_id", "due")
        .agg(F.least(F.count_if("hit") / F.col("due"), F.lit(1.0)).alias("recall"))
        .agg(F.count("*"), F.avg("recall"), F.stddev_pop("recall"))
        .first()
    )
    return mean - 2 * stddev / math.sqrt(num_probes) if num_probes else 1.0


def _select_entry_points(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Assign each query a block to sample entry points from, plus its own node if it has one."""
    return queries.join(graph.nodes.select("digest", "node"), "digest", "left").select(
        "query_id",
        assign_block(F.coalesce("node", "query_id"), graph.blocks),
        F.array_compact(F.array("node")).alias("nodes"),
        F.lit(None).cast("float").alias("floor"),
    )


def _get_frontier_edges(graph: NeighbourGraph, beams: DataFrame) -> DataFrame:
    """Return the neighbours of each beam's unexpanded nodes, grouped by query and block."""
    return (
        beams.filter("open")
        .join(graph.nodes.select("node", "links"), "node")
        .repartition("query_id")
        .select("query_id", "floor", F.explode("links").alias("node"))
        .groupBy("query_id", "floor", assign_block("node", graph.blocks))
        .agg(F.collect_set("node").alias("nodes"))
    )


def _advance_beams(
    graph: NeighbourGraph,
    queries: DataFrame,
    block_requests: DataFrame,
    beams: DataFrame | None,
    width: int,
) -> DataFrame:
    """Run one search iteration and return the updated beams.

    `open` marks unexpanded nodes. A candidate must score above `floor` to enter the beam.
    """
    is_first_step = beams is None

    def score_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        if block_queries.num_rows and block.num_rows:
            results += _score_candidates(
                block_queries, block.sort_by("node"), width, is_first_step
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "node", "score"]
        )

    salted_requests, salted_blocks = _salt_blocks(
        graph, materialize_as_parquet(block_requests)
    )
    salted_requests = salted_requests.join(
        queries.select("query_id", "unit"), "query_id"
    ).groupBy("block", "lane")
    schema = "query_id long, node long, score float"
    candidates = salted_requests.cogroup(
        salted_blocks.groupBy("block", "lane")
    ).applyInArrow(score_block, schema)
    candidates = candidates.withColumn("open", F.lit(True))
    if not is_first_step:
        candidates = (
            candidates.union(beams.select("query_id", "node", "score", F.lit(False)))
            .repartition("query_id")
            .groupBy("query_id", "node")
            .agg(F.max("score").alias("score"), F.bool_and("open").alias("open"))
        )
    cutoff_score = F.max(F.when(F.col("posicao") == width, F.col("score")))
    return (
        top_per_group(candidates, ["query_id"], [F.desc("score"), "node"], width)
        .withColumn("floor", cutoff_score.over(Window.partitionBy("query_id")))
        .drop("posicao")
    )


def _salt_blocks(
    graph: NeighbourGraph, block_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the requests with a `lane` column and replicate each requested block once per salt."""
    num_salts = F.ceil(F.count("*") / _VISITORS_PER_LANE).alias("lanes")
    salt_counts = broadcast_if_small(block_requests.groupBy("block").agg(num_salts))
    salt = F.pmod(F.xxhash64("query_id"), "lanes").alias("lane")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    return (
        block_requests.join(salt_counts, "block").select(*block_requests.columns, salt),
        graph.nodes.join(salt_counts, "block").select(
            "block", "node", "unit", all_salts
        ),
    )


def _score_candidates(
    block_queries: pa.Table, block: pa.Table, width: int, is_first_step: bool
) -> Iterator[tuple]:
    """Yield the scored nodes that can enter each query's beam. `block` must be sorted by node."""
    node_ids = block["node"].to_numpy()
    vectors = decode_unit_vectors(block["unit"])
    candidate_ids, counts = flatten_list_column(block_queries["nodes"])
    stride = max(len(node_ids) // _NUM_ENTRY_POINTS, 1)
    for query_id, cutoff_score, query_vector, row_indices in zip(
        block_queries["query_id"].to_pylist(),
        block_queries["floor"].fill_null(-np.inf).to_numpy(),
        decode_unit_vectors(block_queries["unit"]),
        np.split(np.searchsorted(node_ids, candidate_ids), np.cumsum(counts)[:-1]),
    ):
        if is_first_step:
            row_indices = np.union1d(
                row_indices, np.arange(query_id % stride, len(node_ids), stride)
            )
        # Avoid a matrix product, whose rounding depends on which other rows are scored.
        scores = (vectors[row_indices] * query_vector).sum(axis=1)
        top_indices = np.lexsort((row_indices, -scores))[:width]
        top_indices = top_indices[scores[top_indices] > cutoff_score]
        yield np.full(len(top_indices), query_id), node_ids[
            row_indices[top_indices]
        ], scores[top_indices]
