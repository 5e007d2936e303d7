"""Test nearest-neighbour graph construction and search against brute force."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm.graph_search import search
from starmart.llm.neighbour_graph import build_graph
from tests.llm.corpus import with_clashing_columns


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def collect_neighbours(results):
    neighbours = defaultdict(list)
    for row in sorted(results):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_recall_with_random_duplicate_and_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.graph_search._VISITORS_PER_LANE", 50)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:1500] = vectors[7]
    vectors[1500:1900] = vectors[8] + 0.05 * vectors[1500:1900]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    graph = build_graph(embeddings_df, degree=16)
    results = search(
        graph, embeddings_df.filter("vec_id % 25 = 0"), k=5, beam_width=32
    ).collect()

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    exact_knn = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    neighbours = collect_neighbours(results)
    assert sorted(neighbours) == list(range(0, 3000, 25))
    assert (
        np.mean(
            [np.isin(exact_knn[query], ids).mean() for query, ids in neighbours.items()]
        )
        >= 0.95
    )
    assert neighbours[1000] == [7, 1001, 1002, 1003, 1004]
    assert (
        max(abs(row.score - similarities[row.query_id, row.vec_id]) for row in results)
        < 1e-12
    )

    adjacency = graph.nodes.filter("node >= 1900").select("node", "links").collect()
    assert (
        np.mean(
            [exact_knn[node, 0] in adjacent_ids for node, adjacent_ids in adjacency]
        )
        >= 0.9
    )


def compute_recall(results, queries, vectors):
    """Compute recall@5 against brute force. Query and vector IDs must be zero-based indices."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_knn = np.argsort(-queries @ unit_vectors.T, axis=1)[:, :5]
    neighbours = collect_neighbours(results)
    return np.mean(
        [np.isin(ids, neighbours[query]).mean() for query, ids in enumerate(exact_knn)]
    )


def test_widens_beam_when_too_narrow_for_dataset(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 64))
    queries = rng.normal(size=(600, 64))
    graph = build_graph(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), degree=12
    )
    queries_df = create_embeddings_df(spark, list(enumerate(queries.tolist())))
    results = search(graph, queries_df, beam_width=32, exclude_own=False).collect()
    assert compute_recall(results, queries, vectors) >= 0.9


def test_finds_neighbours_in_disconnected_graph(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(200, 16))
    vectors = np.repeat(centroids, 5, axis=0) + 0.01 * rng.normal(size=(1000, 16))
    graph = build_graph(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), max_rounds=0
    )
    intra_cluster_edges = F.expr("filter(links, x -> x div 5 = node div 5)")
    disconnected_graph = replace(
        graph, nodes=graph.nodes.withColumn("links", intra_cluster_edges)
    )
    queries_df = create_embeddings_df(spark, list(enumerate(centroids.tolist())))
    assert (
        compute_recall(
            search(disconnected_graph, queries_df, exclude_own=False).collect(),
            centroids,
            vectors,
        )
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(1, [1, 0]), (4, [0, 1]), (3, [0, -2]), (3, [0, -2]), (2, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1, 1])]
    )
    graph = build_graph(embeddings_df)
    unindexed_query_df = create_embeddings_df(spark, [(99, [-1, 0.5])])
    assert collect_neighbours(
        search(graph, embeddings_df.union(unindexed_query_df)).collect()
    ) == {
        1: [3, 4, 2],
        2: [3, 4, 1],
        3: [1, 2, 4],
        4: [1, 2, 3],
        99: [2, 4, 3, 1],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert search(build_graph(embeddings_df), embeddings_df).collect() == []
