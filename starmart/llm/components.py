"""Distributed connected components for graphs of any size, with one shuffle per iteration.

Nodes are hashed into groups. In each iteration, a task receives the edges incident to its groups
and replaces them with a two-level star per local component: each node points to the smallest node
in its group, and only those point to the component's minimum. The second level prevents skew at the
root of a huge component (Park et al., "Partition-aware connected component computation", 2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import mix64
from starmart.llm.tasks import ship_library
from starmart.sources.scratch import materialize_as_parquet

_STAR_EDGE_SCHEMA = "a long, b long, group_a long, group_b long, root long, own boolean, changed boolean"
# Use several groups per partition to balance partition sizes.
_GROUPS_PER_PARTITION = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with its `root`, the smallest in its component.

    Root nodes themselves are omitted.
    """
    spark = edges.sparkSession
    ship_library(spark)
    n_groups = _GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield _build_star_edges(pa.Table.from_batches(non_empty_batches), n_groups)

    ungrouped_edges = edges.select("a", "b", F.lit(-1).alias("group"))
    star_edges = ungrouped_edges.mapInArrow(contract_partition, _STAR_EDGE_SCHEMA)
    while True:
        group = F.explode(F.array_distinct(F.array("group_a", "group_b"))).alias(
            "group"
        )
        partitioned_edges = star_edges.select("a", "b", group).repartition("group")
        star_edges = materialize_as_parquet(
            partitioned_edges.mapInArrow(contract_partition, _STAR_EDGE_SCHEMA)
        )
        if not star_edges.filter("changed").count():
            return star_edges.filter("own").select(F.col("a").alias("node"), "root")


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes indexed from 0."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _build_star_edges(edges: pa.Table, n_groups: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    roots = find_component_roots(src, dst, len(nodes))
    group_ids = (mix64(nodes.view(np.uint64)) % np.uint64(n_groups)).view(np.int64)
    _, local_roots, subtree_ids = np.unique(
        roots * n_groups + group_ids, return_index=True, return_inverse=True
    )
    node_indices = np.arange(len(nodes))
    parents = np.where(
        local_roots[subtree_ids] == node_indices, roots, local_roots[subtree_ids]
    )
    # Once no task changes an edge, the task that owns a node has its full path to the root.
    changed = bool((parents[src] != dst).any())
    children = np.flatnonzero(parents != node_indices)
    return pa.record_batch(
        {
            "a": nodes[children],
            "b": nodes[parents[children]],
            "group_a": group_ids[children],
            "group_b": group_ids[parents[children]],
            "root": nodes[roots[children]],
            "own": np.isin(group_ids[children], edges["group"].to_numpy()),
            "changed": np.full(len(children), changed),
        }
    )
