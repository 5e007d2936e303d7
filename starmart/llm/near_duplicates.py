"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are linked directly and collapsed to one representative. The
rest become candidates when their sketches share a band. Buckets are never expanded into all pairs:

1. Compare each member with the bucket's pivot (lowest id). This connects nearly all duplicates.
2. Resolve buckets that still span several components, e.g. unrelated texts sharing a long passage,
   exactly with prefix and positional filtering (Xiao et al., 2008). Members are first compared
   with the most representative document containing each of their rare shingles.
3. Compare only the remaining cross-component pairs that pass the filters.

Every edge is verified on the full shingle sets, and no match within a bucket is lost. Skewed
buckets and shingles only go through partial aggregations and joins of materialized tables, which
adaptive query execution can split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm.components import connected_components
from starmart.llm.sketching import (
    compute_band_keys,
    shingle_set,
    compute_similarity_sketch,
)
from starmart.llm.tasks import select_id_and_text, map_rows
from starmart.operators.narrowing import broadcast_if_small, with_keys, exclude_keys
from starmart.sources.scratch import materialize_as_parquet

# Texts repeat often: pairs arrive sorted by one side, and the other is often one of a few pivots.
_cached_shingle_set = lru_cache(maxsize=128)(shingle_set)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts match when their shingle Jaccard similarity is at least `percent`.

    With 32 bands of 4 coordinates, the probability that a pair shares no band is about 5e-6 at
    exactly 75% similarity and about 5e-8 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4

    def sign(self, doc_id: int, text: str) -> Iterator[tuple]:
        shingles = shingle_set(text, self.shingle_words)
        if len(shingles):
            sketch = compute_similarity_sketch(shingles, self.bands * self.band_size)
            yield doc_id, len(shingles), xxh3_128_digest(shingles), compute_band_keys(
                sketch, self.bands
            )
        else:
            yield doc_id, 0, None, None

    def list_shingles(self, doc_id: int, text: str) -> Iterator[tuple]:
        shingles = shingle_set(text, self.shingle_words)
        yield doc_id, len(shingles), shingles.view(np.int64)

    def confirm(
        self, id_a: int, id_b: int, text_a: str, text_b: str
    ) -> Iterator[tuple]:
        shingles_a, shingles_b = (
            _cached_shingle_set(text, self.shingle_words) for text in (text_a, text_b)
        )
        overlap = len(np.intersect1d(shingles_a, shingles_b, assume_unique=True))
        if 100 * overlap >= self.percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            yield id_a, id_b

    def is_possible(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the group) and `kept`.

    Null texts and texts without words have no shingles and never match. Rows with a null id never
    match and are kept. Rows sharing an id count as one document, with the matches of all their
    texts. Texts are never truncated. Other columns are ignored; empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    schema = "doc_id long, size long, content binary, bands array<long>"
    signatures = materialize_as_parquet(map_rows(texts, config.sign, schema))
    representatives, duplicate_edges = _collapse_exact_duplicates(
        signatures.filter("size > 0 AND doc_id IS NOT NULL")
    )
    bucket_members = _find_candidate_buckets(representatives)

    candidate_ids = materialize_as_parquet(bucket_members.select("doc_id").distinct())
    tracker = _ComponentTracker(
        materialize_as_parquet(with_keys(texts, candidate_ids)), config
    )
    size = F.col("size")
    pivot_size = F.col("pivot.size")
    non_pivots = bucket_members.filter("doc_id != pivot.doc_id OR size != pivot.size")
    candidate_pairs = non_pivots.filter(
        config.is_possible(F.least(size, pivot_size), size, pivot_size)
    )
    tracker.compare(
        candidate_pairs.selectExpr("doc_id AS a", "pivot.doc_id AS b"),
        known=duplicate_edges,
    )
    _resolve_exact_components(
        tracker, _find_ids_in_mixed_buckets(tracker.labelled(non_pivots)), config
    )

    return tracker.labelled(signatures).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by `find_duplicate_groups`, deduplicated on non-null `doc_id`."""
    groups = materialize_as_parquet(
        find_duplicate_groups(documents, config).filter("doc_id IS NOT NULL")
    )
    retained = exclude_keys(documents, groups.filter("NOT kept").select("doc_id"))
    rows_per_id = groups.filter("kept").groupBy("doc_id").count()
    duplicate_ids = materialize_as_parquet(
        rows_per_id.filter("count > 1").select("doc_id")
    )
    if duplicate_ids.count():
        deduplicated = with_keys(retained, duplicate_ids).dropDuplicates(["doc_id"])
        retained = exclude_keys(retained, duplicate_ids).unionByName(deduplicated)
    return retained.to(documents.schema)


class _ComponentTracker:
    """Incrementally tracks the connected components of matching texts."""

    def __init__(self, texts: DataFrame, config: SimilarityConfig):
        self.texts = texts
        self._similarity = config
        self._roots: DataFrame | None = None

    def compare(self, pairs: DataFrame, known: DataFrame | None = None) -> None:
        """Verify pairs (`a`, `b`), then merge the matches and `known` edges. `b` may be skewed."""
        text_pairs = (
            materialize_as_parquet(pairs.distinct())
            .join(self.texts.toDF("b", "text_b"), "b")
            .join(self.texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b")
        )
        edges = map_rows(text_pairs, self._similarity.confirm, "a long, b long")
        edges = materialize_as_parquet(edges if known is None else edges.union(known))
        if self._roots is None:
            self._roots = broadcast_if_small(connected_components(edges))
        elif edges.count():
            self._merge(edges)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the current `component` of each row's `doc_id`."""
        return _relabel_with_roots(
            df.withColumn("component", F.col("doc_id")), "component", self._roots
        )

    def _merge(self, edges: DataFrame) -> None:
        """Merge new edges on the graph of existing components, far smaller than the full graph."""
        component_edges = _relabel_with_roots(
            _relabel_with_roots(edges, "a", self._roots), "b", self._roots
        )
        merged_roots = connected_components(component_edges)
        updated_roots = _relabel_with_roots(
            self._roots, "root", broadcast_if_small(merged_roots)
        )
        self._roots = broadcast_if_small(
            materialize_as_parquet(updated_roots.unionByName(merged_roots))
        )


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component root, if it has one."""
    joined = df.join(
        roots.selectExpr(f"node AS {column}", "root AS its_root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("its_root", column)).drop("its_root")


def _collapse_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and the edges from its duplicates to it."""
    duplicate_groups = (
        signatures.groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    joined = signatures.join(
        broadcast_if_small(materialize_as_parquet(duplicate_groups.drop("rows"))),
        "content",
        "left",
    )
    representatives = joined.filter("first IS NULL OR doc_id = first")
    return representatives, joined.filter("doc_id != first").select("doc_id", "first")


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the rows of each multi-member LSH `bucket`, with its lowest-id member as `pivot`."""
    members = signatures.select("doc_id", "size", F.explode("bands").alias("bucket"))
    pivot = F.struct(
        F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias("size")
    )
    buckets = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("members")
    )
    candidate_buckets = materialize_as_parquet(
        buckets.filter("members > 1").drop("members")
    )
    return materialize_as_parquet(
        members.join(broadcast_if_small(candidate_buckets), "bucket")
    )


def _find_ids_in_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the document ids in buckets that span more than one component."""
    is_mixed = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed).filter("mixed").select("bucket")
    )
    return materialize_as_parquet(
        with_keys(members, materialize_as_parquet(mixed_buckets))
        .select("doc_id")
        .distinct()
    )


def _resolve_exact_components(
    tracker: _ComponentTracker, unresolved_ids: DataFrame, config: SimilarityConfig
) -> None:
    """Update `tracker` with the exact connected components of the unresolved documents."""
    if not unresolved_ids.count():
        return
    prefixes = _build_prefix_index(with_keys(tracker.texts, unresolved_ids), config)

    def is_candidate_pair(other_col: str) -> Column:
        max_overlap = F.least("rest", f"{other_col}.rest")
        can_match = config.is_possible(
            max_overlap, F.col("size"), F.col(f"{other_col}.size")
        )
        return can_match & (F.col("component") != F.col(f"{other_col}.component"))

    candidates = _filter_candidate_prefixes(tracker.labelled(prefixes), config)
    if not candidates.count():
        return
    pairs = candidates.filter(is_candidate_pair("pivot"))
    tracker.compare(pairs.selectExpr("doc_id AS a", "pivot.doc_id AS b"))

    non_pivots = candidates.filter("doc_id != pivot.doc_id").select(prefixes.columns)
    candidates = _filter_candidate_prefixes(tracker.labelled(non_pivots), config)
    unmatched = candidates.filter("component != pivot.component").select(
        "shingle", F.struct("doc_id", "size", "rest", "component").alias("outsider")
    )
    if unmatched.count():
        is_canonical_pair = F.expr(
            "component = pivot.component OR doc_id > outsider.doc_id"
        )
        pairs = candidates.join(unmatched, "shingle").filter(
            is_candidate_pair("outsider") & is_canonical_pair
        )
        tracker.compare(pairs.selectExpr("doc_id AS a", "outsider.doc_id AS b"))


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each text's prefix: shingles that could be the rarest it shares with a near-duplicate.

    With shingles ordered rarest first, `rest` counts those from the current one onwards, giving an
    upper bound on the overlap.
    """
    schema = "doc_id long, size long, shingles array<long>"
    postings = map_rows(texts, config.list_shingles, schema).select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize_as_parquet(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("count"), "shingle"
    )
    remaining_count = F.row_number().over(frequency_window).cast("long")
    return materialize_as_parquet(
        postings.join(broadcast_if_small(shared_shingles), "shingle")
        .select("shingle", "doc_id", "size", remaining_count.alias("rest"))
        .filter(config.is_possible(F.col("rest"), F.col("size"), F.col("rest")))
    )


def _filter_candidate_prefixes(
    prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the prefix entries that could still connect two components.

    Each entry gets its shingle's `pivot`: the document with the fewest rarer shingles.
    """
    rarer_count = (F.col("size") - F.col("rest")).alias("rarer")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min(F.struct(rarer_count, "doc_id", "size", "rest", "component")).alias(
            "pivot"
        ),
        F.min("size").alias("least_size"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    mixed_shingles = broadcast_if_small(
        materialize_as_parquet(shingle_stats.filter("mixed").drop("mixed"))
    )
    can_match = config.is_possible(F.col("rest"), F.col("size"), F.col("least_size"))
    return materialize_as_parquet(
        prefixes.join(mixed_shingles, "shingle").filter(can_match).drop("least_size")
    )
