"""Test near-duplicate detection against brute force, plus sketches and connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import near_duplicates
from starmart.llm.components import connected_components
from starmart.llm.sketching import compute_similarity_sketch
from tests.llm.corpus import (
    NO_COALESCE_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_duplicate_groups(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(shingle_sets, edges)
    return Counter(
        (n, len(shingles(text)), roots.get(n), n == roots.get(n)) for n, text in rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    base, passage, chain_words, boundary_words = map(
        words, range(4), [150, 64, 400, 44]
    )
    texts = [generate_text(f"alone {n}", 50) for n in range(20)] + [
        generate_text("copied", 50)
    ] * 60
    # Edited copies above and below the similarity threshold.
    texts += [
        " ".join(x if rng.random() > 0.025 else f"e{n}" for x in base)
        for n in range(60)
    ]
    # Texts dominated by a common passage: they share LSH buckets, but only some meet the threshold.
    texts += [
        " ".join(passage + words(f"own {n}", rng.randint(7, 30))) for n in range(80)
    ]
    # A transitive chain of near-duplicates whose first and last texts do not overlap.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Boundary cases: exactly 30 of 40 shingles shared (at the threshold), and 29 of 40.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    texts += ["One  Two", "one\ttwo\n", "É", "é", "a b", "a b"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_duplicate_groups_match_brute_force(spark, rows):
    actual = near_duplicates.find_duplicate_groups(
        create_documents_df(spark, rows)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_duplicate_groups(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, generate_text(1, 90)),
            (1, generate_text(1, 91)),
            (3, None),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {1, 3, *dict(EDGE_CASE_ROWS)}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.drop_near_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(200):
        elements = rng.integers(2**64, size=size, dtype=np.uint64)
        full_sketch, subset_sketch = (
            compute_similarity_sketch(x, 128)
            for x in (elements, elements[: size * 3 // 4])
        )
        assert subset_sketch.max() < 2**64 - 1
        estimates.append((full_sketch == subset_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_union_sketch_equals_elementwise_min_of_sketches():
    elements = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    sketches = [compute_similarity_sketch(x, 64) for x in (elements[:1], elements[1:])]
    assert (np.minimum(*sketches) == compute_similarity_sketch(elements, 64)).all()


def test_connected_components_of_chains_and_stars_across_partitions(spark, settings):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 900)
    edges = [*pairwise(nodes[:120]), *((node, nodes[120]) for node in nodes[120:500])]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(250)]
    table = pa.table(dict(zip("ab", zip(*edges))))
    with settings(NO_COALESCE_CONF):
        actual = connected_components(
            spark.createDataFrame(table).repartition(5)
        ).collect()
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(actual) == sorted(expected)
