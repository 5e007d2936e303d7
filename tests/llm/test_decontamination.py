"""Test detection of synthetic benchmark leaks, and alignment against reference Smith-Waterman."""

import numpy as np
import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import GAP, MATCH, MISMATCH, align
from starmart.llm.hashing import tokenize_words
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text, words

BOILERPLATE_PHRASE = "which of the following is true"
BENCHMARK_ITEMS = {n: words(f"item {n}", 40) for n in range(7)}


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        substitution_score = MATCH if item[i] == passage[j] else MISMATCH
        gap_score = max(scores[i, j + 1], scores[i + 1, j]) + GAP
        scores[i + 1, j + 1] = max(0, scores[i, j] + substitution_score, gap_score)
    return scores.max()


def test_alignment_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(5, size=rng.integers(size)) for size in (12, 30))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_tokenizer_normalizes_case_punctuation_and_unicode():
    assert tokenize_words("Café, CAFÉ_x2!") == ["café".encode()] * 2 + [b"x2"]
    assert tokenize_words("“Ｗide”—漢字") == [b"wide", "漢".encode(), "字".encode()]


def test_detects_and_drops_only_contaminated_documents(spark):
    def make_document(seed, passage, prefix_length=100):
        return f"{generate_text(f'before {seed}', prefix_length)} {' '.join(passage)} {generate_text(seed, 50)}"

    leaks = {
        0: make_document(0, BENCHMARK_ITEMS[0]),
        1: make_document(1, [f"{word.upper()},\n" for word in BENCHMARK_ITEMS[1]]),
        2: make_document(
            2,
            [
                "changed" if i % 5 == 4 else word
                for i, word in enumerate(BENCHMARK_ITEMS[2])
            ],
        ),
        3: make_document(
            3,
            [
                x if i % 9 else f"{x} added"
                for i, x in enumerate(BENCHMARK_ITEMS[3])
                if i % 7
            ],
        ),
        4: make_document(4, BENCHMARK_ITEMS[4][10:25]),
        5: make_document(5, BENCHMARK_ITEMS[5], prefix_length=30_000),
    }
    repeated_leaks = [
        (n, make_document(n, BENCHMARK_ITEMS[6])) for n in range(100, 150)
    ]
    clean_rows = [(n, make_document(n, [BOILERPLATE_PHRASE])) for n in range(200, 280)]
    clean_rows += [
        (300, make_document(300, BENCHMARK_ITEMS[0][:6])),
        (301, make_document(301, sorted(BENCHMARK_ITEMS[0]))),
    ]
    docs_df = create_documents_df(
        spark,
        [*leaks.items(), (0, leaks[0]), *repeated_leaks, *clean_rows, *EDGE_CASE_ROWS],
    )
    items = [(n, " ".join(item)) for n, item in BENCHMARK_ITEMS.items()]
    items += [items[1], (None, items[1][1]), (20, None), (21, ""), (22, "word")]
    items += [(23, f"{BOILERPLATE_PHRASE} {generate_text('question', 20)}")]

    actual = decontamination.find_contamination(
        docs_df, create_benchmark_df(spark, items)
    ).collect()
    expected = (
        [(n, n) for n in leaks] + [(1, None)] + [(n, 6) for n, _ in repeated_leaks]
    )
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert (5, 5, 80, 1.0, 30_000, 30_040) in actual

    clean_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, items)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        clean_rows + EDGE_CASE_ROWS, key=str
    )


def test_detects_frequent_excerpts_of_long_items(spark):
    items = [words(f"long item {n}", 300) for n in range(4)]
    items[2][100:113] = ["again"] * 13
    edited = [*items[3][50:58], "changed", *items[3][59:65]]
    excerpts = [items[0][:13], items[1][-13:], items[2][100:113], edited, items[0][:12]]
    texts = [
        (n, f"{generate_text(n, 20, 'south')} {' '.join(excerpts[n % 5])}")
        for n in range(250)
    ]
    # Rare seed matches far from the excerpt must not shift the alignment away from it.
    distant_seed_words = [
        *items[0][200:204],
        *words("between", 2000, "south"),
        *excerpts[0],
    ]
    docs_df = create_documents_df(spark, [*texts, (250, " ".join(distant_seed_words))])
    benchmark_df = create_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )

    actual = decontamination.find_contamination(docs_df, benchmark_df).collect()
    expected = [(n, n % 5, 20) for n in range(250) if n % 5 < 4] + [(250, 0, 2004)]
    assert len(actual) == len(expected)
    assert (
        sorted((row.doc_id, row.item_id, row.word_start) for row in actual) == expected
    )


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_input_returns_no_rows(spark, empty):
    sample_rows = [(1, generate_text(1, 30))]
    docs, items = ([], sample_rows) if empty == "documents" else (sample_rows, [])
    matches_df = decontamination.find_contamination(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert matches_df.collect() == []
