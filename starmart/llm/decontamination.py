"""Detect exact and fuzzy matches of benchmark items in training documents using seed-and-extend.

1. Scan documents for the items' word n-grams, using a bit filter of bounded size.
2. Compute each n-gram's document frequency over the corpus and select the rare ones as seeds.
   Longer runs of an item's words are always seeds, regardless of document frequency.
3. Join documents to items on the seeds to locate candidate passages.
4. Verify each candidate with a word-level Smith-Waterman alignment against the item.

Matching ignores case, punctuation and whitespace.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import (
    hash_ngrams,
    tokenize_words,
    sorted_distinct,
    hash_words,
)
from starmart.llm.tasks import select_id_and_text, map_rows, sanitize_text
from starmart.operators.narrowing import broadcast_if_small, with_keys, exclude_keys
from starmart.sources.scratch import materialize_as_parquet

MATCH, MISMATCH, GAP = 2, -1, -1

# Filter size in 64-bit words per n-gram, capped at 32 MB. A more saturated filter passes more
# false positives to the join.
_FILTER_WORDS_PER_NGRAM = 16
_MAX_FILTER_WORDS = 1 << 22


class Alignment(NamedTuple):
    """The best local alignment's score and its word span [`start`, `end`) in the passage."""

    score: int
    start: int
    end: int


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for selecting seeds and accepting matches.

    An n-gram of `seed_words` words is rare if it occurs in at most `rare_share` of all documents.
    The rarest `seed_quantile` of an item's n-grams always qualify, so a widely copied item is not
    missed. A candidate document must contain `min_seeds` of an item's seeds, or all of them if
    there are fewer. A single run of `min_words` consecutive words also suffices, regardless of its
    frequency, so a widely copied excerpt is not missed either.

    A match must reach `min_similarity` of the exact-match score, or the score of `enough_words`
    consecutive words. The threshold is never below the score of `min_words` consecutive words, or
    of the whole item if it is shorter.
    """

    seed_words: int = 3
    rare_share: float = 0.001
    seed_quantile: float = 0.8
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def required_score(self, n_item_words: int) -> float:
        required_words = min(self.min_similarity * n_item_words, self.enough_words)
        return MATCH * max(required_words, min(self.min_words, n_item_words))

    def ngrams_and_runs(self, text: str) -> Iterator[tuple[bool, np.ndarray]]:
        """Yield `(is_run, hashes)` for the text's n-grams, then for its runs, in text order."""
        word_hashes = hash_words(tokenize_words(text))
        yield False, hash_ngrams(word_hashes, self.seed_words).view(np.int64)
        yield True, hash_ngrams(word_hashes, max(self.min_words, self.seed_words)).view(
            np.int64
        )

    def list_ngrams(self, item_key: int, text: str) -> Iterator[tuple]:
        for is_run, ngrams in self.ngrams_and_runs(text):
            yield item_key, is_run, sorted_distinct(ngrams)

    def extend(
        self,
        doc_id: int,
        item_key: int,
        first_pos: int,
        last_pos: int,
        text: str,
        item_text: str,
    ) -> Iterator[tuple]:
        """Align an item with the passage around its seed hits, words `first_pos` to `last_pos`."""
        item_words = hash_words(tokenize_words(item_text))
        # Beyond this distance, the gap penalty would exceed the item's maximum score.
        margin = len(item_words) * (1 + MATCH // -GAP)
        offset = max(first_pos - margin, 0)
        score, start, end = align(
            item_words, hash_words(tokenize_words(text)[offset : last_pos + margin])
        )
        if score >= self.required_score(len(item_words)):
            yield doc_id, item_key, score, score / (
                MATCH * len(item_words)
            ), offset + start, offset + end


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, the best alignment's `score`, `similarity` (the
    score as a fraction of an exact match's) and the span [`word_start`, `word_end`) in the
    document. Ties go to the first alignment. Null texts, texts or items shorter than a seed, and
    documents without an id never match. Duplicate rows are reported once and extra columns are
    ignored. The result is empty if either input is empty. Long texts are not truncated.
    """
    texts = select_id_and_text(documents)
    # Key items by content hash so that duplicates are aligned only once.
    benchmark_items = benchmark.select(
        "item_id", sanitize_text("text").alias("item_text")
    )
    benchmark_items = materialize_as_parquet(
        benchmark_items.withColumn("item", F.xxhash64("item_text")).distinct()
    )
    unique_items = benchmark_items.select("item", "item_text").distinct()
    ngram_lists = map_rows(
        unique_items, config.list_ngrams, "item long, is_run boolean, list array<long>"
    )
    item_ngrams = materialize_as_parquet(
        ngram_lists.select("item", "is_run", F.explode("list").alias("ngram"))
    )
    hits = _find_ngram_hits(texts, item_ngrams, config)
    seeds = _select_seeds(item_ngrams, hits, texts.count(), config)
    candidate_passages = materialize_as_parquet(
        hits.join(broadcast_if_small(seeds), "ngram")
        .groupBy("doc_id", "item")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.count("*").alias("held"),
            F.min("needed").alias("needed"),
        )
        .filter("held >= needed")
    )
    candidate_pairs = (
        candidate_passages.join(materialize_as_parquet(unique_items), "item")
        .join(with_keys(texts, candidate_passages.select("doc_id")), "doc_id")
        .select("doc_id", "item", "first", "last", "text", "item_text")
    )
    schema = "doc_id long, item long, score int, similarity double, word_start int, word_end int"
    return (
        map_rows(candidate_pairs, config.extend, schema)
        .join(benchmark_items.select("item", "item_id"), "item")
        .select("doc_id", "item_id", "score", "similarity", "word_start", "word_end")
        .distinct()
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all other rows unchanged."""
    contaminated_ids = materialize_as_parquet(
        find_contamination(documents, benchmark, config).select("doc_id")
    )
    return exclude_keys(documents, contaminated_ids).to(documents.schema)


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align two word sequences with Smith-Waterman, using memory linear in the passage length."""
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the alignment matrix's maximum score and the row and column where it first occurs."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, the dependency on the left cell reduces to a running maximum.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        col_index = int(row.argmax())
        if row[col_index] > best[0]:
            best = (int(row[col_index]), row_index, col_index)
    return best


def _find_ngram_hits(
    texts: DataFrame, item_ngrams: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each document's n-grams that pass the bit filter, with `first` and `last` position."""
    bit_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_ngrams)
    )

    def find_ngrams(doc_id: int, text: str) -> Iterator[tuple]:
        hits = []
        for _, ngrams in config.ngrams_and_runs(text):
            filter_words = bit_filter.value[(ngrams >> 6) & (len(bit_filter.value) - 1)]
            positions = np.flatnonzero((filter_words >> (ngrams & 63)) & 1)
            hits += zip(ngrams[positions].tolist(), positions.tolist())
        first_positions = dict(reversed(hits))
        return (
            (doc_id, ngram, first_positions[ngram], last_pos)
            for ngram, last_pos in dict(hits).items()
        )

    return materialize_as_parquet(
        map_rows(texts, find_ngrams, "doc_id long, ngram long, first int, last int")
    )


def _build_bit_filter(item_ngrams: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter as an array of 64-bit words with a power-of-two length.

    The low six bits of an n-gram's hash select the bit, and the next bits select the word.
    """
    size = min(
        1 << (_FILTER_WORDS_PER_NGRAM * item_ngrams.count()).bit_length(),
        _MAX_FILTER_WORDS,
    )
    nonzero_words = (
        item_ngrams.groupBy(F.shiftright("ngram", 6).bitwiseAND(size - 1).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(ngram & 63)))").alias("bits"))
        .toArrow()
    )
    bit_filter = np.zeros(size, np.int64)
    bit_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bit_filter


def _select_seeds(
    item_ngrams: DataFrame,
    hits: DataFrame,
    n_documents: int,
    config: ContaminationConfig,
) -> DataFrame:
    """Return each item's rare n-grams and all its runs, with the minimum hit count as `needed`."""
    item_window = Window.partitionBy("item")
    is_rare = (F.col("count") <= config.rare_share * n_documents) | (
        F.percent_rank().over(item_window.orderBy("count")) <= config.seed_quantile
    )
    min_hits = F.least(F.count("*").over(item_window), F.lit(config.min_seeds))
    run_seeds = item_ngrams.filter("is_run").select(
        "item", "ngram", F.lit(1).alias("needed")
    )
    return materialize_as_parquet(
        item_ngrams.filter("NOT is_run")
        .join(hits.groupBy("ngram").count(), "ngram", "left")
        .fillna(0, ["count"])
        .withColumn("rare", is_rare)
        .filter("rare")
        .select("item", "ngram", min_hits.alias("needed"))
        .union(run_seeds)
    )
