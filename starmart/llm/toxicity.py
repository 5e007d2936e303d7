"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation labels some texts as toxic and leaves the rest, a mixture of both classes, unlabelled.
Given the class prior (the toxic fraction of that mixture), the negative-class risk can be estimated
as the risk on unlabelled text minus the prior times the risk on positives. A flexible model drives
this estimate below zero by overfitting the positives, so training switches to gradient ascent on
it whenever it is negative. This is the non-negative risk estimator of Kiryo et al. (2017).

The classifier is linear in the presence of hashed words and stems, and in text length. In a long
text a word must recur to get its full value, since such a text contains most words once by chance.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hashing import mix64, tokenize_words, sorted_distinct, hash_words
from starmart.llm.tasks import (
    flatten_list_column,
    select_id_and_text,
    map_rows,
    map_text,
)
from starmart.llm.training_data import document_frequencies, deterministic_uniform
from starmart.operators.narrowing import with_keys, exclude_keys
from starmart.sources.scratch import materialize_as_parquet

_FEATURE_BITS = 20
_DIMENSION = 1 << _FEATURE_BITS
_STEM_BYTES = (4, 6)
_STEM_SHIFTS = np.array([[64 - 8 * length] for length in _STEM_BYTES], np.uint64)
# Minimum log-likelihood ratio for selecting a feature that is overrepresented in positives.
_MIN_EVIDENCE = 3.0
# A feature's value saturates at one occurrence per this many words.
_FULL_AT_ONE_IN = 1000
_TYPICAL_DISTINCT_WORDS = 200
_LOGISTIC_SHARE = 0.1


@dataclass(frozen=True)
class SparseSample:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.size)

    def mean_gradient(self, grads: np.ndarray, num_features: int) -> np.ndarray:
        """Compute the gradient of the mean loss, given its derivative at each text's margin."""
        return (
            np.bincount(self.columns, grads[self.rows] * self.values, num_features)
            / self.size
        )


def negative_class_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative at each margin, assuming a non-toxic label.

    Sigmoid loss approximates the error rate and is robust to mislabelled positives, but alone it
    can saturate on a whole category of toxic text. A small logistic term keeps the gradient from
    vanishing on misclassified examples.
    """
    probs = _sigmoid(margins)
    losses = probs + _LOGISTIC_SHARE * np.logaddexp(0, margins)
    return losses, probs * (1 - probs + _LOGISTIC_SHARE)


@dataclass(frozen=True)
class NonNegativePu:
    """Minimises the non-negative PU risk with Adam. L2 is scaled by 1 / sqrt(positive count)."""

    steps: int = 400
    learning_rate: float = 0.1
    l2: float = 1e-3

    def fit(
        self,
        positive: SparseSample,
        unlabelled: SparseSample,
        prior: float,
        num_features: int,
    ) -> np.ndarray:
        weights, mean, variance = np.zeros((3, num_features))
        penalty = self.l2 / np.sqrt(positive.size)
        for step in range(1, self.steps + 1):
            gradient = (
                compute_risk_gradient(weights, positive, unlabelled, prior)
                + penalty * weights
            )
            mean += 0.1 * (gradient - mean)
            variance += 0.001 * (gradient**2 - variance)
            denominator = np.sqrt(variance / (1 - 0.999**step)) + 1e-4
            weights -= self.learning_rate * mean / (1 - 0.9**step) / denominator
        return weights


def compute_risk_gradient(
    weights: np.ndarray, positive: SparseSample, unlabelled: SparseSample, prior: float
) -> np.ndarray:
    """Compute the gradient of the prior-corrected risk.

    If the estimated negative-class risk is below zero, return that term's negated gradient instead.
    """
    margins = positive.margins(weights)
    num_features = len(weights)
    (positive_losses, positive_grads), (unlabelled_losses, unlabelled_grads) = (
        negative_class_loss(margins),
        negative_class_loss(unlabelled.margins(weights)),
    )
    negative_risk_grad = unlabelled.mean_gradient(unlabelled_grads, num_features)
    negative_risk_grad -= prior * positive.mean_gradient(positive_grads, num_features)
    if (
        unlabelled_losses.sum() / unlabelled.size
        < prior * positive_losses.sum() / positive.size
    ):
        return -negative_risk_grad
    return negative_risk_grad - prior * positive.mean_gradient(
        negative_class_loss(-margins)[1], num_features
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with weights for the sorted hashed `features`, then text length and bias."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: str) -> float:
        word_counts = Counter(tokenize_words(text))
        if not word_counts or not len(self.features):
            return 0.0
        indices, values = _extract_sparse_features(word_counts, self.features)
        return float(_sigmoid(self.weights[indices] @ values))


def train(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_positive: int = 10_000,
    max_unlabelled: int = 50_000,
    optimiser: NonNegativePu = NonNegativePu(),
) -> ToxicityModel:
    """Train on confirmed toxic rows and on unlabelled rows, of which a fraction `prior` is toxic.

    Both inputs need `doc_id` (used only for sampling) and `text`. All discriminative features are
    selected, using document frequencies over all texts after exact deduplication. Weights are fit
    on at most `max_positive` and `max_unlabelled` rows, including duplicates, as `prior` does. If
    either input is empty or no feature is selected, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be a share from 0 to 1")
    positive_df = materialize_as_parquet(select_id_and_text(positive_df))
    unlabelled_df = select_id_and_text(unlabelled_df)
    num_positive = positive_df.count()
    num_unlabelled = unlabelled_df.count()
    if not num_positive or not num_unlabelled:
        return ToxicityModel(np.empty(0, np.int64), np.zeros(2))

    observed, num_distinct_positive = _count_document_frequencies(
        positive_df, num_positive
    )
    background, num_distinct_unlabelled = _count_document_frequencies(
        unlabelled_df, num_unlabelled
    )
    expected = num_distinct_positive * (background + 1) / (num_distinct_unlabelled + 1)
    features = _select_informative_features(observed, expected, prior)
    positive = _collect_sample(positive_df, num_positive, max_positive, features)
    unlabelled = _collect_sample(
        unlabelled_df, num_unlabelled, max_unlabelled, features
    )
    return ToxicityModel(
        features, optimiser.fit(positive, unlabelled, prior, len(features) + 2)
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` (0 to 1) and `predicted` (1 if score >= 0.5) columns.

    Only `text` is read, without truncation. Text that is null or has no words scores 0. Identical
    texts get identical scores, and empty input yields no rows.
    """
    scores = map_text(documents.sparkSession, "text", model.score, "double")
    return documents.withColumns(
        {"score": scores, "predicted": (scores >= 0.5).cast("int")}
    )


def text_features(text: str) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's words and their stems."""
    return sorted_distinct(_hash_words_and_stems(set(tokenize_words(text))).ravel())


def _hash_words_and_stems(words: Collection[bytes]) -> np.ndarray:
    """Return a matrix with one column per word, holding its hash and its byte-prefix hashes."""
    prefixes = np.array(list(words), "S8").view("<u8")
    stems = mix64((prefixes << _STEM_SHIFTS) + _STEM_SHIFTS)
    return (
        np.vstack([hash_words(words), stems]) >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _count_document_frequencies(
    texts_df: DataFrame, num_rows: int
) -> tuple[np.ndarray, int]:
    """Return document frequencies over the deduplicated texts, and the distinct text count."""
    hashed_df = texts_df.select(F.xxhash64("text").alias("digest"), "text")
    duplicates_df = materialize_as_parquet(
        hashed_df.groupBy("digest").count().filter("count > 1")
    )
    num_duplicates = duplicates_df.agg(F.sum(F.col("count") - 1)).first()[0] or 0
    # Shuffle only the texts that have duplicates.
    keys_df = duplicates_df.select("digest")
    deduped_df = exclude_keys(hashed_df, keys_df).union(
        with_keys(hashed_df, keys_df).distinct()
    )
    return (
        document_frequencies(deduped_df, text_features, _DIMENSION),
        num_rows - num_duplicates,
    )


def _select_informative_features(
    observed: np.ndarray, expected: np.ndarray, prior: float
) -> np.ndarray:
    """Select features that at least double the odds of toxicity and meet `_MIN_EVIDENCE`."""
    candidates = np.flatnonzero(observed * (1 + prior) > 2 * expected)
    obs_counts = observed[candidates]
    exp_counts = expected[candidates]
    log_likelihood_ratio = obs_counts * np.log(obs_counts / exp_counts) - (
        obs_counts - exp_counts
    )
    return candidates[log_likelihood_ratio >= _MIN_EVIDENCE]


def _extract_sparse_features(
    word_counts: Counter[bytes], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's non-zero features."""
    hashes = _hash_words_and_stems(word_counts)
    is_selected = np.isin(hashes, features, kind="table")
    term_freqs = np.broadcast_to(
        np.fromiter(word_counts.values(), float), hashes.shape
    )[is_selected]
    counts = np.bincount(np.searchsorted(features, hashes[is_selected]), term_freqs)
    indices = np.flatnonzero(counts)
    values = np.minimum(
        counts[indices] * _FULL_AT_ONE_IN / max(word_counts.total(), 1), 1
    )
    length = np.log1p(min(len(word_counts), _FULL_AT_ONE_IN) / _TYPICAL_DISTINCT_WORDS)
    return np.append(indices, [len(features), len(features) + 1]), np.append(
        values, [length, 1]
    )


def _collect_sample(
    texts_df: DataFrame, num_rows: int, limit: int, features: np.ndarray
) -> SparseSample:
    def extract_features(sample_key: float, text: str) -> Iterator[tuple]:
        yield sample_key, *_extract_sparse_features(
            Counter(tokenize_words(text)), features
        )

    keyed_df = texts_df.select(
        deterministic_uniform("toxicity").alias("chance"), "text"
    )
    schema_ddl = "chance double, columns array<long>, values array<double>"
    table = (
        map_rows(
            keyed_df.filter(F.col("chance") < limit / num_rows),
            extract_features,
            schema_ddl,
        )
        .orderBy("chance")
        .limit(limit)
        .toArrow()
    )
    columns, lengths = flatten_list_column(table["columns"])
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return SparseSample(
        rows, columns, flatten_list_column(table["values"])[0], max(len(lengths), 1)
    )
