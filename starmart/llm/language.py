"""Language identification using sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character 1- to 4-grams. Weights are fitted
with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them exactly
zero. Probabilities are then calibrated by temperature scaling on a held-out set
(Guo et al., 2017).
"""

import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import (
    parse_arrow_schema,
    map_text,
    sanitize_text,
    to_record_batch,
)
from starmart.llm.training_data import document_frequencies, deterministic_uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_FEATURE_BITS = 18
_DIMENSION = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_MULTIPLIER = np.uint32(0x9E3779B1)
# Excerpt lengths in words. A few n-grams separate full texts, so excerpts help train the rest.
_EXCERPT_WORDS = (1, 2, 3, 6, 15)
_MIXED_LANGUAGE_WORDS = 150
_CALIBRATION_MODULUS = 5
_MODEL_SCHEMA = "temperature double, places binary, weights binary"


class Example(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with its learning-rate schedule and elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit softmax weights with online updates and return one row per feature."""
        linear_accum = np.zeros((num_features, num_classes), np.float32)
        squared_grad_sum = np.zeros((num_features, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z = linear_accum.take(features, axis=0)
                n = squared_grad_sum.take(features, axis=0)
                weights = self._weights(z, n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                updated_n = n + gradient**2
                sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
                linear_accum[features] = z + gradient - sigma * weights
                squared_grad_sum[features] = updated_n
        return self._weights(linear_accum, squared_grad_sum)

    def _weights(
        self, linear_accum: np.ndarray, squared_grad_sum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.clip(linear_accum, -self.l1, self.l1) - linear_accum
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Uses 1 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language of the full text and its calibrated probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, counts = ngram_counts(text)
        logits = _tf_idf(counts, self.idf[features]) @ self.weights.take(
            features, axis=0
        )
        probabilities = softmax(logits.astype(np.float64) / self.temperature)
        best_index = probabilities.argmax()
        return self.languages[best_index], float(probabilities[best_index])


def train(
    labelled_docs: DataFrame, max_texts: int = 3_000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on rows with `doc_id`, `text` and `lang`.

    Inverse document frequencies are computed over all valid rows. The weights and temperature are
    fitted on a stratified sample of at most `max_texts` rows, with an equal quota per language;
    `doc_id` is used only for sampling. Rows with a null `lang` or no letters are dropped. If no
    rows remain, the model always predicts `und`.
    """
    valid_docs = labelled_docs.select(
        "doc_id", sanitize_text("text").alias("text"), "lang"
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    language_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if not language_counts:
        return LanguageModel((), np.empty(0), np.empty((0, 0)), 1.0)

    frequencies = document_frequencies(
        valid_docs, lambda text: ngram_counts(text)[0], _DIMENSION
    )
    idf = (np.log((1 + sum(language_counts.values())) / (1 + frequencies)) + 1).astype(
        np.float32
    )
    languages = tuple(language_counts)
    schema = parse_arrow_schema(_MODEL_SCHEMA)

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_set, calibration_set = _build_examples(batches, languages, idf)
        weights = optimiser.fit(training_set, _DIMENSION, len(languages))
        logits = np.array(
            [example.values @ weights[example.features] for example in calibration_set]
        )
        temperature = fit_temperature(
            logits, np.array([example.label for example in calibration_set])
        )
        nonzero_indices = np.flatnonzero(weights)
        sparse_weights = (
            nonzero_indices.astype("<i4").tobytes(),
            weights.flat[nonzero_indices].astype("<f4").tobytes(),
        )
        yield to_record_batch([(temperature, *sparse_weights)], schema)

    # Fit the bounded sample in a single task and collect only the non-zero weights to the driver.
    (model_row,) = (
        _sample_texts(valid_docs, language_counts, max_texts)
        .mapInArrow(fit_sample, _MODEL_SCHEMA)
        .collect()
    )
    weights = np.zeros((_DIMENSION, len(languages)), np.float32)
    weights.flat[np.frombuffer(model_row.places, "<i4")] = np.frombuffer(
        model_row.weights, "<f4"
    )
    return LanguageModel(languages, idf, weights, model_row.temperature)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, overwriting existing columns with those names.

    Only `text` is read, without truncation. Text that is null, empty or has no letters is labelled
    `und` with score 0. Ties between languages are broken alphabetically.
    """
    prediction = _predict_language(documents, model)
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return unmodified rows classified as a known language with probability >= `min_score`."""
    prediction = _predict_language(documents, model)
    return documents.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed character n-grams of the lowercased words and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word_char = _build_word_character_mask()[code_points]
    keep_mask = is_word_char.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_word_char[:-1]
    code_points = np.where(is_word_char, code_points, np.uint32(ord(" ")))[keep_mask]
    hashes = [code_points * _MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[offset:]) * _MULTIPLIER
        )
    return np.unique(np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature in [1/8, 8] that minimises log loss, or 1 if there are no examples."""
    if not len(labels):
        return 1.0

    def log_loss(temperature: float) -> float:
        true_class_probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(true_class_probs, 1e-30)).mean()

    return float(min(np.geomspace(1 / 8, 8, 129), key=log_loss))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    return map_text(
        documents.sparkSession, "text", model.identify, "lang string, score double"
    )


@cache
def _build_word_character_mask() -> np.ndarray:
    """Build a boolean mask of the code points that are letters or combining marks."""
    categories = map(unicodedata.category, map(chr, range(0x110000)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf
    return values / np.sqrt(values @ values)


def _sample_texts(
    documents: DataFrame, language_counts: dict[str, int], max_texts: int
) -> DataFrame:
    quota = max_texts / len(language_counts)
    sample_fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in language_counts.items()
            for x in (lang, quota / count)
        )
    )
    sample_key = (
        deterministic_uniform("language") / sample_fractions[F.col("lang")]
    ).alias("chance")
    sampled_docs = documents.select(sample_key, "lang", "text").filter("chance < 1")
    return sampled_docs.orderBy(sampled_docs.columns).limit(max_texts).coalesce(1)


def _augment_text(text: str, other_language_text: str) -> Iterator[str]:
    """Yield the full text, excerpts, and a variant with a shorter passage in another language."""
    rng = np.random.default_rng(zlib.crc32(text.encode()))

    def sample_excerpt(words: list[str], length: int) -> str:
        start = rng.integers(max(len(words) - length, 0) + 1)
        return " ".join(words[start : start + length])

    source_words = text.split()
    yield text
    yield from (sample_excerpt(source_words, length) for length in _EXCERPT_WORDS)
    length = min(len(source_words), _MIXED_LANGUAGE_WORDS)
    yield f"{sample_excerpt(source_words, length)} {sample_excerpt(other_language_text.split(), int(length * rng.uniform(0.3, 0.9)))}"


def _build_examples(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...], idf: np.ndarray
) -> tuple[list[Example], list[Example]]:
    """Build training and calibration sets, keeping each text and its variants in the same split."""
    label_counts = [0] * len(languages)
    latest_text_by_lang: dict[str, str] = {}
    training_set, calibration_set = [], []
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            label = languages.index(lang)
            label_counts[label] += 1
            split = (
                training_set
                if label_counts[label] % _CALIBRATION_MODULUS
                else calibration_set
            )
            latest_text_by_lang.pop(lang, None)
            other_language_text = next(reversed(latest_text_by_lang.values()), "")
            latest_text_by_lang[lang] = text
            for features, counts in map(
                ngram_counts, _augment_text(text, other_language_text)
            ):
                split.append(Example(features, _tf_idf(counts, idf[features]), label))
    return training_set, calibration_set
