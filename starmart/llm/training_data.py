"""Training data helpers for the text classifiers: corpus-wide counts and bounded sampling."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import ship_library


def document_frequencies(
    texts_df: DataFrame,
    extract_features: Callable[[str], np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Count the texts containing each hashed feature, collecting at most `num_features` totals.

    `extract_features` returns the distinct feature indices of a single `text` value.
    """
    ship_library(texts_df.sparkSession)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[extract_features(text.as_py())] += 1
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"feature": indices, "texts": counts[indices]})

    totals = (
        texts_df.select("text")
        .mapInArrow(count_features, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(num_features, np.int64)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def deterministic_uniform(salt: str) -> Column:
    """Hash `doc_id` to a uniform value in [0, 1), so sampling is independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.lit(1 << 52)) / (1 << 52)
