"""Tests for held-out classifier performance and label leakage on the sample corpus."""

import zlib

import pandas as pd
import pytest

from starmart.llm import queries
from tests.compare import brute_force_auc


def in_fold(pdf, fold, num_folds):
    return pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds == fold
    )


@pytest.fixture(scope="module")
def truth(medium_data):
    return {
        name: pd.read_parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    }


@pytest.fixture(scope="module")
def misleading_data(tmp_path_factory, truth):
    """Write the sample tables with all held-out labels corrupted to detect label leakage."""
    data_dir = tmp_path_factory.mktemp("misleading")
    documents = truth["documents"].copy()
    labels = truth["labels"].copy()
    documents.loc[in_fold(documents, 2, 4), "lang"] = "false"
    labels.loc[in_fold(labels, 0, 5), "toxic"] ^= 1
    documents.to_parquet(data_dir / "documents.parquet")
    labels.to_parquet(data_dir / "labels.parquet")
    return str(data_dir)


def test_held_out_language_accuracy(spark, truth, misleading_data):
    predictions = (
        queries.document_languages(spark, misleading_data)
        .toPandas()
        .merge(truth["documents"])
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(truth["documents"])
        and (predictions.held_out == in_fold(predictions, 2, 4)).all()
    )
    assert "false" not in set(predictions.lang_pred)
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_held_out_toxicity_auc_and_accuracy(spark, truth, misleading_data):
    predictions = queries.toxicity_scores(spark, misleading_data).toPandas()
    held_out = predictions[predictions.held_out].merge(truth["labels"])
    assert (
        len(predictions) == len(truth["documents"])
        and (predictions.held_out == in_fold(predictions, 0, 5)).all()
    )
    assert brute_force_auc(held_out.toxic, held_out.score) >= 0.8
    assert (held_out.predicted == held_out.toxic).mean() >= 0.9
