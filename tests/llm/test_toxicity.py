"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

import random

import numpy as np
import pytest

from starmart.llm import toxicity
from starmart.llm.toxicity import (
    SparseSample,
    negative_class_loss,
    compute_risk_gradient,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, words

INSULTS = ["blarg", "fnord", "grumph", "snivvel", "zorp"]


def text(doc_id):
    """Generate deterministic text that is toxic when `doc_id` is a multiple of five."""
    rng = random.Random(doc_id)
    insults = rng.choices(INSULTS, k=rng.randint(1, 3)) if doc_id % 5 == 0 else []
    return " ".join(words(f"text {doc_id}", rng.choice([10, 60, 400])) + insults)


@pytest.fixture(scope="module")
def model(spark):
    df = create_documents_df(spark, [(n, text(n)) for n in range(1000)])
    return toxicity.train(
        df.filter("doc_id % 15 = 0"), df, prior=0.2, max_unlabelled=800
    )


def test_classifies_unseen_texts_with_few_labelled_positives(model):
    is_correct = [
        (model.score(text(n)) >= 0.5) == (n % 5 == 0) for n in range(2000, 2500)
    ]
    assert np.mean(is_correct) >= 0.98


@pytest.mark.parametrize(
    ("weights", "is_corrected"), [([0.3, 0.2], False), ([3.0, -3.0], True)]
)
def test_non_negative_risk_gradient_matches_finite_differences(weights, is_corrected):
    positive = SparseSample(np.arange(2), np.array([0, 0]), np.ones(2), 2)
    unlabelled = SparseSample(np.arange(5), np.array([0, 1, 1, 1, 1]), np.ones(5), 5)

    def objective(w):
        margins = positive.margins(w), unlabelled.margins(w)
        loss_on_positive, loss_on_unlabelled = (
            negative_class_loss(x)[0].mean() for x in margins
        )
        negative_risk = loss_on_unlabelled - 0.5 * loss_on_positive
        assert (negative_risk < 0) == is_corrected
        return (
            -negative_risk
            if is_corrected
            else 0.5 * negative_class_loss(-margins[0])[0].mean() + negative_risk
        )

    weights = np.array(weights)
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(2)
    ]
    gradient = compute_risk_gradient(weights, positive, unlabelled, 0.5)
    assert gradient == pytest.approx(numerical_gradient, rel=1e-4)


def test_duplicate_positives_do_not_degrade_accuracy_in_another_language(spark):
    duplicate_text = " ".join([*words("copied", 300, "south"), "zorp"])
    rows = [(n, text(n)) for n in range(1000)] + [
        (n, duplicate_text) for n in range(1000, 1400)
    ]
    df = create_documents_df(spark, rows)
    model = toxicity.train(
        df.filter("doc_id % 5 = 0 OR doc_id >= 1000"), df, prior=600 / 1400
    )
    is_correct = [
        (model.score(text(n)) >= 0.5) == (n % 5 == 0) for n in range(2000, 2500)
    ]
    assert np.mean(is_correct) >= 0.98


@pytest.mark.parametrize("ending", ["", " reply {}"], ids=["exact", "near"])
def test_long_duplicate_positives_do_not_displace_insult_features(spark, ending):
    duplicate_template = " ".join([*words("copied", 3000, "south"), "zorp"]) + ending
    rows = [
        (n, text(n) if n < 1000 else duplicate_template.format(n)) for n in range(1150)
    ]
    df = create_documents_df(spark, rows)
    model = toxicity.train(
        df.filter("doc_id % 5 = 0 OR doc_id >= 1000"), df, prior=350 / 1150
    )
    is_correct = [
        (model.score(text(n)) >= 0.5) == (n % 5 == 0) for n in range(2000, 2500)
    ]
    assert np.mean(is_correct) >= 0.98
    assert np.isin(toxicity.text_features(" ".join(INSULTS)), model.features).all()


def test_feature_selection_ignores_duplicates(spark, model):
    df = create_documents_df(
        spark, [(n, text(n if n < 1000 else 15)) for n in range(1300)]
    )
    retrained_model = toxicity.train(
        df.filter("doc_id % 15 = 0 OR doc_id >= 1000"), df, prior=0.2
    )
    assert retrained_model.features.tolist() == model.features.tolist()


def test_scores_edge_case_rows(spark, model):
    scored = toxicity.score(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "You BLARG, zorp!")]), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert [row.doc_id for row in scored if row.predicted] == [1]


def test_scores_zero_without_labelled_positives(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = toxicity.train(
        empty_df, create_documents_df(spark, EDGE_CASE_ROWS), prior=0.1
    )
    assert untrained_model.score("blarg") == 0
    assert toxicity.score(empty_df, untrained_model).collect() == []
