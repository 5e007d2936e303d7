"""Test language identification: held-out accuracy, sparsity, calibration and edge cases."""

import numpy as np
import pytest

from starmart.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)

LANGUAGE_NAMES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, LANGUAGE_NAMES[n % 3]), LANGUAGE_NAMES[n % 3])
        for n in range(300)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1000, None, "ghost"),
        (1001, "42", "ghost"),
    ]
    return language.train(create_documents_df(spark, rows, "lang"), max_texts=150)


def test_identifies_short_and_long_unseen_texts(model):
    assert model.languages == ("east", "north", "south")
    for length in (2, 200):
        examples = [
            (generate_text(f"new {n}", length, lang), lang)
            for n in range(40)
            for lang in LANGUAGE_NAMES
        ]
        assert (
            np.mean([model.identify(text)[0] == lang for text, lang in examples])
            >= 0.98
        )


def test_uses_full_text_and_ignores_case_and_punctuation(model):
    text = f"{generate_text(1, 30, 'north')} {generate_text(2, 3000, 'south')}"
    assert model.identify(text)[0] == "south"
    assert model.identify(text.upper().replace(" ", "!! ")) == model.identify(text)


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    examples = [
        language.Example(
            np.array([n % 2, rng.integers(2, 200)]), np.ones(2, np.float32), n % 2
        )
        for n in range(400)
    ]
    sparse, dense = (language.Ftrl(l1=l1).fit(examples, 200, 2) for l1 in (1.0, 0.0))
    assert sparse[0, 0] > 0 > sparse[1, 0]
    assert not sparse[2:].any() and np.count_nonzero(dense[2:]) > 200


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_and_filters_edge_case_rows(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    predictions = language.identify(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(901, 0), (902, 0), (903, 0), (904, 0)}

    filtered_df = language.filter_by_language_score(docs_df, model, min_score=0.9)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        x.doc_id for x in predictions if x.score >= 0.9
    }


def test_handles_invalid_utf8(spark, model):
    invalid_utf8_df = spark.sql(
        "SELECT concat('thinger stowck ', string(X'FF')) AS text"
    )
    assert language.identify(invalid_utf8_df, model).first().lang_pred == "north"


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [], "lang")
    empty_model = language.train(empty_df)
    assert empty_model.identify("thinger") == ("und", 0.0)
    assert language.identify(empty_df, empty_model).collect() == []


def test_trains_on_single_example(spark):
    model = language.train(
        create_documents_df(spark, [(1, "thinger", "north")], "lang")
    )
    assert model.identify("anything") == ("north", 1.0)
