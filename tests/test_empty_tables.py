"""On empty input tables, reports are empty or all zero, and training raises MissingLabelError."""

import pytest

from starmart.ml.inputs import MissingLabelError
from starmart.queries.catalog import QUERIES
from tests.parallel import run_for_selected_tests

FIXED_ROW_COUNTS = {
    "csv_to_star_refresh": 7,
    "withdrawn_exports_rollback": 9,
    "business_report_pack": 15,
    "expectation_report": 13,
    "key_constraint_report": 4,
    "bronze_column_profile": 10,
    "label_distribution": 4,
    "new_customer_recommendations": 2,
}

QUERIES_REQUIRING_BOTH_LABELS = {
    "train_logistic",
    "train_random_forest",
    "train_gbt",
    "feature_importance",
    "model_roundtrip",
    "propensity_training_job",
    "propensity_scoring_job",
    "propensity_train_and_score",
    "rescore_after_ingest",
    "forward_propensity_model",
}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_data):
    return run_for_selected_tests(
        request,
        lambda name: QUERIES[name].run(spark, empty_data).drop("label").collect(),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(empty_results, name):
    if name in QUERIES_REQUIRING_BOTH_LABELS:
        with pytest.raises(MissingLabelError):
            empty_results[name].result()
    else:
        rows = empty_results[name].result()
        assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
        assert not any(
            value for row in rows for value in row if not isinstance(value, str)
        )
