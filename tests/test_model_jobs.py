"""Tests for training, the model registry, scoring and their supporting tables."""

from datetime import date
from pathlib import Path

import pytest

from starmart import tables
from starmart.jobs import feedback, refresh, scoring, training
from starmart.jobs.customers import store_snapshots
from starmart.ml.classifiers import CLASSIFIERS
from starmart.ml.inputs import ALL_FEATURES, CORE_FEATURES, MissingLabelError
from starmart.ml.registry import FORWARD_MODEL, ModelNotFoundError, ModelRegistry
from starmart.plans.silver import to_silver
from starmart.queries import incremental, inputs, models
from starmart.queries.sql import LABEL
from starmart.sources.dataset import Dataset
from tests.compare import assert_rows_equal, brute_force_auc, run_sql
from tests.failures import stopped_at
from tests.samples import create_df, make_sale


@pytest.fixture(scope="module")
def trained(spark, medium_data):
    """Return a warehouse after running the training job, then the deployed train-and-score job."""
    warehouse = inputs.gold_warehouse(spark, medium_data)
    training.train(warehouse)
    scoring.train_and_score(warehouse)
    return warehouse


def read_log(warehouse, table):
    return warehouse.read(ModelRegistry(warehouse).log(table))


def assert_good_scores(scores_df, least_auc):
    scores_pdf = scores_df.toPandas()
    unambiguous_pdf = scores_pdf[scores_pdf.purchase_probability != 0.5]
    assert scores_pdf.sk_cliente.is_unique and scores_pdf.notna().all(axis=None)
    assert (
        unambiguous_pdf.prediction == (unambiguous_pdf.purchase_probability > 0.5)
    ).all()
    assert (
        scores_pdf.purchase_probability == scores_pdf.purchase_probability.round(4)
    ).all()
    assert (
        brute_force_auc(scores_pdf.label, scores_pdf.purchase_probability) >= least_auc
    )


def test_each_run_logs_metrics_and_best_model(trained):
    runs = read_log(trained, tables.TRAINING_RUNS).orderBy("started_at").collect()
    metrics_pdf = (
        read_log(trained, tables.RUN_METRICS)
        .toPandas()
        .set_index(["run_id", "model_name"])
    )
    holdout_pdf = read_log(trained, tables.HOLDOUT_PREDICTIONS).toPandas()
    registry = ModelRegistry(trained)

    assert [run.run_status for run in runs] == ["FINISHED", "FINISHED"]
    assert [run.n_features for run in runs] == [15, 11]
    for version, (run, feature_names) in enumerate(
        zip(runs, [ALL_FEATURES, CORE_FEATURES]), start=1
    ):
        run_metrics = metrics_pdf.loc[run.run_id].loc[list(CLASSIFIERS)]
        registered = registry.load(version)
        assert (
            list(run_metrics.index[run_metrics.is_best])
            == [run_metrics.auc.idxmax()]
            == [registered.classifier]
        )
        assert set(run_metrics.feature_names) == {",".join(feature_names[:10])}
        assert registered.model.stages[0].getInputCols() == list(feature_names)
        for name, test_pdf in holdout_pdf[holdout_pdf.run_id == run.run_id].groupby(
            "model_name"
        ):
            auc = brute_force_auc(test_pdf.label, test_pdf.purchase_probability)
            assert run_metrics.auc[name] == pytest.approx(auc) and auc >= 0.9
            assert run_metrics.accuracy[name] == pytest.approx(
                (test_pdf.prediction == test_pdf.label).mean()
            )
            assert run_metrics.test_rows[name] == len(test_pdf)


def test_leaderboard_from_run_logs_matches_registry(trained):
    log_dfs = read_log(trained, tables.HOLDOUT_PREDICTIONS), read_log(
        trained, tables.TRAINING_RUNS
    )
    feedback.store_leaderboard(trained, *log_dfs)
    leaderboard = feedback.store_leaderboard(trained, *log_dfs).collect()
    current = [
        (row.model_name, row.n_features) for row in leaderboard if row.is_current
    ]
    assert len(leaderboard) == 6 and current == [
        (ModelRegistry(trained).load().classifier, 11)
    ]


def test_scoring_is_deterministic_and_overwrites_existing_table(spark, trained):
    initial_scores = trained.read(tables.SCORES).toArrow()
    spark.range(3).write.mode("overwrite").parquet(trained.path(tables.SCORES))
    assert_good_scores(scoring.score(trained), least_auc=0.95)
    assert_rows_equal(spark.read.parquet(trained.path(tables.SCORES)), initial_scores)
    assert initial_scores.num_rows == trained.read(tables.DIM_CUSTOMER).count()


def test_incomplete_model_version_is_not_loaded_or_reused(trained, warehouse):
    registry = ModelRegistry(warehouse)
    model = ModelRegistry(trained).load().model
    Path(registry.folder, "version_1", "model").mkdir(parents=True)
    with pytest.raises(ModelNotFoundError, match="run the training job first"):
        scoring.score(warehouse)
    assert registry.register(model, "gbt") == registry.latest() == 2
    with pytest.raises(ModelNotFoundError):
        registry.load(1)


def test_single_class_training_fails_without_registering_model(spark, warehouse):
    sales = [make_sale(cliente=f"N{i}, P") for i in range(30)]
    refresh.refresh_gold(warehouse, to_silver(create_df(spark, tables.BRONZE, sales)))
    with pytest.raises(MissingLabelError):
        training.train(warehouse)
    assert ModelRegistry(warehouse).versions() == {}
    assert read_log(warehouse, tables.TRAINING_RUNS).select("run_status").collect() == [
        ("FAILED",)
    ]


def test_model_is_not_registered_when_metrics_write_fails(trained, warehouse):
    registry = ModelRegistry(warehouse)
    registry.register(ModelRegistry(trained).load().model, "gbt")
    with stopped_at("append", registry.log(tables.RUN_METRICS), after=False):
        training.train_and_register(
            warehouse, training.build_labelled_features(trained), CORE_FEATURES
        )
    assert registry.latest() == 1
    assert read_log(warehouse, tables.TRAINING_RUNS).select("run_status").collect() == [
        ("FAILED",)
    ]


def test_forward_scores_are_written_to_separate_table(trained):
    files = trained.files.glob(trained.path(tables.SCORES, "*"))
    forward_registry = ModelRegistry(trained, FORWARD_MODEL)
    forward_registry.register(ModelRegistry(trained).load().model, "gbt")
    assert scoring.score(trained, forward_registry.load()).columns == list(
        tables.FORWARD_SCORES.columns
    )
    assert trained.files.glob(trained.path(tables.SCORES, "*")) == files


def test_model_roundtrip_preserves_scores(spark, odd_data):
    scores_pdf = models.model_roundtrip(spark, odd_data).toPandas()
    row_counts = (
        scores_pdf.groupby(["model_version", "model_name", "is_latest"])
        .size()
        .to_dict()
    )
    customer_count = scores_pdf.sk_cliente.nunique()
    assert row_counts == {
        (1, "logistic_regression", False): customer_count,
        (2, "gbt", True): customer_count,
    }
    assert (scores_pdf.probability_fitted == scores_pdf.probability_loaded).all()


def test_rescoring_covers_existing_and_new_customers(spark, medium_data):
    scores_df = models.rescore_after_ingest(spark, medium_data)
    expected = run_sql(
        f"""SELECT sk_cliente, nome_completo, {LABEL} AS label, merge_state = 'inserted' AS is_new
            FROM ({incremental.CUSTOMER_FEATURES_UPSERT_SQL})""",
        medium_data,
    )
    assert_rows_equal(scores_df.select(expected.column_names), expected)
    assert_good_scores(scores_df, least_auc=0.9)


def test_feedback_overwrites_only_selected_run(spark, warehouse, odd_data):
    dataset = Dataset(spark, odd_data)
    lines_df = inputs.sale_lines(spark, odd_data)
    predictions_df = dataset.holdout_predictions()
    runs_df = dataset.training_runs()
    initial_labels = feedback.store_feedback_labels(
        warehouse, predictions_df, runs_df, lines_df
    ).toArrow()
    rerun_df = feedback.store_feedback_labels(
        warehouse, predictions_df, runs_df.where("run_id = 5"), lines_df
    )
    assert set(initial_labels["run_id"].to_pylist()) == {5, 7}
    assert_rows_equal(rerun_df, initial_labels)


def test_snapshot_rebuild_overwrites_only_its_partition(spark, warehouse, odd_data):
    lines_df = inputs.sale_lines(spark, odd_data)
    table_dir = Path(warehouse.path(tables.FEATURE_SNAPSHOTS))
    backfill = store_snapshots(warehouse, lines_df).toArrow()
    initial_files = set(table_dir.rglob("*.parquet"))

    assert_rows_equal(
        store_snapshots(warehouse, lines_df, only=date(2024, 3, 31)), backfill
    )
    changed_files = initial_files ^ set(table_dir.rglob("*.parquet"))
    assert {path.parent.name for path in changed_files} == {"snapshot_date=2024-03-31"}
