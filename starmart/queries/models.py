"""Training, registration and scoring for the purchase-propensity models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import feedback, refresh, scoring, training
from starmart.ml import backtest, classifiers, profiling
from starmart.ml import inputs as model_inputs
from starmart.ml.registry import ModelRegistry
from starmart.operators.frames import create_literal_df
from starmart.plans import features, history
from starmart.queries.inputs import (
    empty_warehouse,
    gold_warehouse,
    history_warehouse,
    sale_lines,
    run_with_landing_folder,
)
from starmart.queries.sql import FEATURES_CTES, LABEL, LINES_CTES
from starmart.sources.dataset import Dataset
from starmart.tables import RUN_METRICS


def scaled_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and register a scaler for the 15 model features, and return the scaled features."""
    return training.fit_and_register_scaler(
        empty_warehouse(spark), _load_labelled_features(spark, data_dir)
    )


_SCALED_INPUTS = ", ".join(
    f"coalesce(f.{name} / nullif(stddev_samp(f.{name}) OVER (), 0), 0) AS {name}"
    for name in model_inputs.ALL_FEATURES
)

SCALED_MODEL_INPUTS_SQL = f"""
WITH {LINES_CTES}, {FEATURES_CTES}
SELECT sk_cliente, {_SCALED_INPUTS}, label FROM (SELECT *, {LABEL} AS label FROM features) f"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to a reproducible random 80/20 train/test split."""
    labels_df = features.activity_labels(sale_lines(spark, data_dir))
    return model_inputs.with_split(labels_df.select("sk_cliente", "label"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by split and label to check class balance before training."""
    return model_inputs.label_distribution(train_test_split(spark, data_dir))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression, and score train and test customers."""
    return _fit_and_predict(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest, and score train and test customers."""
    return _fit_and_predict(spark, data_dir, "random_forest")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient-boosted trees, and score train and test customers."""
    return _fit_and_predict(spark, data_dir, "gbt")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 model features by random forest feature importance."""
    return classifiers.feature_importance(_build_training_set(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two models, and score with each before saving and after reloading."""
    registry = ModelRegistry(empty_warehouse(spark))
    training_set = _build_training_set(spark, data_dir)
    return training.register_and_verify(
        registry, training_set, ["logistic_regression", "gbt"]
    )


def propensity_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate three classifiers on the gold tables, log the run and register the best."""
    warehouse = gold_warehouse(spark, data_dir)
    training.train(warehouse)
    metrics_df = warehouse.read(ModelRegistry(warehouse).log(RUN_METRICS))
    return metrics_df.drop("run_id", "feature_names", "model_version")


def propensity_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, then load the latest registered model and score every customer."""
    warehouse = gold_warehouse(spark, data_dir)
    training.train(warehouse)
    return scoring.score(warehouse)


def propensity_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deployed job: train on 11 features, register and reload the model, then score."""
    return scoring.train_and_score(gold_warehouse(spark, data_dir))


def rescore_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical sales, then ingest the pending exports and rescore customers."""
    warehouse = history_warehouse(spark, data_dir)
    refresh.catch_up(warehouse)
    _, landing_dir = run_with_landing_folder(
        spark, data_dir, lambda: training.train(warehouse)
    )
    return scoring.rescore(warehouse, landing_dir)


def forward_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict who buys in the next 60 days, using a forward-looking label to avoid leakage."""
    run = training.train_forward(empty_warehouse(spark), sale_lines(spark, data_dir))
    scored_df = scoring.round_probability(
        classifiers.predict(run.winner.model, run.data.rows)
    )
    model_name_col = F.lit(run.winner.name).alias("model_name")
    return scored_df.select(
        "sk_cliente", "split", "label", model_name_col, "purchase_probability"
    )


_FEEDBACK_COLUMNS = {
    "run_id": "bigint",
    "sk_cliente": "string",
    "split": "string",
    "label": "int",
    "total_purchases": "bigint",
    "recency_days": "int",
    "model_name": "string",
    "purchase_probability": "double",
}


def feedback_retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on scored customers' actual purchases, and test on the latest labelled run.

    Return an empty DataFrame unless both splits contain positive and negative labels.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = empty_warehouse(spark)
    runs_df = dataset.training_runs()
    lines_df = sale_lines(spark, data_dir)
    feedback.store_feedback_labels(
        warehouse, dataset.holdout_predictions(), runs_df, lines_df
    )
    try:
        run = training.train_on_feedback(warehouse, runs_df, lines_df)
    except model_inputs.MissingLabelError:
        return create_literal_df(spark, _FEEDBACK_COLUMNS, [])
    scored_df = scoring.round_probability(
        classifiers.predict(run.winner.model, run.data.rows)
    )
    return scored_df.withColumn("model_name", F.lit(run.winner.name)).select(
        *(F.col(name).cast(data_type) for name, data_type in _FEEDBACK_COLUMNS.items())
    )


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest at each quarter end, training on prior data and testing on subsequent purchases."""
    return backtest.quarterly_backtest(sale_lines(spark, data_dir))


def purchase_driver_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression coefficients relating each customer feature to future purchases."""
    return profiling.feature_coefficients(
        history.label_at_latest_cutoff(sale_lines(spark, data_dir))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue (RFM)."""
    return profiling.segments(
        features.recency_frequency_revenue(sale_lines(spark, data_dir))
    )


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = features.features_from_lines(sale_lines(spark, data_dir))
    return features_df.select("*", features.activity_label())


def _build_training_set(spark: SparkSession, data_dir: str) -> model_inputs.TrainingSet:
    return model_inputs.prepare_training_set(
        _load_labelled_features(spark, data_dir), required=["train"]
    )


def _fit_and_predict(spark: SparkSession, data_dir: str, classifier: str) -> DataFrame:
    training_set = _build_training_set(spark, data_dir)
    scored_df = classifiers.predict(
        classifiers.fit(classifier, training_set), training_set.rows
    )
    return scored_df.select(
        "sk_cliente", "split", "label", "prediction", "purchase_probability"
    )
