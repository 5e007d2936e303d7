"""Training jobs: compare the classifiers, register the best model and log each run."""

import logging
import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.jobs.refresh import load_star
from starmart.ml import classifiers
from starmart.ml.inputs import (
    ALL_FEATURES,
    TrainingSet,
    double_cast_exprs,
    fit_scaling,
    prepare_training_set,
    scaled_columns,
)
from starmart.ml.registry import (
    FORWARD_MODEL,
    INPUT_SCALING,
    PROPENSITY_MODEL,
    ModelRegistry,
)
from starmart.operators.frames import create_literal_df, union_all
from starmart.plans import history
from starmart.plans.features import activity_label, features_without_name
from starmart.sources.warehouse import Warehouse
from starmart.tables import (
    FEEDBACK_LABELS,
    HOLDOUT_PREDICTIONS,
    RUN_METRICS,
    TRAINING_RUNS,
)

log = logging.getLogger(__name__)

MAX_LOGGED_FEATURE_NAMES = 10


@dataclass(frozen=True)
class TrainingRun:
    run_id: int
    data: TrainingSet
    winner: classifiers.CandidateModel
    model_version: int


def build_labelled_features(warehouse: Warehouse) -> DataFrame:
    """Build the features (without customer names) and activity label from the star schema."""
    return features_without_name(load_star(warehouse)).select("*", activity_label())


def train(
    warehouse: Warehouse, feature_cols: Sequence[str] = ALL_FEATURES
) -> TrainingRun:
    """Train the propensity model on the stored star schema.

    The label (active or at risk) is derived from two of the model's own features, so a high score
    only means that a customer looks active now. Use `train_forward` to predict future purchases.
    """
    return train_and_register(
        warehouse, build_labelled_features(warehouse), feature_cols
    )


def train_forward(warehouse: Warehouse, lines: DataFrame) -> TrainingRun:
    """Train a separately registered model, labelled by actual purchases in the last 60 days."""
    return train_and_register(
        warehouse, history.label_at_latest_cutoff(lines), ALL_FEATURES, FORWARD_MODEL
    )


def train_on_feedback(
    warehouse: Warehouse, runs: DataFrame, lines: DataFrame
) -> TrainingRun:
    """Retrain the forward model on the stored outcomes of the customers scored in `runs`.

    The latest labelled run is the test set. Runs whose outcomes were known by then form the
    training set.
    """
    examples = history.feedback_examples(warehouse.read(FEEDBACK_LABELS), runs, lines)
    return train_and_register(warehouse, examples, ALL_FEATURES, FORWARD_MODEL)


def train_and_register(
    warehouse: Warehouse,
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    model_name: str = PROPENSITY_MODEL,
) -> TrainingRun:
    """Execute a logged training run and register its best model as a new version of `model_name`.

    Earlier runs and versions are retained. If a split is missing a class or any write fails, the
    run is logged as failed and the latest version is unchanged.
    """
    registry = ModelRegistry(warehouse, model_name)
    with _logged_run(warehouse, registry, len(feature_cols)) as run_id:
        training_set = prepare_training_set(labelled_df, feature_cols)
        comparison = classifiers.compare(training_set)
        best = comparison.winner
        run = TrainingRun(run_id, training_set, best, registry.save(best.model))
        _log_results(warehouse, registry, run, comparison)
    registry.release(run.model_version, best.name)
    log.info(
        "Run %d: %s is now version %d of %s",
        run_id,
        best.name,
        run.model_version,
        model_name,
    )
    return run


def fit_and_register_scaler(warehouse: Warehouse, labelled_df: DataFrame) -> DataFrame:
    """Fit a scaler on all features, register it separately and return the scaled features.

    The saved pipeline stages also record the feature order. Nothing is saved for empty input.
    """
    if labelled_df.isEmpty():
        return labelled_df.selectExpr(
            "sk_cliente", *double_cast_exprs(ALL_FEATURES), "label"
        )
    scaler = fit_scaling(labelled_df, ALL_FEATURES)
    ModelRegistry(warehouse, INPUT_SCALING).register(scaler, "standard_scaler")
    return scaled_columns(scaler, labelled_df)


def register_and_verify(
    registry: ModelRegistry, training_set: TrainingSet, classifier_names: Sequence[str]
) -> DataFrame:
    """Fit classifiers, register them in order and score all rows before and after reloading."""
    spark = training_set.rows.sparkSession
    fitted_models = run_concurrently(
        spark,
        [partial(classifiers.fit, name, training_set) for name in classifier_names],
    )
    versions = [
        registry.register(model, name)
        for model, name in zip(fitted_models, classifier_names)
    ]
    loaded_models = run_concurrently(
        spark, [partial(registry.load, version) for version in versions]
    )
    latest_version = registry.latest()

    def add_probability(
        model: PipelineModel, df: DataFrame, output_col: str
    ) -> DataFrame:
        predictions = classifiers.predict(model, df).drop("prediction")
        return predictions.withColumnRenamed("purchase_probability", output_col)

    return union_all(
        add_probability(
            loaded.model,
            add_probability(model, training_set.rows, "probability_fitted"),
            "probability_loaded",
        ).select(
            F.lit(loaded.number).alias("model_version"),
            "sk_cliente",
            F.lit(loaded.classifier).alias("model_name"),
            F.lit(loaded.number == latest_version).alias("is_latest"),
            "probability_fitted",
            "probability_loaded",
        )
        for model, loaded in zip(fitted_models, loaded_models)
    )


@contextmanager
def _logged_run(
    warehouse: Warehouse, registry: ModelRegistry, n_features: int
) -> Iterator[int]:
    """Yield a new run id, then append the run and its final status to the run log on exit."""
    started_at = datetime.now(timezone.utc)
    run_record = {
        "run_id": secrets.randbits(63),
        "run_name": f"{registry.name} {started_at:%Y-%m-%d %H:%M:%S}",
        "started_at": started_at,
        "run_status": "FAILED",
        "n_features": n_features,
    }
    try:
        yield run_record["run_id"]
        run_record["run_status"] = "FINISHED"
    finally:
        run_df = create_literal_df(warehouse.spark, TRAINING_RUNS.columns, [run_record])
        warehouse.append(registry.log(TRAINING_RUNS), run_df)


def _log_results(
    warehouse: Warehouse,
    registry: ModelRegistry,
    run: TrainingRun,
    comparison: classifiers.ModelComparison,
) -> None:
    metrics = [
        _build_metrics_row(run, candidate) for candidate in comparison.candidates
    ]
    outputs = {
        RUN_METRICS: create_literal_df(warehouse.spark, RUN_METRICS.columns, metrics),
        HOLDOUT_PREDICTIONS: comparison.holdout.withColumn(
            "run_id", F.lit(run.run_id).cast("bigint")
        ),
    }
    writes = [
        partial(warehouse.append, registry.log(table), outputs[table])
        for table in outputs
    ]
    run_concurrently(warehouse.spark, writes)


def _build_metrics_row(
    run: TrainingRun, candidate: classifiers.CandidateModel
) -> dict[str, object]:
    is_best = candidate is run.winner
    return {
        "run_id": run.run_id,
        "model_name": candidate.name,
        "auc": candidate.auc,
        "accuracy": candidate.accuracy,
        "is_best": is_best,
        "n_features": len(run.data.inputs),
        "feature_names": ",".join(run.data.inputs[:MAX_LOGGED_FEATURE_NAMES]),
        "customers": sum(run.data.counts.values()),
        "test_rows": run.data.size("test"),
        "model_version": run.model_version if is_best else None,
    }
