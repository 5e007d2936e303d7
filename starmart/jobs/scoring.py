"""Batch-score all customers with a registered model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.csv_fields import CsvFormat
from starmart.jobs import refresh, training
from starmart.ml.classifiers import DEFAULT_THRESHOLD, predict
from starmart.ml.inputs import CORE_FEATURES
from starmart.ml.registry import FORWARD_MODEL, ModelRegistry, ModelVersion
from starmart.plans.reports import TOP_N
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.tables import DIM_CUSTOMER, FORWARD_SCORES, SCORES

log = logging.getLogger(__name__)

PROBABILITY_PLACES = 4


def score(
    warehouse: Warehouse,
    model_version: ModelVersion | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rebuild features from the star schema and overwrite the score table, without retraining.

    `model_version` defaults to the latest propensity model; `ModelNotFoundError` is raised if none
    exists. Scores from the forward model are written to a separate table.
    """
    model_version = model_version or ModelRegistry(warehouse).load()
    return _publish_scores(
        warehouse, model_version, training.build_labelled_features(warehouse), threshold
    )


def train_and_score(warehouse: Warehouse) -> DataFrame:
    """Run the production job: train on the core features, reload the registered model and score."""
    run = training.train(warehouse, CORE_FEATURES)
    model_version = ModelRegistry(warehouse).load(run.model_version)
    scores_df = _publish_scores(
        warehouse, model_version, run.data.rows, DEFAULT_THRESHOLD
    )
    return scores_df.withColumn("model_name", F.lit(model_version.classifier))


def rescore(
    warehouse: Warehouse, landing_dir: str, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Ingest new files, refresh the star schema and score. `is_new` flags newly added customers."""
    model_version = ModelRegistry(warehouse).load()
    existing_df = materialize(
        warehouse.read(DIM_CUSTOMER).selectExpr("sk_cliente", "false AS is_new")
    )
    refresh.run(warehouse, landing_dir, csv=csv)
    return (
        score(warehouse, model_version)
        .join(existing_df, "sk_cliente", "left")
        .fillna({"is_new": True})
    )


def round_probability(predictions_df: DataFrame) -> DataFrame:
    rounded = F.round("purchase_probability", PROBABILITY_PLACES)
    return predictions_df.withColumn("purchase_probability", rounded)


def _publish_scores(
    warehouse: Warehouse,
    model_version: ModelVersion,
    features_df: DataFrame,
    threshold: float,
) -> DataFrame:
    predictions_df = round_probability(
        predict(model_version.model, features_df, threshold)
    )
    enriched_df = predictions_df.join(warehouse.read(DIM_CUSTOMER), "sk_cliente")
    table = FORWARD_SCORES if model_version.name == FORWARD_MODEL else SCORES
    warehouse.overwrite(table, enriched_df.selectExpr(*table.columns))

    scores_df = warehouse.read(table)
    log.info(
        "Scored %d customers with version %d", scores_df.count(), model_version.number
    )
    for row in scores_df.orderBy(F.desc("purchase_probability"), "sk_cliente").take(
        TOP_N
    ):
        log.info("Likely buyer: %s, %.4f", row.nome_completo, row.purchase_probability)
    return scores_df
