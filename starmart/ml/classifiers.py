"""Training, scoring and model selection for the three candidate classifiers."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.ml.evaluation import auc_and_accuracy
from starmart.ml.inputs import SEED, TrainingSet
from starmart.operators.frames import create_literal_df, union_all
from starmart.sources.scratch import materialize

# Ordered by complexity, so ties in model selection go to the simpler model.
CLASSIFIERS = {
    "logistic_regression": partial(LogisticRegression, maxIter=10),
    "random_forest": partial(
        RandomForestClassifier, numTrees=10, maxDepth=5, seed=SEED
    ),
    "gbt": partial(GBTClassifier, maxIter=10, maxDepth=5, seed=SEED),
}

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class CandidateModel:
    """A fitted classifier and its test set metrics."""

    name: str
    model: PipelineModel
    auc: float
    accuracy: float


@dataclass(frozen=True)
class ModelComparison:
    """All candidate models and their test set predictions."""

    candidates: list[CandidateModel]
    holdout: DataFrame

    @property
    def winner(self) -> CandidateModel:
        return max(self.candidates, key=lambda candidate: candidate.auc)


def fit(name: str, data: TrainingSet) -> PipelineModel:
    """Fit a classifier on the training split. The returned pipeline takes unscaled features."""
    return _fit_scaled(name, data, _train_vectors(data))


def fit_vectors(name: str, vectors: DataFrame) -> Model:
    """Fit a classifier on rows that have a `features` vector and a `label`."""
    model = CLASSIFIERS[name]().fit(vectors)
    # The training summary references the session and would be serialized with every scoring task.
    # In Spark 4.1 that fails once anything in the session has used an `Observation`.
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(vectors.sparkSession._jvm.scala.Option.empty())
    return model


def predict(
    model: PipelineModel, df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `purchase_probability`, and a `prediction` of 1.0 where it is above the threshold."""
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(
        *df.columns,
        (probability > threshold).cast("double").alias("prediction"),
        probability.alias("purchase_probability"),
    )


def compare(data: TrainingSet) -> ModelComparison:
    """Fit all classifiers concurrently and evaluate them together on the test split."""
    # Cache the vectors to avoid repeating assembly and scaling on every training pass.
    vectors = _train_vectors(data).persist()
    fit_tasks = [partial(_fit_scaled, name, data, vectors) for name in CLASSIFIERS]
    try:
        models = dict(
            zip(CLASSIFIERS, run_concurrently(data.rows.sparkSession, fit_tasks))
        )
    finally:
        vectors.unpersist()
    predictions = union_all(
        predict(model, data.part("test")).withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )
    holdout = materialize(predictions.drop("split", *data.inputs))
    metrics = {
        row.model_name: row
        for row in auc_and_accuracy(holdout, ["model_name"]).collect()
    }
    candidates = [
        CandidateModel(name, model, metrics[name].auc, metrics[name].accuracy)
        for name, model in models.items()
    ]
    return ModelComparison(candidates, holdout)


def feature_importance(data: TrainingSet) -> DataFrame:
    """Fit a random forest and return each feature's impurity-based importance and rank."""
    importances = (
        fit("random_forest", data).stages[-1].featureImportances.toArray().tolist()
    )
    ranked_indices = sorted(range(len(importances)), key=lambda i: -importances[i])
    schema = {
        "feature_name": "string",
        "input_position": "int",
        "importance": "double",
        "importance_rank": "int",
    }
    rows = [
        dict(zip(schema, (data.inputs[i], i + 1, importances[i], rank)))
        for rank, i in enumerate(ranked_indices, start=1)
    ]
    return create_literal_df(data.rows.sparkSession, schema, rows)


def _train_vectors(data: TrainingSet) -> DataFrame:
    return data.scaling.transform(data.part("train")).select("features", "label")


def _fit_scaled(name: str, data: TrainingSet, vectors: DataFrame) -> PipelineModel:
    return PipelineModel([*data.scaling.stages, fit_vectors(name, vectors)])
