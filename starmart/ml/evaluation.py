"""Evaluation metrics for test predictions, computed for any number of models in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import roc

MODEL_KEY = ("run_id", "model_name")
SCORE_COLUMN = "purchase_probability"


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Drop rows with a null customer key and remove duplicates caused by retried writes."""
    return prediction_log.filter(F.col("sk_cliente").isNotNull()).distinct()


def auc(predictions: DataFrame, within: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute the exact ROC AUC and class counts per model."""
    return roc.exact_auc(predictions, within, SCORE_COLUMN)


def approximate_auc(predictions: DataFrame) -> DataFrame:
    """Estimate the ROC AUC per model from quantile sketches."""
    return roc.estimated_auc(predictions, MODEL_KEY, SCORE_COLUMN).withColumnRenamed(
        "row_count", "customers"
    )


def confusion_matrix(
    predictions: DataFrame, within: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute the confusion matrix and accuracy per model."""
    predicted = F.col("prediction") == 1
    actual = F.col("label") == 1
    return predictions.groupBy(*within).agg(
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        (F.count_if(predicted == actual) / F.count("*")).alias("accuracy"),
    )


def auc_and_accuracy(
    predictions: DataFrame, within: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute the ROC AUC and accuracy per model."""
    metrics = auc(predictions, within).join(
        confusion_matrix(predictions, within), list(within)
    )
    return metrics.select(*within, "auc", "accuracy")


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and F1 per model at thresholds of 1% to 99% and flag the best.

    Each prediction is binned once, by the highest threshold it exceeds. Cumulative sums over the
    100 bins then give the confusion matrix at every threshold.
    """
    nearest_percent = F.floor(F.col(SCORE_COLUMN) * 100 + 0.5)
    highest_exceeded = F.when(
        F.col(SCORE_COLUMN) > nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    score_bin = F.greatest(highest_exceeded, F.lit(0)).cast("int")
    counts = F.struct(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    bin_counts = (
        predictions.groupBy(*MODEL_KEY, score_bin.alias("step"))
        .agg(counts.alias("counts"))
        .groupBy(*MODEL_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "counts"))).alias(
                "histogram"
            )
        )
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(0), F.lit(99))))
        .withColumn("counts", F.try_element_at("histogram", "threshold_percent"))
        .select(*MODEL_KEY, "threshold_percent", "counts.*")
        .fillna(0, ["positives", "negatives"])
    )

    model_window = Window.partitionBy(*MODEL_KEY)
    above_threshold = model_window.orderBy("threshold_percent").rowsBetween(
        0, Window.unboundedFollowing
    )
    below_threshold = model_window.orderBy("threshold_percent").rowsBetween(
        Window.unboundedPreceding, -1
    )
    f1_numerator = 2 * F.col("true_positives")
    errors = F.col("false_positives") + F.col("false_negatives")
    rank_window = model_window.orderBy(F.desc("f1"), "threshold_percent")
    return (
        bin_counts.select(
            *MODEL_KEY,
            "threshold_percent",
            F.sum("positives").over(above_threshold).alias("true_positives"),
            F.sum("negatives").over(above_threshold).alias("false_positives"),
            F.sum("positives").over(below_threshold).alias("false_negatives"),
            F.sum("negatives").over(below_threshold).alias("true_negatives"),
        )
        .filter(F.col("threshold_percent") > 0)
        .withColumn(
            "f1",
            F.coalesce(F.try_divide(f1_numerator, f1_numerator + errors), F.lit(0.0)),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
