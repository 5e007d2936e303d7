"""Write the leaderboard and ground-truth labels for past training runs."""

from pyspark.sql import DataFrame

from starmart.ml import monitoring
from starmart.ml.evaluation import deduplicate_predictions
from starmart.sources.warehouse import Warehouse
from starmart.tables import FEEDBACK_LABELS, LEADERBOARD


def store_leaderboard(
    warehouse: Warehouse, prediction_log_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Rebuild the leaderboard from the full training log and return it."""
    warehouse.overwrite(
        LEADERBOARD,
        monitoring.leaderboard(deduplicate_predictions(prediction_log_df), runs_df),
    )
    return warehouse.read(LEADERBOARD)


def store_feedback_labels(
    warehouse: Warehouse,
    prediction_log_df: DataFrame,
    runs_df: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Overwrite the ground-truth labels for the given runs only and return the full table."""
    warehouse.overwrite_partitions(
        FEEDBACK_LABELS, monitoring.feedback_labels(prediction_log_df, runs_df, lines)
    )
    return warehouse.read(FEEDBACK_LABELS)
