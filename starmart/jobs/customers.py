"""Write customer feature snapshots and product recommendations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import history, recommendations
from starmart.sources.warehouse import Warehouse
from starmart.tables import FEATURE_SNAPSHOTS, RECOMMENDATIONS


def store_snapshots(
    warehouse: Warehouse, lines: DataFrame, only: date | None = None
) -> DataFrame:
    """Backfill quarterly feature snapshots, or overwrite the one dated `only`; return the table."""
    snapshots_df = history.quarterly_snapshots(lines)
    if only is not None:
        snapshots_df = snapshots_df.filter(F.col("snapshot_date") == only)
    warehouse.overwrite_partitions(FEATURE_SNAPSHOTS, snapshots_df)
    return warehouse.read(FEATURE_SNAPSHOTS)


def run_recommendation_experiment(
    warehouse: Warehouse, history_df: DataFrame, recent_df: DataFrame
) -> DataFrame:
    """Write recommendations for new customers in `recent_df` and compare treatment with control."""
    warehouse.overwrite(
        RECOMMENDATIONS, recommendations.recommend(history_df, recent_df)
    )
    return recommendations.compare_arms(warehouse.read(RECOMMENDATIONS), recent_df)
