"""Backtest quarterly model retraining on historical sales."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.ml.classifiers import fit_vectors, predict
from starmart.ml.inputs import ALL_FEATURES, double_cast_exprs
from starmart.operators.frames import create_literal_df, union_all
from starmart.operators.roc import exact_auc
from starmart.plans.history import HORIZON_DAYS, epoch_day_to_date, label_at_cutoffs
from starmart.sources.scratch import materialize_partitioned

BACKTEST_COLUMNS = {
    "cutoff_date": "date",
    "train_rows": "bigint",
    "train_positives": "bigint",
    "test_rows": "bigint",
    "test_positives": "bigint",
    "baseline_auc": "double",
    "auc": "double",
}


def quarterly_backtest(lines: DataFrame) -> DataFrame:
    """Train on the labels available at each quarter end and evaluate on subsequent purchases.

    The training cutoff is HORIZON_DAYS before the quarter end, so its labels were complete at
    training time. `baseline_auc` is the AUC of ranking by recency alone. Quarters are skipped
    if the training or test set is missing a class.
    """
    spark = lines.sparkSession
    quarter_ends = _testable_quarter_ends(lines)
    if not quarter_ends:
        return create_literal_df(spark, BACKTEST_COLUMNS, [])

    labelled = label_at_cutoffs(
        lines, quarter_ends + [day - HORIZON_DAYS for day in quarter_ends]
    )
    columns = [
        "label",
        *double_cast_exprs(ALL_FEATURES),
        "unix_date(cutoff_date) AS cutoff",
    ]
    snapshots = materialize_partitioned(labelled.selectExpr(*columns), "cutoff")
    counts = snapshots.groupBy("cutoff").agg(F.count("*"), F.sum("label")).collect()
    sizes = {
        day: (total, positives)
        for day, total, positives in counts
        if 0 < positives < total
    }
    valid_cutoffs = [
        day for day in quarter_ends if day in sizes and day - HORIZON_DAYS in sizes
    ]
    if not valid_cutoffs:
        return create_literal_df(spark, BACKTEST_COLUMNS, [])

    scored = union_all(
        run_concurrently(
            spark, [partial(_backtest_quarter, snapshots, day) for day in valid_cutoffs]
        )
    )
    auc_scores = {
        (row.cutoff, row.ranker): row.auc
        for row in exact_auc(scored, ["cutoff", "ranker"], "score").collect()
    }
    rows = [
        (epoch_day_to_date(day), *sizes[day - HORIZON_DAYS], *sizes[day])
        + (auc_scores[day, "recency"], auc_scores[day, "model"])
        for day in valid_cutoffs
    ]
    return create_literal_df(
        spark, BACKTEST_COLUMNS, [dict(zip(BACKTEST_COLUMNS, row)) for row in rows]
    )


def _testable_quarter_ends(lines: DataFrame) -> list[int]:
    """Return quarter ends, as epoch days, whose label window is complete and contains a sale."""
    epoch_day = F.unix_date("data_id")
    previous_quarter_end = F.unix_date(F.trunc("data_id", "quarter")) - 1
    quarters = (
        lines.groupBy(previous_quarter_end)
        .agg(F.min(epoch_day), F.max(epoch_day))
        .collect()
    )
    latest_day = max((last_day for _, _, last_day in quarters), default=0)
    return sorted(
        end
        for end, first_day, _ in quarters
        if first_day <= end + HORIZON_DAYS <= latest_day
    )


def _backtest_quarter(sets: DataFrame, quarter_end: int) -> DataFrame:
    """Score one quarter's test set with a retrained model and the recency baseline."""
    assembler = VectorAssembler(inputCols=list(ALL_FEATURES), outputCol="features")
    train_df = assembler.transform(
        sets.filter(F.col("cutoff") == quarter_end - HORIZON_DAYS)
    )
    model = PipelineModel([assembler, fit_vectors("logistic_regression", train_df)])
    return predict(model, sets.filter(F.col("cutoff") == quarter_end)).selectExpr(
        "cutoff",
        "label",
        "stack(2, 'model', purchase_probability, 'recency', -recency_days) AS (ranker, score)",
    )
