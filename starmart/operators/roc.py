"""Compute the area under the ROC curve (AUC) for multiple models at once.

AUC is the probability that a row with `label` 1 scores higher than one with `label` 0, counting
ties as half. It is null unless both classes are present.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import running_totals

SKETCH_QUANTILES = 1000
SKETCH_ACCURACY = 2000


def exact_auc(scored: DataFrame, within: Sequence[str], score_col: str) -> DataFrame:
    """Compute `positives`, `negatives` and the exact (Mann-Whitney) `auc` per group."""
    ranked = running_totals(
        _count_by_score(scored, within, score_col),
        order=[score_col],
        amounts={"negatives_so_far": F.col("negatives")},
        within=within,
    )
    return ranked.groupBy(*within).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _auc_expr().alias("auc"),
    )


def estimated_auc(
    scored: DataFrame, within: Sequence[str], score_col: str
) -> DataFrame:
    """Compute `row_count` and `auc_estimate` (within 0.002) per group without sorting the scores.

    Each class's scores are approximated by evenly spaced quantiles from a mergeable sketch. The
    rank error per class is at most 1 / (2 * SKETCH_QUANTILES) + 1 / SKETCH_ACCURACY, regardless of
    ties or skew. The AUC error is bounded by the sum of the two classes' rank errors.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / SKETCH_QUANTILES}D" for i in range(SKETCH_QUANTILES)
    )
    quantiles = F.percentile_approx(
        score_col, F.expr(f"array({midpoints})"), SKETCH_ACCURACY
    )
    sketches = scored.groupBy(*within, "label").agg(
        F.count("*").alias("label_rows"), quantiles.alias("quantiles")
    )
    # From here on, each group has at most 2 * SKETCH_QUANTILES rows.
    group_window = Window.partitionBy(*within)
    quantile_scores = sketches.withColumn(
        "row_count", F.sum("label_rows").over(group_window)
    ).withColumn(score_col, F.explode("quantiles"))
    return (
        _count_by_score(quantile_scores, [*within, "row_count"], score_col)
        .withColumn(
            "negatives_so_far", F.sum("negatives").over(group_window.orderBy(score_col))
        )
        .groupBy(*within, "row_count")
        .agg(_auc_expr().alias("auc_estimate"))
    )


def _count_by_score(
    scored: DataFrame, within: Sequence[str], score_col: str
) -> DataFrame:
    return scored.groupBy(*within, score_col).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _auc_expr() -> Column:
    # Use decimals: pair counts can overflow 64 bits, and equal AUCs must compare as equal.
    positives = F.col("positives").cast("decimal(19,0)")
    twice_u_statistic = F.sum(
        positives * (2 * F.col("negatives_so_far") - F.col("negatives"))
    )
    pair_count = F.sum(positives) * F.sum("negatives")
    return F.try_divide(twice_u_statistic.cast("double"), 2 * pair_count.cast("double"))
