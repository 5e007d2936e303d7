"""Prepare classifier inputs from the feature table: train/test split, assembly and scaling."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize
from starmart.tables import FEATURE_COLUMNS

log = logging.getLogger(__name__)

# All 15 numeric features, in table order.
ALL_FEATURES = tuple(
    name for name, dtype in FEATURE_COLUMNS.items() if dtype not in ("string", "date")
)

# The deployed job's 11 features, which omit the redundant product counts and monthly statistics.
CORE_FEATURES = (
    "total_purchases",
    "total_revenue",
    "total_quantity",
    "avg_ticket",
    "unique_products",
    "avg_margin",
    "total_profit",
    "recency_days",
    "customer_lifetime_days",
    "avg_monthly_purchases",
    "category_diversity",
)

SEED = 42
TEST_PERCENT = 20
SPLITS = ("train", "test")
LABELS = (0, 1)


class MissingLabelError(ValueError):
    """Raised when a split is missing a class and so cannot be used for training or evaluation."""


def with_split(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a `split` column ('train' or 'test') by hashing the seed and the customer key.

    Unlike `randomSplit`, this is deterministic regardless of partitioning or retries, and each
    customer stays in the same split as the table grows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "sk_cliente"), F.lit(100))
    return customers.withColumn(
        "split", F.when(bucket < TEST_PERCENT, "test").otherwise("train")
    )


def label_distribution(customers: DataFrame) -> DataFrame:
    """Count customers by split and label, with subtotals for each. Always returns four rows."""
    count_structs = []
    for split in SPLITS:
        for label in LABELS:
            in_split = F.col("split") == split
            has_label = F.col("label") == label
            count_structs.append(
                F.struct(
                    F.lit(split).alias("split"),
                    F.lit(label).alias("label"),
                    F.count_if(in_split & has_label).alias("customers"),
                    F.count_if(in_split).alias("split_customers"),
                    F.count_if(has_label).alias("label_customers"),
                )
            )
    return customers.agg(F.array(*count_structs).alias("cells")).select(
        F.inline("cells")
    )


def double_cast_exprs(input_cols: Sequence[str]) -> list[str]:
    """Build `selectExpr` expressions that cast to double once instead of on every training pass."""
    return [f"double({name}) AS {name}" for name in input_cols]


def fit_scaling(
    df: DataFrame, input_cols: Sequence[str], centre: bool = False
) -> PipelineModel:
    """Fit a pipeline that assembles a `features` vector scaled to unit standard deviation."""
    stages = [
        VectorAssembler(inputCols=list(input_cols), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=centre),
    ]
    return Pipeline(stages=stages).fit(df)


def scaled_columns(scaling: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Return `sk_cliente`, one column per scaled feature, and `label`."""
    input_cols = scaling.stages[0].getInputCols()
    scaled = scaling.transform(labelled).withColumn(
        "scaled", vector_to_array("features")
    )
    feature_cols = (F.get("scaled", i).alias(name) for i, name in enumerate(input_cols))
    return scaled.select("sk_cliente", *feature_cols, "label")


def with_log_scaled_features(
    df: DataFrame, input_cols: Sequence[str], centre: bool = False
) -> DataFrame:
    """Add a `features` vector of scaled log1p values to reduce skew. Negatives are clipped to 0."""
    log_exprs = {
        f"log_{name}": F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in input_cols
    }
    log_features = df.withColumns(log_exprs)
    return fit_scaling(log_features, list(log_exprs), centre).transform(log_features)


@dataclass(frozen=True)
class TrainingSet:
    """Customer rows with `label`, `split` and unscaled features, plus the fitted scaling pipeline."""

    rows: DataFrame
    inputs: tuple[str, ...]
    scaling: PipelineModel
    counts: dict[tuple[str, int], int]

    def part(self, split: str) -> DataFrame:
        return self.rows.filter(F.col("split") == split)

    def size(self, split: str) -> int:
        return sum(self.counts[split, label] for label in LABELS)


def prepare_training_set(
    labelled: DataFrame,
    input_cols: Sequence[str] = ALL_FEATURES,
    required: Sequence[str] = SPLITS,
) -> TrainingSet:
    """Split labelled features and fit the scaler. Each `required` split must have both classes.

    The scaler is fitted on all customers. This causes no test set leakage because the scaler does
    not use labels and the classifiers are invariant to feature scale. An existing `split` column
    and the `run_id` it derives from are preserved.
    """
    if "split" not in labelled.columns:
        labelled = with_split(labelled)
    key_cols = [name for name in ("run_id", "sk_cliente") if name in labelled.columns]
    df = materialize(
        labelled.selectExpr(*key_cols, "label", *double_cast_exprs(input_cols), "split")
    )
    counts = {
        (row.split, row.label): row.customers
        for row in label_distribution(df).collect()
    }
    for split in SPLITS:
        label_counts = {label: counts[split, label] for label in LABELS}
        log.info(
            "%s split: %d customers, by label %s",
            split,
            sum(label_counts.values()),
            label_counts,
        )
        if split in required and not all(label_counts.values()):
            raise MissingLabelError(
                f"The {split} split lacks a label: {label_counts} customers by label"
            )
    return TrainingSet(df, tuple(input_cols), fit_scaling(df, input_cols), counts)
