"""Model evaluation and monitoring for logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import feedback
from starmart.ml import evaluation, monitoring
from starmart.queries.inputs import empty_warehouse, sale_lines
from starmart.queries.sql import LATEST_SALE, LINES_CTES, total, utc_date
from starmart.sources.dataset import Dataset

_PREDICTIONS = """
predictions AS (SELECT DISTINCT * FROM holdout_predictions WHERE sk_cliente IS NOT NULL),
finished AS (FROM training_runs WHERE run_status = 'FINISHED')"""

_RANK = """row_number() OVER (
    PARTITION BY run_id, model_name ORDER BY purchase_probability DESC, sk_cliente)"""


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and training run."""
    return evaluation.auc(_load_predictions(spark, data_dir))


EVALUATE_AUC_SQL = f"""
WITH {_PREDICTIONS},
ranked AS (
    SELECT *, rank() OVER rising + count(*) OVER rising AS doubled_midrank FROM predictions
    WINDOW rising AS (PARTITION BY run_id, model_name ORDER BY purchase_probability)
)
SELECT run_id, model_name, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(label * doubled_midrank) - positives * (positives + 1))
           / nullif(2 * positives * negatives, 0) AS auc
FROM ranked GROUP BY 1, 2"""


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheaper, approximate ROC AUC for test sets with high-cardinality scores."""
    return evaluation.approximate_auc(_load_predictions(spark, data_dir))


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and confusion matrix per model and training run."""
    return evaluation.confusion_matrix(_load_predictions(spark, data_dir))


EVALUATE_ACCURACY_SQL = f"""
WITH {_PREDICTIONS}
SELECT run_id, model_name,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM predictions GROUP BY 1, 2"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboard, flagging each finished run's best model and the current model."""
    dataset = Dataset(spark, data_dir)
    return feedback.store_leaderboard(
        empty_warehouse(spark), dataset.holdout_predictions(), dataset.training_runs()
    )


MODEL_LEADERBOARD_SQL = f"""
SELECT run_id, model_name, n_features, auc, accuracy,
       row_number() OVER (
           PARTITION BY run_id
           ORDER BY auc DESC NULLS LAST,
               list_position(['logistic_regression', 'random_forest', 'gbt'], model_name)
                   NULLS LAST,
               model_name
       ) = 1 AS is_best,
       is_best AND rank() OVER (ORDER BY started_at DESC, run_id DESC) = 1 AS is_current
FROM ({EVALUATE_AUC_SQL})
JOIN ({EVALUATE_ACCURACY_SQL}) USING (run_id, model_name)
JOIN training_runs USING (run_id)
WHERE run_status = 'FINISHED'"""


def top_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers most likely to buy, with their names, per model and training run."""
    return monitoring.top_customers(
        _load_predictions(spark, data_dir), sale_lines(spark, data_dir)
    )


TOP_PROPENSITY_SQL = f"""
WITH {LINES_CTES}, {_PREDICTIONS}
SELECT run_id, model_name, ({_RANK})::INT AS posicao, sk_cliente, nome_completo,
       purchase_probability
FROM predictions LEFT JOIN (SELECT DISTINCT sk_cliente, nome_completo FROM named) USING (sk_cliente)
QUALIFY posicao <= 10"""


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at each decision threshold so the business can choose one."""
    return evaluation.threshold_sweep(_load_predictions(spark, data_dir))


THRESHOLD_TUNING_SQL = f"""
WITH {_PREDICTIONS},
calls AS (
    SELECT *, purchase_probability > threshold_percent / 100 AS called
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_percent FROM predictions)
),
counts AS (
    SELECT run_id, model_name, threshold_percent,
           count(*) FILTER (called AND label = 1) AS true_positives,
           count(*) FILTER (called AND label = 0) AS false_positives,
           count(*) FILTER (NOT called AND label = 1) AS false_negatives,
           count(*) FILTER (NOT called AND label = 0) AS true_negatives,
           2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1)
               AS f1
    FROM calls GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
           PARTITION BY run_id, model_name ORDER BY f1 DESC, threshold_percent
       ) = 1 AS is_best
FROM counts"""


def score_feedback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feedback labels from each scored customer's purchases in the 60 days after the run."""
    dataset = Dataset(spark, data_dir)
    return feedback.store_feedback_labels(
        empty_warehouse(spark),
        dataset.holdout_predictions(),
        dataset.training_runs(),
        sale_lines(spark, data_dir),
    )


SCORE_FEEDBACK_LABELS_SQL = f"""
WITH {LINES_CTES}, {_PREDICTIONS},
scored AS (
    SELECT DISTINCT run_id, sk_cliente, {utc_date("started_at")} AS first_day
    FROM predictions JOIN finished USING (run_id)
    WHERE first_day + 59 <= {LATEST_SALE}
)
SELECT run_id, s.sk_cliente, count(data_venda) AS purchases_after,
       {total("receita")} AS revenue_after, (purchases_after > 0)::INT AS purchased
FROM scored s
LEFT JOIN named n ON n.sk_cliente = s.sk_cliente AND data_venda - first_day BETWEEN 0 AND 59
GROUP BY 1, 2"""


def score_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual buyers, revenue and lift per score decile for each model."""
    return monitoring.lift_deciles(
        _load_predictions(spark, data_dir), _load_feedback_labels(spark, data_dir)
    )


SCORE_LIFT_DECILES_SQL = f"""
WITH {_PREDICTIONS},
placed AS (
    SELECT *, (1 + 10 * ({_RANK} - 1) // count(*) OVER model)::INT AS decile,
           avg(purchased) OVER model AS base_rate
    FROM predictions JOIN ({SCORE_FEEDBACK_LABELS_SQL}) USING (run_id, sk_cliente)
    WINDOW model AS (PARTITION BY run_id, model_name)
)
SELECT run_id, model_name, decile, count(*) AS customers, sum(purchased)::BIGINT AS buyers,
       {total("revenue_after")} AS revenue_after, avg(purchase_probability) AS mean_probability,
       avg(purchased) / nullif(max(base_rate), 0) AS lift
FROM placed GROUP BY 1, 2, 3"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's score distribution drift (PSI) between consecutive finished runs."""
    runs_df = Dataset(spark, data_dir).training_runs()
    return monitoring.score_drift(_load_predictions(spark, data_dir), runs_df)


SCORE_DRIFT_SQL = f"""
WITH {_PREDICTIONS},
bins AS (
    SELECT run_id, model_name, started_at, bin, count(*) AS customers,
           (count(*) FILTER (least(floor(10 * purchase_probability), 9) = bin) + 1)
               / (customers + 10) AS part
    FROM (SELECT *, unnest(range(10)) AS bin FROM predictions JOIN finished USING (run_id))
    GROUP BY 1, 2, 3, 4
),
paired AS (
    SELECT *, lag(run_id) OVER runs AS previous_run_id, lag(part) OVER runs AS earlier FROM bins
    WINDOW runs AS (PARTITION BY model_name, bin ORDER BY started_at, run_id)
)
SELECT run_id, model_name, customers, previous_run_id,
       sum((part - earlier) * ln(part / earlier)) AS psi
FROM paired GROUP BY ALL"""


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.deduplicate_predictions(
        Dataset(spark, data_dir).holdout_predictions()
    )


def _load_feedback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return monitoring.feedback_labels(
        dataset.holdout_predictions(),
        dataset.training_runs(),
        sale_lines(spark, data_dir),
    )
