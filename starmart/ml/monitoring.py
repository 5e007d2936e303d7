"""Model monitoring across training runs: leaderboard, score drift and actual purchase outcomes.

`predictions` is the output of `evaluation.deduplicate_predictions`; `runs` is the training log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.functions.money import total
from starmart.ml.classifiers import CLASSIFIERS
from starmart.ml.evaluation import MODEL_KEY, SCORE_COLUMN, auc_and_accuracy
from starmart.operators.frames import global_aggregate
from starmart.operators.lookup import lookup_join
from starmart.operators.narrowing import with_keys
from starmart.operators.ranking import running_totals, top_per_group
from starmart.plans.history import HORIZON_DAYS
from starmart.plans.reports import TOP_N
from starmart.plans.star import CUSTOMER, drop_anonymous_lines
from starmart.sources.scratch import materialize
from starmart.tables import LEADERBOARD

DRIFT_BINS = 10
DECILES = 10


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("run_status") == "FINISHED")


def leaderboard(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """List each finished run's models and flag its best. The latest run's best is marked current."""
    precedence = F.nullif(
        F.array_position(F.lit(list(CLASSIFIERS)), F.col("model_name")), F.lit(0)
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc_nulls_last("auc"), precedence.asc_nulls_last(), "model_name"
    )
    models = materialize(
        auc_and_accuracy(
            with_keys(predictions, filter_finished_runs(runs).select("run_id"))
        )
        .join(filter_finished_runs(runs), "run_id")
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
    latest_run_id = global_aggregate(
        models, F.max(F.struct("started_at", "run_id"))["run_id"]
    )
    is_current = F.col("is_best") & (F.col("run_id") == latest_run_id)
    return models.withColumn("is_current", is_current).selectExpr(*LEADERBOARD.columns)


def top_customers(
    predictions: DataFrame, lines: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each model's top-scoring customers, with any names in the sale lines or dimension."""
    top_predictions = materialize(
        top_per_group(
            predictions, MODEL_KEY, [F.desc(SCORE_COLUMN), "sk_cliente"], top_n
        )
    )
    customers = CUSTOMER.members(with_keys(lines, top_predictions.select("sk_cliente")))
    return top_predictions.join(customers, "sk_cliente", "left").select(
        *MODEL_KEY, "posicao", "sk_cliente", "nome_completo", SCORE_COLUMN
    )


def score_drift(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each model's population stability index (PSI) against its previous finished run.

    As a rule of thumb, below 0.1 is stable and above 0.25 is a major shift in scores.
    """
    score_bin = F.least(
        F.floor(F.col(SCORE_COLUMN) * DRIFT_BINS), F.lit(DRIFT_BINS - 1)
    )
    # Add-one smoothing keeps the logarithm finite for empty bins.
    bin_shares = [
        (F.count_if(score_bin == bin_index) + 1) / (F.count("*") + DRIFT_BINS)
        for bin_index in range(DRIFT_BINS)
    ]
    history_window = Window.partitionBy("model_name").orderBy("started_at", "run_id")
    return (
        predictions.groupBy(*MODEL_KEY)
        .agg(F.count("*").alias("customers"), F.array(*bin_shares).alias("shares"))
        .join(filter_finished_runs(runs), "run_id")
        .select(
            *MODEL_KEY,
            "customers",
            F.lag("run_id").over(history_window).alias("previous_run_id"),
            _population_stability_index(
                F.col("shares"), F.lag("shares").over(history_window)
            ).alias("psi"),
        )
    )


def feedback_labels(
    prediction_log: DataFrame, runs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Label scored customers with their purchases in the HORIZON_DAYS from the run's start date.

    Only finished runs with a complete label window are included.
    """
    first_day = utc_date(F.col("started_at"))
    label_windows = materialize(
        filter_finished_runs(runs)
        .select(
            "run_id",
            first_day.alias("first_day"),
            F.date_add(first_day, HORIZON_DAYS - 1).alias("last_day"),
        )
        .filter(F.col("last_day") <= global_aggregate(lines, F.max("data_id")))
    )
    scored_customers = (
        prediction_log.select("run_id", "sk_cliente")
        .filter("sk_cliente IS NOT NULL")
        .distinct()
    )

    # Pre-aggregate by customer and day so high-volume customers do not skew the join below.
    min_date = global_aggregate(label_windows, F.min("first_day"))
    max_date = global_aggregate(label_windows, F.max("last_day"))
    daily_purchases = (
        drop_anonymous_lines(lines)
        .filter(F.col("data_id").between(min_date, max_date))
        .groupBy("nome_completo", "data_id")
        .agg(
            CUSTOMER.hashed_key().alias("buyer"),
            F.count("*").alias("line_count"),
            total("receita").alias("receita"),
        )
    )
    join_condition = F.expr(
        "buyer = sk_cliente AND data_id BETWEEN first_day AND last_day"
    )
    return (
        lookup_join(scored_customers, label_windows, "run_id", "inner")
        .join(daily_purchases, join_condition, "left")
        .groupBy("run_id", "sk_cliente")
        .agg(
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("purchases_after"),
            total("receita").alias("revenue_after"),
        )
        .withColumn("purchased", (F.col("purchases_after") > 0).cast("int"))
    )


def lift_deciles(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute actual buyers, revenue and lift per model and decile. Decile 1 scores highest."""
    ranked = running_totals(
        predictions.drop("label", "prediction").join(
            feedback, ["run_id", "sk_cliente"]
        ),
        order=[F.desc(SCORE_COLUMN), "sk_cliente"],
        amounts={"rank": F.lit(1), "found": F.col("purchased")},
        within=MODEL_KEY,
    )
    decile = F.expr(f"int(1 + ({DECILES} * (rank - 1)) div rank_overall)")
    base_rate = F.max("found_overall") / F.max("rank_overall")
    return ranked.groupBy(*MODEL_KEY, decile.alias("decile")).agg(
        F.count("*").alias("customers"),
        F.sum("purchased").alias("buyers"),
        total("revenue_after").alias("revenue_after"),
        F.avg(SCORE_COLUMN).alias("mean_probability"),
        F.try_divide(F.avg("purchased"), base_rate).alias("lift"),
    )


def _population_stability_index(current: Column, previous: Column) -> Column:
    terms = F.zip_with(
        current, previous, lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
