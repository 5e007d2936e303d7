"""Point-in-time customer features and forward-looking labels.

Lines are not duplicated per date. Each is counted once, in the first *period* that includes it, and
customer totals are then carried forward. Dates are passed through Python as epoch days,
because a mistyped year can fall outside the range of `datetime`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import quarter_end, quarter_index, utc_date
from starmart.operators.frames import global_aggregate
from starmart.plans.features import combined_totals, line_totals, with_derived_features
from starmart.plans.star import CUSTOMER, drop_anonymous_lines
from starmart.sources.scratch import materialize
from starmart.tables import FEATURE_COLUMNS, FEATURE_SNAPSHOTS

HORIZON_DAYS = 60

# Summary features for a customer: frequency, monetary value, product variety, recency and tenure.
PROFILE_FEATURES = (
    "total_purchases",
    "total_revenue",
    "unique_products",
    "recency_days",
    "customer_lifetime_days",
)


def epoch_day_to_date(day: int) -> Column:
    """Convert a number of days since 1970-01-01 to a date column."""
    return F.date_from_unix_date(F.lit(day))


def latest_sale_day(lines: DataFrame) -> int:
    """Return the epoch day of the latest sale overall, or 0 if there are no lines."""
    return lines.agg(F.max(F.unix_date("data_id"))).first()[0] or 0


def quarterly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute each customer's core features as of every quarter end.

    A snapshot includes lines sold by its date and ingested by the end of the next day (UTC), so
    late-arriving data never changes it.
    """
    effective_date = F.greatest(
        "data_id", F.date_sub(utc_date(F.col("ingested_timestamp")), 1)
    )
    last_full_quarter = quarter_index(epoch_day_to_date(latest_sale_day(lines) + 1)) - 1
    states = _features_by_period(
        lines, quarter_index(effective_date), last_full_quarter
    )
    snapshots = states.withColumn("snapshot_date", quarter_end(F.col("period")))
    return _with_recency_at(snapshots, "snapshot_date").selectExpr(
        *FEATURE_SNAPSHOTS.columns
    )


def label_at_cutoffs(lines: DataFrame, cutoff_days: Sequence[int]) -> DataFrame:
    """Return features and a forward-looking `label` for existing customers at each `cutoff_date`.

    Features use only lines up to the cutoff. The label is 1 if the customer made a purchase within
    HORIZON_DAYS after it.
    """
    cutoffs = [epoch_day_to_date(day) for day in sorted(set(cutoff_days))]
    period = F.when(F.col("data_id") <= cutoffs[0], 0)
    for i, cutoff in enumerate(cutoffs[1:], start=1):
        period = period.when(F.col("data_id") <= cutoff, i)

    states = _features_by_period(
        lines, period.otherwise(len(cutoffs)), F.lit(len(cutoffs) - 1)
    )
    snapshots = states.withColumn(
        "cutoff_date", F.get(F.array(*cutoffs), F.col("period"))
    )
    has_repurchase = F.datediff("next_purchase_date", "cutoff_date") <= HORIZON_DAYS
    return _with_recency_at(snapshots, "cutoff_date").select(
        "cutoff_date",
        *FEATURE_COLUMNS,
        F.when(has_repurchase, 1).otherwise(0).alias("label"),
    )


def label_at_latest_cutoff(lines: DataFrame) -> DataFrame:
    """Run `label_at_cutoffs` for the latest cutoff with a complete outcome window."""
    return label_at_cutoffs(lines, [latest_sale_day(lines) - HORIZON_DAYS])


def feedback_examples(
    outcomes: DataFrame, runs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each scored customer's outcome, as `label`, to their features as of the scoring run.

    Features use lines ingested before the run started and sold before that day; customers with none
    are excluded. `split` is 'test' for the latest run with examples and 'train' for runs at least
    HORIZON_DAYS older. Runs in between are excluded, as their outcome windows overlap the test's.
    """
    run_start = F.struct(
        F.unix_micros("started_at").alias("micros"),
        "run_id",
        F.unix_date(utc_date(F.col("started_at"))).alias("day"),
    )
    labelled_runs = runs.join(outcomes.select("run_id").distinct(), "run_id")
    sorted_starts = labelled_runs.agg(
        F.sort_array(F.collect_list(run_start)).alias("starts")
    )
    starts = F.col("starts")
    starts_subquery = materialize(sorted_starts).scalar()

    # Both cutoffs are monotonic across runs, so a line's period is the number of runs excluding it.
    load_ts = F.unix_micros("ingested_timestamp")
    sale_day = F.unix_date("data_id")
    period = F.size(
        F.filter(
            starts, lambda run: (load_ts >= run["micros"]) | (sale_day >= run["day"])
        )
    )
    lines = (
        lines.withColumn("starts", starts_subquery)
        .withColumn("period", period)
        .drop("starts")
    )
    last_days = dict(lines.groupBy("period").agg(F.max(sale_day)).collect())
    n_runs = labelled_runs.count()
    as_of_days = [
        max((d for p, d in last_days.items() if p <= run), default=0)
        for run in range(n_runs)
    ]

    examples = materialize(
        _features_by_period(lines, F.col("period"), F.lit(n_runs - 1))
        .withColumn("start", F.get(starts_subquery, F.col("period")))
        .withColumn("run_id", F.col("start.run_id"))
        .withColumn(
            "as_of",
            F.date_from_unix_date(F.get(F.lit([*as_of_days, 0]), F.col("period"))),
        )
        .transform(_with_recency_at, "as_of")
        .join(outcomes, ["run_id", "sk_cliente"])
        .select("run_id", "start", *FEATURE_COLUMNS, F.col("purchased").alias("label"))
    )
    test_run = global_aggregate(examples, F.max("start"))
    split = F.when(F.col("run_id") == test_run["run_id"], "test")
    split = split.when(F.col("start.day") <= test_run["day"] - HORIZON_DAYS, "train")
    return examples.withColumn("split", split).filter("split IS NOT NULL").drop("start")


def _features_by_period(
    lines: DataFrame, period: Column, last_period: Column
) -> DataFrame:
    """Compute all features except recency, from each customer's first period to `last_period`."""
    lines = drop_anonymous_lines(lines).withColumn("period", period)
    grain = ["nome_completo", "period"]
    period_totals = lines.groupBy(grain).agg(*line_totals())
    new_products = (
        lines.groupBy("nome_completo", "sk_produto")
        .agg(F.min("period").alias("period"))
        .groupBy(grain)
        .agg(F.count("*").alias("unique_products"))
    )

    # Each window partition has one row per period, regardless of the customer's line count.
    window = Window.partitionBy("nome_completo").orderBy("period")
    cumulative = period_totals.join(new_products, grain, "left").select(
        CUSTOMER.hashed_key(),
        *grain,
        *combined_totals(window.rowsBetween(Window.unboundedPreceding, 0)),
        F.lead("first_purchase_date").over(window).alias("next_purchase_date"),
        F.least(F.lead("period").over(window) - 1, last_period).alias("valid_through"),
    )
    cumulative = with_derived_features(
        cumulative.filter(F.col("period") <= last_period)
    )
    return cumulative.withColumn(
        "period", F.explode(F.sequence("period", "valid_through"))
    )


def _with_recency_at(states: DataFrame, date: str) -> DataFrame:
    return states.withColumn("recency_days", F.datediff(date, "last_purchase_date"))
