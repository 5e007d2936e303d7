"""Current and point-in-time customer features, purchase behaviour and labels."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.customers import store_snapshots, run_recommendation_experiment
from starmart.jobs.refresh import load_star
from starmart.plans import features, habits, history, recommendations
from starmart.queries.inputs import (
    empty_warehouse,
    gold_warehouse,
    sale_lines,
    pending_lines,
)
from starmart.queries.sql import (
    FEATURES_CTES,
    LABEL,
    LATEST_SALE,
    LINES_CTES,
    ratio,
    total,
    utc_date,
)


def customer_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19-column feature table from the stored star schema, as in training and scoring."""
    return features.features_from_star(load_star(gold_warehouse(spark, data_dir)))


CUSTOMER_FEATURES_BUILD_SQL = f"WITH {LINES_CTES}, {FEATURES_CTES} FROM features"


def propensity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer as active or at risk based on purchase count and recency."""
    return features.activity_labels(sale_lines(spark, data_dir))


PROPENSITY_LABEL_SQL = f"""
WITH {LINES_CTES}, {FEATURES_CTES}
SELECT sk_cliente, total_purchases, recency_days, {LABEL} AS label FROM features"""


def customer_product_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and purchase count by customer and product."""
    return habits.product_spend(sale_lines(spark, data_dir))


CUSTOMER_PRODUCT_SPEND_SQL = f"""
WITH {LINES_CTES}
SELECT sk_cliente, sk_produto, {total("receita")} AS produto_receita, count(*) AS produto_compras
FROM named GROUP BY ALL"""


def customer_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count and revenue by customer and month of the year."""
    return habits.month_activity(sale_lines(spark, data_dir))


CUSTOMER_MONTH_ACTIVITY_SQL = f"""
WITH {LINES_CTES}
SELECT sk_cliente, mes, count(*) AS purchases_this_month, {total("receita")} AS revenue_this_month
FROM named GROUP BY ALL"""


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's category diversity and preferred category and brand."""
    return habits.preferences(sale_lines(spark, data_dir))


CUSTOMER_PREFERENCES_SQL = f"""
WITH {LINES_CTES}
SELECT sk_cliente, count(DISTINCT categoria) AS unique_categories,
       unique_categories / count(*) AS category_ratio,
       first(categoria ORDER BY in_category DESC, categoria) AS preferred_category,
       first(marca ORDER BY in_brand DESC, marca) AS preferred_marca
FROM (
    SELECT *, count(*) OVER (PARTITION BY sk_cliente, categoria) AS in_category,
           count(*) OVER (PARTITION BY sk_cliente, marca) AS in_brand
    FROM named
)
GROUP BY 1"""


def customer_purchase_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase trend as the slope of their monthly purchase counts."""
    return habits.purchase_velocity(sale_lines(spark, data_dir))


CUSTOMER_PURCHASE_VELOCITY_SQL = f"""
WITH {LINES_CTES},
bought AS (SELECT sk_cliente, ano * 12 + mes AS x, count(*) AS n FROM named GROUP BY ALL),
months AS (
    SELECT sk_cliente, unnest(generate_series(min(x), (SELECT max(ano * 12 + mes) FROM lines))) AS x
    FROM bought GROUP BY 1
),
sums AS (
    SELECT sk_cliente, count(*)::INT AS months_observed,
           count(*) * sum(x * n) - sum(x) * sum(n) AS rise,
           count(*) * sum(x * x) - sum(x) * sum(x) AS spread
    FROM months LEFT JOIN bought USING (sk_cliente, x) GROUP BY 1
)
SELECT sk_cliente, months_observed,
       coalesce({ratio("rise", "spread", 18, 6)}, 0)::DECIMAL(18,6) AS purchase_velocity
FROM sums"""


def customer_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's preferred day of the week and whether they buy at weekends."""
    return habits.weekday_profile(sale_lines(spark, data_dir))


CUSTOMER_WEEKDAY_PROFILE_SQL = f"""
WITH {LINES_CTES}
SELECT sk_cliente, first(day ORDER BY n DESC, day)::INT AS weekday_preference,
       sum(if(day >= 6, n, 0))::BIGINT AS weekend_purchases,
       weekend_purchases > 0 AS is_weekend_buyer
FROM (SELECT sk_cliente, isodow(data_venda) AS day, count(*) AS n FROM named GROUP BY ALL)
GROUP BY 1"""


def forward_label_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set with features up to a cutoff date and labels from later purchases."""
    labelled_df = history.label_at_latest_cutoff(sale_lines(spark, data_dir))
    return labelled_df.select(
        "sk_cliente", "cutoff_date", *history.PROFILE_FEATURES, "label"
    )


FORWARD_LABEL_SET_SQL = f"""
WITH {LINES_CTES},
timed AS (SELECT *, {LATEST_SALE} - 60 AS cutoff_date FROM named)
SELECT sk_cliente, cutoff_date, count(*) AS total_purchases, {total("receita")} AS total_revenue,
       count(DISTINCT sk_produto) AS unique_products,
       (cutoff_date - max(data_venda))::INT AS recency_days,
       (max(data_venda) - min(data_venda))::INT AS customer_lifetime_days,
       (sk_cliente IN (SELECT sk_cliente FROM timed WHERE data_venda > cutoff_date))::INT AS label
FROM timed WHERE data_venda <= cutoff_date GROUP BY 1, 2"""


def customer_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time snapshots of customer features for every quarter end."""
    return store_snapshots(empty_warehouse(spark), sale_lines(spark, data_dir))


CUSTOMER_FEATURE_SNAPSHOTS_SQL = f"""
WITH {LINES_CTES},
quarters AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('quarter', min(data_venda)), max(data_venda), INTERVAL 3 MONTH
    )) + INTERVAL 2 MONTH) AS snapshot_date
    FROM lines
)
SELECT snapshot_date, sk_cliente, count(*) AS total_purchases, {total("receita")} AS total_revenue,
       count(DISTINCT sk_produto) AS unique_products,
       (snapshot_date - max(data_venda))::INT AS recency_days,
       (max(data_venda) - min(data_venda))::INT AS customer_lifetime_days
FROM named JOIN quarters
  ON data_venda <= snapshot_date AND {utc_date("ingested_timestamp")} <= snapshot_date + 1
WHERE snapshot_date <= {LATEST_SALE}
GROUP BY 1, 2"""


def new_customer_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products and assign an experiment arm per new customer in pending exports."""
    return recommendations.recommend(
        sale_lines(spark, data_dir), pending_lines(spark, data_dir)
    )


def new_customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a controlled recommendation experiment on the new customers in the pending exports."""
    return run_recommendation_experiment(
        empty_warehouse(spark),
        sale_lines(spark, data_dir),
        pending_lines(spark, data_dir),
    )
