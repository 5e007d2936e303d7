"""The customer feature table and its activity label.

Features are derived from *totals*: mergeable per-customer sums, counts, minimums and maximums.
The same totals therefore support full builds, incremental upserts and historical snapshots.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL_TYPE, safe_divide, total
from starmart.operators.frames import global_aggregate
from starmart.operators.lookup import has_hot_key
from starmart.plans.star import CUSTOMER, DATE, Star, drop_anonymous_lines
from starmart.sources.scratch import materialize
from starmart.tables import FEATURE_COLUMNS, MONTH_COUNTS

ACTIVE_WITHIN_DAYS = 60
DAYS_PER_MONTH = 30

_AMOUNT_COLUMNS = ("total_revenue", "total_profit", "margin_sum")
_COUNT_COLUMNS = (
    "total_purchases",
    "total_quantity",
    "margin_lines",
    "unique_products",
    *MONTH_COUNTS,
)


def line_totals() -> list[Column]:
    """Return expressions that aggregate sale lines into totals, excluding `unique_products`."""
    return [
        F.count("*").alias("total_purchases"),
        F.sum("quantidade").alias("total_quantity"),
        total("receita").alias("total_revenue"),
        total("lucro").alias("total_profit"),
        total("margem_percentual").alias("margin_sum"),
        F.count("margem_percentual").alias("margin_lines"),
        F.min("data_id").alias("first_purchase_date"),
        F.max("data_id").alias("last_purchase_date"),
        *(
            F.expr(f"count_if(mes = {n}) AS {name}")
            for n, name in enumerate(MONTH_COUNTS, start=1)
        ),
    ]


def combined_totals(window: WindowSpec | None = None) -> list[Column]:
    """Return expressions that merge partial totals, within a group or over a window.

    Each row's `unique_products` must exclude products counted by the other rows.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    return [
        *(
            apply_window(F.sum(name)).cast(TOTAL_TYPE).alias(name)
            for name in _AMOUNT_COLUMNS
        ),
        *(apply_window(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        apply_window(F.min("first_purchase_date")).alias("first_purchase_date"),
        apply_window(F.max("last_purchase_date")).alias("last_purchase_date"),
    ]


def customer_totals(lines: DataFrame, key_col: str = "nome_completo") -> DataFrame:
    """Aggregate customer totals by `key_col`. The null key gets a row with null `unique_products`.

    Products are counted separately so the shuffle by customer and product carries only those two
    keys. That shuffle has nearly one row per line and spreads a hot key across partitions.
    """
    products = lines.groupBy(key_col).agg(
        F.count_distinct("sk_produto").alias("unique_products")
    )
    return lines.groupBy(key_col).agg(*line_totals()).join(products, key_col, "left")


def product_sets(lines: DataFrame, key_col: str) -> DataFrame:
    """Collect each customer's purchased `products` into disjoint arrays of 16-byte binary keys.

    One array per customer avoids shuffling the customer key with every product. Only hot keys get
    multiple arrays: they are salted by product key prefix to spread them across tasks.
    """
    salt = F.when(has_hot_key(lines, key_col), F.substring("sk_produto", 1, 2)).alias(
        "lane"
    )
    purchases = lines.select(key_col, salt, F.unhex("sk_produto").alias("product"))
    products = F.collect_set("product").alias("products")
    return purchases.groupBy(key_col, "lane").agg(products).drop("lane")


def with_recency(customers: DataFrame) -> DataFrame:
    """Add `recency_days`, the days from each `last_purchase_date` to the latest sale date.

    Anonymous sales count toward that date, so drop the null customer row only after this step.
    """
    customers = materialize(customers)
    latest_date = global_aggregate(customers, F.max("last_purchase_date"))
    return customers.withColumn(
        "recency_days", F.datediff(latest_date, "last_purchase_date")
    )


def with_derived_features(totals: DataFrame) -> DataFrame:
    """Add the features derived from each row of totals. Undefined values default to 0.

    Despite their names, `category_diversity` and `n_categories_visited` count products; see
    `plans.habits.preferences` for category counts. Per-month statistics combine all years.
    """
    return totals.withColumns(_derived_features())


def features_from_lines(lines: DataFrame) -> DataFrame:
    """Build the 19 feature columns directly from sale lines, with one row per customer."""
    totals = drop_anonymous_lines(with_recency(customer_totals(lines)))
    keyed_totals = totals.select("*", CUSTOMER.hashed_key())
    return with_derived_features(keyed_totals).selectExpr(*FEATURE_COLUMNS)


def features_from_star(star: Star) -> DataFrame:
    """Build the same table as `features_from_lines` from stored fact and dimension tables."""
    features = features_without_name(star).join(star.by_key(CUSTOMER), "sk_cliente")
    return features.selectExpr(*FEATURE_COLUMNS)


def features_without_name(star: Star) -> DataFrame:
    """Build features without the name (unused by models), using the date dimension for recency."""
    sales = star.fact_with("data_id").filter("sk_cliente IS NOT NULL")
    sets_df = product_sets(star.fact.filter("sk_cliente IS NOT NULL"), "sk_cliente")
    products = sets_df.groupBy("sk_cliente").agg(
        F.sum(F.size("products")).alias("unique_products")
    )
    totals = (
        sales.groupBy("sk_cliente")
        .agg(*line_totals())
        .join(products, "sk_cliente", "left")
    )
    latest_date = global_aggregate(star.dimensions[DATE], F.max("data_id"))
    recency_df = totals.withColumn(
        "recency_days", F.datediff(latest_date, "last_purchase_date")
    )
    columns = [name for name in FEATURE_COLUMNS if name != "nome_completo"]
    return with_derived_features(recency_df).selectExpr(*columns)


def activity_label(within_days: int = ACTIVE_WITHIN_DAYS) -> Column:
    """Return `label`: 1 for an active customer (multiple purchases, one recent), 0 if at risk."""
    is_active = (F.col("total_purchases") > 1) & (F.col("recency_days") < within_days)
    return is_active.cast("int").alias("label")


def activity_labels(lines: DataFrame) -> DataFrame:
    """Return each customer's label, purchase count and recency, without the other features."""
    return _summarize_customers(lines).select(
        "sk_cliente", "total_purchases", "recency_days", activity_label()
    )


def recency_frequency_revenue(lines: DataFrame) -> DataFrame:
    """Return only the recency, frequency and revenue (RFM) features for each customer."""
    customers = _summarize_customers(lines, total("receita").alias("total_revenue"))
    return customers.select(
        "sk_cliente", "recency_days", "total_purchases", "total_revenue"
    )


def _summarize_customers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    customers = lines.groupBy("nome_completo").agg(
        F.count("*").alias("total_purchases"),
        F.max("data_id").alias("last_purchase_date"),
        *extra_aggs,
    )
    return drop_anonymous_lines(with_recency(customers)).select(
        "*", CUSTOMER.hashed_key()
    )


@cache
def _derived_features() -> dict[str, Column]:
    n_lines = F.col("total_purchases")
    n_products = F.col("unique_products")
    lifetime = F.datediff("last_purchase_date", "first_purchase_date")
    margin = safe_divide(
        F.col("margin_sum"), F.col("margin_lines"), FEATURE_COLUMNS["avg_margin"]
    )

    month_counts = F.array_remove(F.array(*MONTH_COUNTS), 0)
    monthly_mean = n_lines / F.size(month_counts)
    sum_sq = F.aggregate(
        month_counts, F.lit(0.0), lambda acc, n: acc + (n - monthly_mean) ** 2
    )

    derived = {
        "avg_ticket": safe_divide(
            F.col("total_revenue"), n_lines, FEATURE_COLUMNS["avg_ticket"]
        ),
        "unique_products_count": n_products,
        "avg_margin": F.coalesce(margin, F.lit(0)),
        "customer_lifetime_days": lifetime,
        "avg_monthly_purchases": F.coalesce(
            F.try_divide(n_lines, lifetime / DAYS_PER_MONTH), n_lines
        ),
        "category_diversity": n_products / n_lines,
        "n_categories_visited": n_products,
        "avg_purchases_per_month": monthly_mean,
        "std_purchases_per_month": F.sqrt(
            sum_sq / F.greatest(F.size(month_counts) - 1, F.lit(1))
        ),
    }
    return {name: value.cast(FEATURE_COLUMNS[name]) for name, value in derived.items()}
