"""Customer purchasing behavior: preferences, timing and frequency.

Lines are grouped by customer name and the key is hashed afterwards, once per result row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.money import safe_divide, total
from starmart.operators.frames import global_aggregate
from starmart.operators.ranking import most_frequent
from starmart.plans.star import CUSTOMER, drop_anonymous_lines
from starmart.sources.scratch import materialize

# Spark's `weekday` counts from 0 for Monday.
_SATURDAY = 5


def product_spend(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and line counts by customer and product."""
    return (
        drop_anonymous_lines(lines)
        .groupBy("nome_completo", "sk_produto")
        .agg(
            total("receita").alias("produto_receita"),
            F.count("*").alias("produto_compras"),
        )
        .select(
            CUSTOMER.hashed_key(), "sk_produto", "produto_receita", "produto_compras"
        )
    )


def month_activity(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and revenue by customer and calendar month, across all years."""
    return (
        drop_anonymous_lines(lines)
        .groupBy("nome_completo", "mes")
        .agg(
            F.count("*").alias("purchases_this_month"),
            total("receita").alias("revenue_this_month"),
        )
        .select(
            CUSTOMER.hashed_key(), "mes", "purchases_this_month", "revenue_this_month"
        )
    )


def preferences(lines: DataFrame) -> DataFrame:
    """Return each customer's distinct category count and most frequent category and brand."""
    category_keys = ["nome_completo", "categoria"]
    brand_keys = ["nome_completo", "marca"]
    counts = (
        drop_anonymous_lines(lines)
        .groupingSets(
            [category_keys, brand_keys], "nome_completo", "categoria", "marca"
        )
        .agg(F.count("*").alias("line_count"))
    )
    customers = counts.groupBy("nome_completo").agg(
        CUSTOMER.hashed_key(),
        F.count("categoria").alias("unique_categories"),
        # Every line is counted twice: once under its category and once under its brand.
        (F.count("categoria") / (F.sum("line_count") / 2)).alias("category_ratio"),
        most_frequent(F.col("categoria"), F.col("line_count")).alias(
            "preferred_category"
        ),
        most_frequent(F.col("marca"), F.col("line_count")).alias("preferred_marca"),
    )
    return customers.drop("nome_completo")


def purchase_velocity(lines: DataFrame) -> DataFrame:
    """Fit a least-squares slope to each customer's monthly line counts, up to the data's last month.

    Months without a purchase count as 0, but no rows are generated for them. With months numbered
    0 to n - 1, the slope is (12 * sum(x * y) - 6 * (n - 1) * sum(y)) / (n^3 - n).
    """
    month = month_index(F.col("ano"), F.col("mes"))
    customers = materialize(
        lines.groupBy("nome_completo").agg(
            F.count("*").alias("line_count"),
            F.sum(month).alias("month_sum"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
    )
    months_observed = (
        global_aggregate(customers, F.max("last_month")) - F.col("first_month") + 1
    )
    return (
        drop_anonymous_lines(customers)
        .withColumn("months_observed", months_observed)
        .select(
            CUSTOMER.hashed_key(),
            "months_observed",
            _slope().alias("purchase_velocity"),
        )
    )


def weekday_profile(lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent weekday (Monday = 1) and weekend purchase count."""
    weekday = F.weekday("data_id")
    weekday_counts = F.array(*(F.count_if(weekday == day) for day in range(7)))
    top_weekday = F.array_position("per_weekday", F.array_max("per_weekday"))
    return (
        drop_anonymous_lines(lines)
        .groupBy("nome_completo")
        .agg(
            weekday_counts.alias("per_weekday"),
            F.count_if(weekday >= _SATURDAY).alias("weekend_purchases"),
        )
        .select(
            CUSTOMER.hashed_key(),
            top_weekday.cast("int").alias("weekday_preference"),
            "weekend_purchases",
            (F.col("weekend_purchases") > 0).alias("is_weekend_buyer"),
        )
    )


def _slope() -> Column:
    n = F.col("months_observed").cast("decimal(9,0)")
    sum_y = F.col("line_count").cast("decimal(15,0)")
    sum_xy = F.col("month_sum") - F.col("first_month") * F.col("line_count")
    numerator = (12 * sum_xy.cast("decimal(19,0)") - 6 * (n - 1) * sum_y).cast(
        "decimal(21,0)"
    )
    slope = safe_divide(numerator, n * n * n - n, "decimal(18,6)")
    return F.coalesce(slope, F.lit(0).cast("decimal(18,6)"))
