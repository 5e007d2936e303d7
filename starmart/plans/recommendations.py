"""Product recommendations for new customers, evaluated with an A/B test.

Only a new customer's first purchase date is available. The category on which they spent most that
day is their *entry category*. The treatment arm is recommended the follow-up purchases of existing
customers with the same entry category; the control arm is recommended the overall best sellers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.operators.frames import create_literal_df, global_aggregate
from starmart.operators.lookup import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.plans.star import CUSTOMER, drop_anonymous_lines
from starmart.sources.scratch import materialize
from starmart.tables import RECOMMENDATIONS

LIST_LENGTH = 10
ASSIGNMENT_SEED = 7
ARMS = ("control", "treatment")


def recommend(
    history_lines: DataFrame, recent_lines: DataFrame, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return ranked products for each customer in `recent_lines` but not in `history_lines`.

    Rankings are learned from `history_lines` only. Arms are assigned by hashing the customer key,
    so assignment is stable across runs. Short or missing category lists are padded with best sellers.
    """
    history_lines = drop_anonymous_lines(history_lines)
    existing_customers = materialize(_entry_categories(history_lines))
    purchases = materialize(
        history_lines.groupBy("nome_completo", "produto").agg(
            F.max("data_id").alias("last_bought")
        )
    )
    is_treated = F.pmod(F.xxhash64(F.lit(ASSIGNMENT_SEED), "sk_cliente"), F.lit(2)) == 1
    new_customers = (
        _entry_categories(drop_anonymous_lines(recent_lines))
        .join(existing_customers, "nome_completo", "left_anti")
        .select("*", CUSTOMER.hashed_key())
        .withColumn("arm", F.when(is_treated, "treatment").otherwise("control"))
    )

    personalized = F.when(F.col("arm") == "treatment", F.col("products"))
    best_sellers = F.lit(_best_sellers(purchases, top_n)).cast("array<string>")
    recommended = F.slice(
        F.array_union(F.coalesce(personalized, best_sellers), best_sellers), 1, top_n
    )
    return (
        lookup_join(
            new_customers,
            _follow_up_lists(purchases, existing_customers, top_n),
            "entry_category",
        )
        .select("*", F.posexplode(recommended).alias("index", "produto"))
        .withColumn("posicao", F.col("index") + 1)
        .selectExpr(*RECOMMENDATIONS.columns)
    )


def compare_arms(recommendations: DataFrame, recent_lines: DataFrame) -> DataFrame:
    """Count returning customers per arm, and those who then bought a recommended product.

    `lift` and `z_score` compare an arm's hit rate with the control's; an absolute z-score above
    1.96 is significant at 5%. Unless the recommendations were actually shown to customers, this
    measures predictive accuracy, not causal effect.
    """
    by_customer = recommendations.groupBy("nome_completo", "arm", "first_purchase_date")
    product_lists = materialize(
        by_customer.agg(F.collect_list("produto").alias("products"))
    )
    is_recommended = F.array_contains("products", F.col("produto"))
    outcomes = (
        lookup_join(
            drop_anonymous_lines(recent_lines), product_lists, "nome_completo", "inner"
        )
        .filter(F.col("data_id") > F.col("first_purchase_date"))
        .groupBy("arm", "nome_completo")
        .agg(
            F.bool_or(is_recommended).alias("is_hit"),
            total("receita").alias("revenue_after"),
            total("receita", where=is_recommended).alias("recommended_revenue"),
        )
    )
    all_arms = create_literal_df(
        recent_lines.sparkSession, {"arm": "string"}, [{"arm": arm} for arm in ARMS]
    )
    arm_metrics = materialize(
        product_lists.join(outcomes, ["arm", "nome_completo"], "left")
        .unionByName(all_arms, allowMissingColumns=True)
        .groupBy("arm")
        .agg(
            F.count("nome_completo").alias("customers"),
            F.count("is_hit").alias("returning_customers"),
            F.count_if("is_hit").alias("hit_customers"),
            total("revenue_after").alias("revenue_after"),
            total("recommended_revenue").alias("recommended_revenue"),
        )
    )
    return _compare_to_control(arm_metrics)


def _entry_categories(lines: DataFrame) -> DataFrame:
    """Return each customer's first purchase date and their top category by revenue that day."""
    return (
        lines.groupBy("nome_completo", "data_id", "categoria")
        .agg((-total("receita")).alias("order"))
        .groupBy("nome_completo")
        .agg(F.min(F.struct("data_id", "order", "categoria")).alias("entry"))
        .select(
            "nome_completo",
            F.col("entry.data_id").alias("first_purchase_date"),
            F.col("entry.categoria").alias("entry_category"),
        )
    )


def _best_sellers(purchases: DataFrame, top_n: int) -> list[str]:
    """Return the top products by buyer count, so one large account cannot dominate the ranking."""
    top_products = (
        purchases.groupBy("produto")
        .count()
        .orderBy(F.desc("count"), "produto")
        .limit(top_n)
    )
    return [row.produto for row in top_products.collect()]


def _follow_up_lists(
    purchases: DataFrame, entry_categories: DataFrame, top_n: int
) -> DataFrame:
    """Return each entry category's top products, by customers who bought them after their first day."""
    buyer_counts = (
        lookup_join(purchases, entry_categories, "nome_completo", "inner")
        .filter(F.col("last_bought") > F.col("first_purchase_date"))
        .groupBy("entry_category", "produto")
        .count()
    )
    top_products = top_per_group(
        buyer_counts, ["entry_category"], [F.desc("count"), "produto"], top_n
    )
    ranked_products = F.array_sort(F.collect_list(F.struct("posicao", "produto")))[
        "produto"
    ]
    return materialize(
        top_products.groupBy("entry_category").agg(ranked_products.alias("products"))
    )


def _compare_to_control(arm_metrics: DataFrame) -> DataFrame:
    """Add each arm's hit rate, its lift and the pooled two-proportion z-score."""
    control = arm_metrics.filter(F.col("arm") == "control")
    size = F.col("customers")
    hits = F.col("hit_customers")
    control_size = global_aggregate(control, F.max(size))
    control_hits = global_aggregate(control, F.max(hits))
    rate = F.try_divide(hits, size)
    control_rate = F.try_divide(control_hits, control_size)
    pooled_rate = F.try_divide(hits + control_hits, size + control_size)
    variance = pooled_rate * (1 - pooled_rate)
    standard_error = F.sqrt(
        F.try_divide(variance, size) + F.try_divide(variance, control_size)
    )
    return arm_metrics.withColumns(
        {
            "hit_rate": rate,
            "lift": F.try_divide(rate, control_rate),
            "z_score": F.try_divide(rate - control_rate, standard_error),
        }
    ).orderBy("arm")
