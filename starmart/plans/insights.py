"""Dashboard views over sale lines that supplement the 15 business reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.functions.money import (
    GRAND_TOTAL_TYPE,
    SMALL_PERCENT_TYPE,
    TOTAL_TYPE,
    percent_change,
    percent,
    total,
)
from starmart.operators.frames import global_aggregate
from starmart.operators.ranking import most_frequent, running_totals, top_per_group
from starmart.plans.features import activity_label, with_recency
from starmart.plans.reports import TOP_N
from starmart.plans.star import drop_anonymous_lines
from starmart.sources.scratch import materialize

CUBE_ATTRIBUTES = ("ano", "categoria", "continente")


def category_growth(lines: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with its previous month with sales and prior year."""
    category_window = Window.partitionBy("categoria").orderBy("month")
    revenue = F.col("receita_total")
    prior_year_revenue = F.max(revenue).over(category_window.rangeBetween(-12, -12))
    return (
        lines.groupBy("categoria", "ano", "mes")
        .agg(total("receita").alias("receita_total"))
        .withColumn("month", month_index(F.col("ano"), F.col("mes")))
        .withColumns(
            {
                "crescimento_mom_percentual": percent_change(
                    revenue, F.lag(revenue).over(category_window)
                ),
                "crescimento_yoy_percentual": percent_change(
                    revenue, prior_year_revenue
                ),
            }
        )
        .drop("month")
    )


def top_products_per_country(lines: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each country's top products by revenue, with their share of the country total."""
    products = materialize(
        lines.groupBy("pais", "produto").agg(total("receita").alias("receita_total"))
    )
    countries = products.groupBy("pais").agg(
        total("receita_total").alias("receita_pais")
    )
    top_products = top_per_group(
        products, ["pais"], [F.desc("receita_total"), "produto"], top_n
    )
    share = percent(F.col("receita_total"), F.col("receita_pais"))
    return top_products.join(countries, "pais").select(
        "pais",
        "posicao",
        "produto",
        "receita_total",
        share.alias("participacao_percentual"),
    )


def sales_below_cost(lines: DataFrame) -> DataFrame:
    """Return every product ever sold at a loss, with its loss-making line count and total loss."""
    is_loss = F.col("lucro") < 0
    return (
        lines.groupBy("produto")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_loss).alias("loss_lines"),
            F.count_if(is_loss & (F.col("receita") == 0)).alias("given_away_lines"),
            (-total("lucro", where=is_loss)).alias("loss_total"),
            total("lucro").alias("lucro_total"),
        )
        .filter(F.col("loss_lines") > 0)
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Build a cube of totals and exact customer counts over year, category and continent.

    `rolled_up` is a bitmask (4, 2, 1) of the attributes a row is aggregated over. A distinct count
    inside the cube would shuffle every customer's rows eight times. Instead, each customer's first
    row per group is flagged. The flags are additive, so only the finest-grain totals are cubed.
    """
    first_row_flags = {
        f"firsts_{level}": flag for level, flag in sorted(_first_row_flags().items())
    }
    measures = [
        F.sum("line_count").alias("line_count"),
        total("receita").alias("receita"),
        total("lucro").alias("lucro"),
    ]
    aggregates = measures + [F.sum(name).alias(name) for name in first_row_flags]
    margin = F.when(F.col("receita") > 0, percent(F.col("lucro"), F.col("receita")))
    return (
        lines.groupBy("nome_completo", *CUBE_ATTRIBUTES)
        .agg(*measures)
        .withColumns(first_row_flags)
        .groupBy(*CUBE_ATTRIBUTES)
        .agg(*aggregates)
        .cube(*CUBE_ATTRIBUTES)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *aggregates)
        .select(
            "rolled_up",
            *CUBE_ATTRIBUTES,
            "line_count",
            F.get(F.array(*first_row_flags), F.col("rolled_up")).alias("customers"),
            F.col("receita").alias("receita_total"),
            F.col("lucro").alias("lucro_total"),
            margin.alias("margem_percentual"),
        )
    )


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers by revenue, with their cumulative share of revenue across all lines."""
    customers = materialize(
        lines.groupBy("nome_completo").agg(total("receita").alias("receita_cliente"))
    )
    ranked = running_totals(
        drop_anonymous_lines(customers),
        order=[F.desc("receita_cliente"), "nome_completo"],
        amounts={"posicao": F.lit(1), "receita_acumulada": F.col("receita_cliente")},
    )
    cumulative_revenue = F.col("receita_acumulada")
    total_revenue = global_aggregate(customers, total("receita_cliente"))
    return ranked.select(
        "nome_completo",
        "posicao",
        "receita_cliente",
        cumulative_revenue.cast(GRAND_TOTAL_TYPE).alias("receita_acumulada"),
        percent(cumulative_revenue.cast(TOTAL_TYPE), total_revenue).alias(
            "participacao_acumulada"
        ),
    )


def purchase_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by month of first purchase."""
    customer_months = (
        drop_anonymous_lines(lines)
        .groupBy("nome_completo", F.trunc("data_id", "month").alias("month"))
        .agg(total("receita").alias("receita"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("nome_completo"))
        )
    )
    months_since = month_index(F.year("month"), F.month("month")) - month_index(
        F.year("cohort_month"), F.month("cohort_month")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            total("receita").alias("receita_total"),
        )
        .select(
            "cohort_month",
            "months_since",
            size.alias("cohort_size"),
            "active_customers",
            "receita_total",
            percent(F.col("active_customers"), size, SMALL_PERCENT_TYPE).alias(
                "retention_percent"
            ),
        )
    )


def at_risk_by_country(lines: DataFrame) -> DataFrame:
    """Report total and at-risk customers and past revenue by customers' most frequent country."""
    customers = (
        lines.groupBy("nome_completo", "pais")
        .agg(
            F.count("*").alias("line_count"),
            total("receita").alias("receita"),
            F.max("data_id").alias("data_id"),
        )
        .groupBy("nome_completo")
        .agg(
            most_frequent(F.col("pais"), F.col("line_count")).alias("pais"),
            F.sum("line_count").alias("total_purchases"),
            total("receita").alias("receita"),
            F.max("data_id").alias("last_purchase_date"),
        )
    )
    is_at_risk = activity_label() == 0
    return (
        drop_anonymous_lines(with_recency(customers))
        .groupBy("pais")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(is_at_risk).alias("at_risk_customers"),
            total("receita").alias("receita_total"),
            total("receita", where=is_at_risk).alias("receita_at_risk"),
        )
    )


def _first_row_flags() -> dict[int, Column]:
    """Return a flag per `rolled_up` level: 1 on a customer's first row in a group, otherwise 0.

    Every subset of three attributes is a prefix of one of their three rotations, so three sorts
    of a customer's rows (at most one per cube cell) cover all eight levels.
    """
    flags = {}
    for rotation in range(len(CUBE_ATTRIBUTES)):
        sort_cols = CUBE_ATTRIBUTES[rotation:] + CUBE_ATTRIBUTES[:rotation]
        customer_window = Window.partitionBy("nome_completo").orderBy(*sort_cols)
        level, is_first = 7, F.row_number().over(customer_window) == 1
        flags[level] = is_first
        for attribute in sort_cols:
            level -= 4 >> CUBE_ATTRIBUTES.index(attribute)
            is_first |= (
                ~F.lag(attribute).over(customer_window).eqNullSafe(F.col(attribute))
            )
            flags[level] = is_first
    has_customer = F.col("nome_completo").isNotNull()
    return {
        level: (has_customer & is_first).cast("int")
        for level, is_first in flags.items()
    }
