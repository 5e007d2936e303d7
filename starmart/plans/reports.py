"""The fifteen business reports on products, customers, locations and time.

A report takes *sales*: rows with `line_count`, `receita`, `lucro` and the attributes it groups by.
These measures are additive, so the rows can be individual sale lines or a rollup of the stored star
schema. The customer reports take one row per customer, from `customer_rollup` or `star_rollup`.
Rankings break ties by name.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import (
    AVERAGE_TYPE,
    percent_change,
    percent,
    safe_divide,
    total,
)
from starmart.operators.frames import global_aggregate
from starmart.operators.narrowing import with_keys, exclude_keys
from starmart.plans.star import (
    CUSTOMER,
    DATE,
    LOCATION,
    PRODUCT,
    Dimension,
    Star,
    drop_anonymous_lines,
)

TOP_N = 10


def customer_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate sales and purchase days per customer. Anonymous lines group under a null name."""
    return lines.groupBy("nome_completo").agg(*_measures(), _buying_days("data_id"))


def star_rollup(star: Star, dimension: Dimension) -> DataFrame:
    """Aggregate sales per member of a stored dimension; null fact keys get null attributes.

    The fact table is pre-aggregated to one row per key, so hot keys cannot skew the join.
    """
    measures = _measures() + (
        [_buying_days("sk_data")] if dimension is CUSTOMER else []
    )
    sales_by_key = star.fact.groupBy(dimension.key).agg(*measures)
    return sales_by_key.join(star.by_key(dimension), dimension.key, "left").drop(
        dimension.key
    )


def sales_by_day_and_place(star: Star) -> DataFrame:
    """Aggregate by date and location so `date_rollup` and `location_rollup` can share a fact scan."""
    return star.fact.groupBy(DATE.key, LOCATION.key).agg(*_measures())


def date_rollup(star: Star, daily_location_sales: DataFrame) -> DataFrame:
    """Join aggregated sales to the date dimension."""
    return daily_location_sales.join(star.by_key(DATE), DATE.key, "left")


def location_rollup(
    star: Star, daily_location_sales: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add country and continent to aggregated sales.

    The fact table cannot distinguish locations whose surrogate keys collide, so their sales are
    recomputed from `lines`, which is read only if there are collisions.
    """
    members = star.dimensions[LOCATION]
    key_counts = members.filter(LOCATION.can_collide()).groupBy(LOCATION.key).count()
    colliding_keys = key_counts.filter("count > 1").select(LOCATION.key)
    if colliding_keys.isEmpty():
        return daily_location_sales.join(members, LOCATION.key)
    unambiguous_sales = daily_location_sales.join(
        exclude_keys(members, colliding_keys), LOCATION.key
    )
    recomputed_sales = (
        with_keys(lines, colliding_keys).groupBy(LOCATION.attributes).agg(*_measures())
    )
    return unambiguous_sales.select(recomputed_sales.columns).union(recomputed_sales)


def top_products_by_revenue(sales: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top product names by revenue, across brands and categories."""
    return _rank_by_measure(sales, "produto", "receita", "receita_total").limit(top)


def top_products_by_profit(sales: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top product names by profit."""
    return _rank_by_measure(sales, "produto", "lucro", "lucro_total").limit(top)


def top_products_by_margin(sales: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top product names by margin, among those with positive revenue."""
    return _margins(sales, "produto").limit(top)


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Return revenue per category, highest first."""
    return _rank_by_measure(sales, "categoria", "receita", "faturamento")


def revenue_by_brand(sales: DataFrame) -> DataFrame:
    """Return revenue per brand, highest first."""
    return _rank_by_measure(sales, "marca", "receita", "faturamento")


def top_customers_by_revenue(customers: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top customers by revenue."""
    return (
        drop_anonymous_lines(customers)
        .select("nome_completo", F.col("receita").alias("receita_total"))
        .orderBy(F.desc("receita_total"), "nome_completo")
        .limit(top)
    )


def customer_revenue_share(customers: DataFrame) -> DataFrame:
    """Return each customer's share of total revenue. The total includes anonymous lines.

    Reads `customers` twice, so pass a stored or materialized rollup.
    """
    share = percent(F.col("receita"), global_aggregate(customers, total("receita")))
    return (
        drop_anonymous_lines(customers)
        .select(
            "nome_completo",
            F.col("receita").alias("receita_cliente"),
            share.alias("participacao_percentual"),
        )
        .orderBy(F.desc("receita_cliente"), "nome_completo")
    )


def repeat_customers(customers: DataFrame) -> DataFrame:
    """Return customers who bought on more than one day, ranked by number of purchase days."""
    return (
        drop_anonymous_lines(customers)
        .filter(F.col("dias_compra") > 1)
        .select("nome_completo", "dias_compra", F.col("receita").alias("receita_total"))
        .orderBy(F.desc("dias_compra"), "nome_completo")
    )


def customer_avg_ticket(customers: DataFrame) -> DataFrame:
    """Return each customer's average revenue per sale line, highest first."""
    avg_ticket = safe_divide(F.col("receita"), F.col("line_count"), "decimal(21,2)")
    return (
        drop_anonymous_lines(customers)
        .select(
            "nome_completo",
            F.col("receita").alias("receita_total"),
            F.col("line_count").alias("quantidade_compras"),
            avg_ticket.alias("ticket_medio"),
        )
        .orderBy(F.desc("ticket_medio"), "nome_completo")
    )


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Return revenue per country, across continents, highest first."""
    return _rank_by_measure(sales, "pais", "receita", "faturamento")


def profit_by_continent(sales: DataFrame) -> DataFrame:
    """Return profit per continent, highest first."""
    return _rank_by_measure(sales, "continente", "lucro", "lucro_total")


def margin_by_country(sales: DataFrame) -> DataFrame:
    """Return revenue, profit and margin per country with positive revenue, highest margin first."""
    return _margins(sales, "pais")


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Return line count, revenue and profit per calendar month."""
    return sales.groupBy("ano", "mes", "nome_mes").agg(
        F.sum("line_count").alias("line_count"),
        total("receita").alias("receita_total"),
        total("lucro").alias("lucro_total"),
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return revenue and profit per calendar month, in chronological order."""
    return monthly_totals(sales).drop("line_count").orderBy("ano", "mes")


def monthly_seasonality(sales: DataFrame) -> DataFrame:
    """Return total and average line revenue by month of the year, across all years."""
    revenue = total("receita")
    avg_line_revenue = safe_divide(revenue, F.sum("line_count"), AVERAGE_TYPE)
    return (
        sales.groupBy("mes", "nome_mes")
        .agg(revenue.alias("receita_total"), avg_line_revenue.alias("receita_media"))
        .orderBy("mes")
    )


def mom_growth(sales: DataFrame) -> DataFrame:
    """Return each month's revenue growth over the most recent prior month with sales."""
    # The unpartitioned window is safe because there is only one row per month.
    previous_revenue = F.lag("receita_total").over(Window.orderBy("ano", "mes"))
    return (
        monthly_totals(sales)
        .select(
            "ano",
            "mes",
            "nome_mes",
            "receita_total",
            previous_revenue.alias("receita_mes_anterior"),
        )
        .withColumn(
            "crescimento_mom_percentual",
            percent_change(F.col("receita_total"), F.col("receita_mes_anterior")),
        )
        .orderBy("ano", "mes")
    )


@dataclass(frozen=True)
class Report:
    """A report builder, the dimension of its input rollup, and its control total column."""

    build: Callable[[DataFrame], DataFrame]
    dimension: Dimension
    amount: str

    @property
    def name(self) -> str:
        return self.build.__name__


REPORTS = (
    Report(top_products_by_revenue, PRODUCT, "receita_total"),
    Report(top_products_by_profit, PRODUCT, "lucro_total"),
    Report(top_products_by_margin, PRODUCT, "receita_total"),
    Report(revenue_by_category, PRODUCT, "faturamento"),
    Report(revenue_by_brand, PRODUCT, "faturamento"),
    Report(top_customers_by_revenue, CUSTOMER, "receita_total"),
    Report(customer_revenue_share, CUSTOMER, "receita_cliente"),
    Report(repeat_customers, CUSTOMER, "receita_total"),
    Report(customer_avg_ticket, CUSTOMER, "receita_total"),
    Report(revenue_by_country, LOCATION, "faturamento"),
    Report(profit_by_continent, LOCATION, "lucro_total"),
    Report(margin_by_country, LOCATION, "receita_total"),
    Report(monthly_trend, DATE, "receita_total"),
    Report(monthly_seasonality, DATE, "receita_total"),
    Report(mom_growth, DATE, "receita_total"),
)


def _measures() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        total("receita").alias("receita"),
        total("lucro").alias("lucro"),
    ]


def _buying_days(date_column: str) -> Column:
    return F.count_distinct(date_column).alias("dias_compra")


def _rank_by_measure(
    sales: DataFrame, attribute: str, measure: str, output_column: str
) -> DataFrame:
    return (
        sales.filter(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(total(measure).alias(output_column))
        .orderBy(F.desc(output_column), attribute)
    )


def _margins(sales: DataFrame, attribute: str) -> DataFrame:
    return (
        sales.filter(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(
            total("receita").alias("receita_total"), total("lucro").alias("lucro_total")
        )
        .filter(F.col("receita_total") > 0)
        .withColumn(
            "margem_percentual", percent(F.col("lucro_total"), F.col("receita_total"))
        )
        .orderBy(F.desc("margem_percentual"), attribute)
    )
