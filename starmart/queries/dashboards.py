"""Growth, rankings, cohorts and approximate aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import estimates, insights
from starmart.queries.inputs import sale_lines
from starmart.queries.sql import FEATURES_CTES, LABEL, LINES_CTES, percent, total

_REVENUE = total("receita")


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return insights.category_growth(sale_lines(spark, data_dir))


CATEGORY_GROWTH_SQL = f"""
WITH {LINES_CTES},
months AS (
    SELECT categoria, ano, mes, {_REVENUE} AS receita,
           lag({_REVENUE}) OVER (PARTITION BY categoria ORDER BY ano, mes) AS earlier
    FROM lines GROUP BY 1, 2, 3
)
SELECT m.categoria, m.ano, m.mes, m.receita AS receita_total,
       {percent("m.receita - m.earlier", "m.earlier", 28)} AS crescimento_mom_percentual,
       {percent("m.receita - y.receita", "y.receita", 28)} AS crescimento_yoy_percentual
FROM months m
LEFT JOIN months y ON y.categoria = m.categoria AND y.ano = m.ano - 1 AND y.mes = m.mes"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten products by revenue, with their share of the country total."""
    return insights.top_products_per_country(sale_lines(spark, data_dir))


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH {LINES_CTES},
ranked AS (
    SELECT *, sum(receita_total) OVER (PARTITION BY pais) AS whole,
           row_number() OVER (PARTITION BY pais ORDER BY receita_total DESC, produto) AS place
    FROM (SELECT pais, produto, {_REVENUE} AS receita_total FROM located GROUP BY ALL)
)
SELECT pais, place::INT AS posicao, produto, receita_total,
       {percent("receita_total", "whole")} AS participacao_percentual
FROM ranked WHERE place <= 10"""


def products_sold_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with loss-making sale lines, which net totals hide in the margin reports."""
    return insights.sales_below_cost(sale_lines(spark, data_dir))


PRODUCTS_SOLD_BELOW_COST_SQL = f"""
WITH {LINES_CTES}
SELECT produto, count(*) AS line_count, count(*) FILTER (lucro < 0) AS loss_lines,
       count(*) FILTER (lucro < 0 AND receita = 0) AS given_away_lines,
       {total("-lucro", "lucro < 0")} AS loss_total, {total("lucro")} AS lucro_total
FROM lines GROUP BY 1 HAVING min(lucro) < 0"""


def star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, profit, margin and customers by year, category and continent."""
    return insights.sales_cube(sale_lines(spark, data_dir))


STAR_CUBE_SQL = f"""
WITH {LINES_CTES}
SELECT grouping(ano, categoria, continente)::INT AS rolled_up, ano, categoria, continente,
       count(*) AS line_count, count(DISTINCT nome_completo) AS customers,
       {_REVENUE} AS receita_total, {total("lucro")} AS lucro_total,
       if(receita_total > 0, {percent("lucro_total", "receita_total")}, NULL) AS margem_percentual
FROM lines GROUP BY CUBE (ano, categoria, continente) HAVING count(*) > 0"""


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with the cumulative revenue share for Pareto analysis."""
    return insights.revenue_concentration(sale_lines(spark, data_dir))


CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""
WITH {LINES_CTES},
ranked AS (
    SELECT nome_completo, row_number() OVER best_first AS posicao, receita_cliente,
           (sum(receita_cliente) OVER best_first)::DECIMAL(30,2) AS receita_acumulada
    FROM (SELECT nome_completo, {_REVENUE} AS receita_cliente FROM named GROUP BY 1)
    WINDOW best_first AS (ORDER BY receita_cliente DESC, nome_completo)
)
SELECT *,
       {percent("receita_acumulada", "(SELECT sum(receita) FROM lines)")} AS participacao_acumulada
FROM ranked"""


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by first-purchase month."""
    return insights.purchase_cohorts(sale_lines(spark, data_dir))


REPEAT_PURCHASE_COHORTS_SQL = f"""
WITH {LINES_CTES},
members AS (
    SELECT sk_cliente, date_trunc('month', min(data_venda))::DATE AS cohort_month
    FROM named GROUP BY 1
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, data_venda)::INT AS months_since, cohort_size,
       count(DISTINCT sk_cliente) AS active_customers, {_REVENUE} AS receita_total,
       {percent("active_customers", "cohort_size", 5)} AS retention_percent
FROM named JOIN members USING (sk_cliente) JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3"""


def at_risk_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and at-risk customer counts and historical revenue per country."""
    return insights.at_risk_by_country(sale_lines(spark, data_dir))


AT_RISK_REVENUE_BY_COUNTRY_SQL = f"""
WITH {LINES_CTES}, {FEATURES_CTES},
homes AS (
    SELECT sk_cliente, first(pais ORDER BY n DESC, pais) AS pais
    FROM (SELECT sk_cliente, pais, count(*) AS n FROM located GROUP BY ALL) GROUP BY 1
)
SELECT pais, count(*) AS customers, count(*) FILTER ({LABEL} = 0) AS at_risk_customers,
       {total("total_revenue")} AS receita_total,
       {total("total_revenue", f"{LABEL} = 0")} AS receita_at_risk
FROM features LEFT JOIN homes USING (sk_cliente) GROUP BY 1"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per continent, by month and over the trailing 12 months."""
    return estimates.distinct_customers(sale_lines(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale line revenue per category and year."""
    return estimates.ticket_quantiles(sale_lines(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most frequently sold products without counting the long tail."""
    return estimates.frequent_products(sale_lines(spark, data_dir))
