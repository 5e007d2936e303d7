"""The fifteen business reports, run individually from bronze or together from the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.reporting import publish_reports
from starmart.plans import reports
from starmart.queries.inputs import gold_warehouse, sale_lines
from starmart.queries.sql import LINES_CTES, percent, ratio, total
from starmart.sources.scratch import materialize

_REVENUE = total("receita")
_PROFIT = total("lucro")


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products_by_revenue(sale_lines(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {LINES_CTES}
SELECT produto, {_REVENUE} AS receita_total FROM lines GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit."""
    return reports.top_products_by_profit(sale_lines(spark, data_dir))


TOP_PRODUCTS_BY_PROFIT_SQL = f"""
WITH {LINES_CTES}
SELECT produto, {_PROFIT} AS lucro_total FROM lines GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit margin."""
    return reports.top_products_by_margin(sale_lines(spark, data_dir))


TOP_PRODUCTS_BY_MARGIN_SQL = f"""
WITH {LINES_CTES}
SELECT produto, {_REVENUE} AS receita_total, {_PROFIT} AS lucro_total,
       {percent("lucro_total", "receita_total")} AS margem_percentual
FROM lines GROUP BY 1 HAVING receita_total > 0 ORDER BY 4 DESC, 1 LIMIT 10"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category."""
    return reports.revenue_by_category(sale_lines(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = f"""
WITH {LINES_CTES} SELECT categoria, {_REVENUE} AS faturamento FROM lines GROUP BY 1 ORDER BY 2 DESC, 1"""


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per brand."""
    return reports.revenue_by_brand(sale_lines(spark, data_dir))


REVENUE_BY_BRAND_SQL = f"""
WITH {LINES_CTES} SELECT marca, {_REVENUE} AS faturamento FROM lines GROUP BY 1 ORDER BY 2 DESC, 1"""


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return reports.top_customers_by_revenue(_load_customer_rollup(spark, data_dir))


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {LINES_CTES}
SELECT nome_completo, {_REVENUE} AS receita_total
FROM named GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def customer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue and share of total revenue."""
    customer_revenue = _load_customer_rollup(spark, data_dir).select(
        "nome_completo", "receita"
    )
    return reports.customer_revenue_share(materialize(customer_revenue))


CUSTOMER_REVENUE_SHARE_SQL = f"""
WITH {LINES_CTES}
SELECT nome_completo, {_REVENUE} AS receita_cliente,
       {percent("receita_cliente", "(SELECT sum(receita) FROM lines)")} AS participacao_percentual
FROM named GROUP BY 1 ORDER BY 2 DESC, 1"""


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who bought on more than one day."""
    return reports.repeat_customers(_load_customer_rollup(spark, data_dir))


REPEAT_CUSTOMERS_SQL = f"""
WITH {LINES_CTES}
SELECT nome_completo, count(DISTINCT data_venda) AS dias_compra, {_REVENUE} AS receita_total
FROM named GROUP BY 1 HAVING dias_compra > 1 ORDER BY 2 DESC, 1"""


def customer_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average revenue per sale line."""
    return reports.customer_avg_ticket(_load_customer_rollup(spark, data_dir))


CUSTOMER_AVG_TICKET_SQL = f"""
WITH {LINES_CTES}
SELECT nome_completo, {_REVENUE} AS receita_total, count(*) AS quantidade_compras,
       {ratio("receita_total", "quantidade_compras", 21, 2)} AS ticket_medio
FROM named GROUP BY 1 ORDER BY 4 DESC, 1"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country."""
    return reports.revenue_by_country(sale_lines(spark, data_dir))


REVENUE_BY_COUNTRY_SQL = f"""
WITH {LINES_CTES} SELECT pais, {_REVENUE} AS faturamento FROM located GROUP BY 1 ORDER BY 2 DESC, 1"""


def profit_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per continent."""
    return reports.profit_by_continent(sale_lines(spark, data_dir))


PROFIT_BY_CONTINENT_SQL = f"""
WITH {LINES_CTES}
SELECT continente, {_PROFIT} AS lucro_total FROM located GROUP BY 1 ORDER BY 2 DESC, 1"""


def margin_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and profit margin per country."""
    return reports.margin_by_country(sale_lines(spark, data_dir))


MARGIN_BY_COUNTRY_SQL = f"""
WITH {LINES_CTES}
SELECT pais, {_REVENUE} AS receita_total, {_PROFIT} AS lucro_total,
       {percent("lucro_total", "receita_total")} AS margem_percentual
FROM located GROUP BY 1 HAVING receita_total > 0 ORDER BY 4 DESC, 1"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per calendar month."""
    return reports.monthly_trend(sale_lines(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {LINES_CTES}
SELECT ano, mes, nome_mes, {_REVENUE} AS receita_total, {_PROFIT} AS lucro_total
FROM lines GROUP BY ALL ORDER BY 1, 2"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average line revenue by month of the year."""
    return reports.monthly_seasonality(sale_lines(spark, data_dir))


MONTHLY_SEASONALITY_SQL = f"""
WITH {LINES_CTES}
SELECT mes, nome_mes, {_REVENUE} AS receita_total,
       {ratio("receita_total", "count(*)", 14, 6)} AS receita_media
FROM lines GROUP BY 1, 2 ORDER BY 1"""


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return reports.mom_growth(sale_lines(spark, data_dir))


MOM_GROWTH_SQL = f"""
SELECT *, {percent("receita_total - receita_mes_anterior", "receita_mes_anterior", 28)}
              AS crescimento_mom_percentual
FROM (
    SELECT * EXCLUDE lucro_total,
           lag(receita_total) OVER (ORDER BY ano, mes) AS receita_mes_anterior
    FROM ({MONTHLY_TREND_SQL})
)
ORDER BY 1, 2"""


def business_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all fifteen reports from one stored star schema, with a control total for each."""
    return publish_reports(gold_warehouse(spark, data_dir))


BUSINESS_REPORT_PACK_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS report_name, count(*) AS row_count,
       coalesce(sum({amount_column}), 0)::DECIMAL(30,2) AS amount_total
FROM ({report_sql})"""
    for name, amount_column, report_sql in (
        ("top_products_by_revenue", "receita_total", TOP_PRODUCTS_BY_REVENUE_SQL),
        ("top_products_by_profit", "lucro_total", TOP_PRODUCTS_BY_PROFIT_SQL),
        ("top_products_by_margin", "receita_total", TOP_PRODUCTS_BY_MARGIN_SQL),
        ("revenue_by_category", "faturamento", REVENUE_BY_CATEGORY_SQL),
        ("revenue_by_brand", "faturamento", REVENUE_BY_BRAND_SQL),
        ("top_customers_by_revenue", "receita_total", TOP_CUSTOMERS_BY_REVENUE_SQL),
        ("customer_revenue_share", "receita_cliente", CUSTOMER_REVENUE_SHARE_SQL),
        ("repeat_customers", "receita_total", REPEAT_CUSTOMERS_SQL),
        ("customer_avg_ticket", "receita_total", CUSTOMER_AVG_TICKET_SQL),
        ("revenue_by_country", "faturamento", REVENUE_BY_COUNTRY_SQL),
        ("profit_by_continent", "lucro_total", PROFIT_BY_CONTINENT_SQL),
        ("margin_by_country", "receita_total", MARGIN_BY_COUNTRY_SQL),
        ("monthly_trend", "receita_total", MONTHLY_TREND_SQL),
        ("monthly_seasonality", "receita_total", MONTHLY_SEASONALITY_SQL),
        ("mom_growth", "receita_total", MOM_GROWTH_SQL),
    )
)


def _load_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rollup(sale_lines(spark, data_dir))
