"""Medallion pipeline from ERP exports to the bronze, silver, dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import analysis, refresh
from starmart.plans import star
from starmart.queries import inputs
from starmart.queries.sql import (
    ALL_LINES_CTES,
    EXPORTS_CTES,
    FACT_COLUMNS,
    IS_NEW,
    KEY_USAGE_CTES,
    LINES_CTES,
    total,
)
from starmart.sources.dataset import Dataset
from starmart.sources.scratch import materialize
from starmart.tables import BRONZE, FACT, SILVER


def csv_to_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending exports, refresh silver and gold, and summarise the seven tables."""
    return refresh.table_summary(inputs.refreshed_warehouse(spark, data_dir))


CSV_TO_STAR_REFRESH_SQL = f"""
WITH {ALL_LINES_CTES}, {KEY_USAGE_CTES}
SELECT 'bronze' AS table_name, count(*) AS row_count FROM all_bronze
UNION ALL BY NAME
SELECT table_name, count(DISTINCT member) FILTER (key IS NOT NULL) AS row_count,
       count(DISTINCT key) AS distinct_keys
FROM key_uses GROUP BY ALL
UNION ALL BY NAME
SELECT unnest(['silver', 'fct_vendas']) AS table_name, count(*) AS row_count,
       {total("receita")} AS receita_total, {total("lucro")} AS lucro_total
FROM lines"""


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending exports from a landing folder into an empty bronze table."""
    return inputs.ingested_warehouse(spark, data_dir).read(BRONZE)


# Excludes the ingestion timestamp, which is set at run time and cannot be reproduced in SQL.
INGESTED_VALUES_SQL = f"WITH {EXPORTS_CTES} FROM waiting"


def silver_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid sale lines with typed measures, reordered names and split locations."""
    warehouse = inputs.empty_warehouse(spark)
    refresh.refresh_silver(warehouse, Dataset(spark, data_dir).bronze())
    return warehouse.read(SILVER)


SILVER_SALES_REFRESH_SQL = f"WITH {LINES_CTES} FROM silver"


def dim_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with one row per trimmed name."""
    return _refresh_dimension(spark, data_dir, star.CUSTOMER)


DIM_CUSTOMER_REFRESH_SQL = (
    f"WITH {LINES_CTES} SELECT DISTINCT sk_cliente, nome_completo FROM named"
)


def dim_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension with one row per product, category and brand."""
    return _refresh_dimension(spark, data_dir, star.PRODUCT)


DIM_PRODUCT_REFRESH_SQL = f"""
WITH {LINES_CTES} SELECT DISTINCT sk_produto, produto, categoria, marca FROM lines"""


def dim_location_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension with one row per country and continent."""
    return _refresh_dimension(spark, data_dir, star.LOCATION)


DIM_LOCATION_REFRESH_SQL = f"""
WITH {LINES_CTES} SELECT DISTINCT sk_localidade, pais, continente FROM located"""


def dim_date_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension with one row per sale date."""
    return _refresh_dimension(spark, data_dir, star.DATE)


DIM_DATE_REFRESH_SQL = f"""
WITH {LINES_CTES}
SELECT DISTINCT sk_data, data_venda AS data_id, day(data_venda)::INT AS dia, mes, ano,
       quarter(data_venda)::INT AS trimestre, nome_mes
FROM lines"""


def fact_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid sale line to the fact table with its four keys, measures and margin."""
    warehouse = inputs.empty_warehouse(spark)
    refresh.refresh_fact(warehouse, inputs.sale_lines(spark, data_dir))
    return warehouse.read(FACT)


FACT_SALES_REFRESH_SQL = f"WITH {LINES_CTES} SELECT {FACT_COLUMNS} FROM lines"


# Spark SQL against the published table names. Dimension members are counted per key, so a
# surrogate key collision cannot duplicate sale lines in the join.
_SALES_BY_QUARTER = """
WITH sales AS (
    SELECT f.*, ano, trimestre FROM gold.fct_vendas f JOIN gold.dim_tempo USING (sk_data)),
customers AS (
    SELECT ano, trimestre, count(*) AS customers
    FROM (SELECT DISTINCT ano, trimestre, sk_cliente FROM sales)
    JOIN gold.dim_cliente USING (sk_cliente) GROUP BY ALL),
products AS (
    SELECT ano, trimestre, count(*) AS products
    FROM (SELECT DISTINCT ano, trimestre, sk_produto FROM sales)
    JOIN gold.dim_produto USING (sk_produto) GROUP BY ALL),
places AS (
    SELECT ano, trimestre, sk_localidade, count(*) AS line_count,
           sum(receita) AS receita, sum(lucro) AS lucro
    FROM sales GROUP BY ALL),
totals AS (
    SELECT ano, trimestre, sum(line_count) AS line_count, sum(members) AS locations,
           CAST(sum(receita) AS DECIMAL(20,2)) AS receita_total,
           CAST(sum(lucro) AS DECIMAL(20,2)) AS lucro_total
    FROM places
    LEFT JOIN (SELECT sk_localidade, count(*) AS members FROM gold.dim_localidade GROUP BY ALL)
    USING (sk_localidade) GROUP BY ALL)
SELECT ano, trimestre, line_count, receita_total, lucro_total, coalesce(customers, 0) AS customers,
       coalesce(products, 0) AS products, coalesce(locations, 0) AS locations
FROM totals
LEFT JOIN customers USING (ano, trimestre)
LEFT JOIN products USING (ano, trimestre)"""


def star_sql_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL on the published star schema before and after ingesting pending exports."""
    warehouse = inputs.history_warehouse(spark, data_dir)

    def query_quarterly_sales(stage: str) -> DataFrame:
        quarterly_df = analysis.run_sql(warehouse, _SALES_BY_QUARTER)
        return materialize(quarterly_df.selectExpr(f"'{stage}' AS stage", "*"))

    refresh.catch_up(warehouse)
    before_df, landing_dir = inputs.run_with_landing_folder(
        spark, data_dir, lambda: query_quarterly_sales("before")
    )
    refresh.run(warehouse, landing_dir)
    return before_df.union(query_quarterly_sales("after"))


STAR_SQL_BY_NAME_SQL = f"""
WITH {ALL_LINES_CTES},
staged AS (
    SELECT *, quarter(data_venda)::INT AS trimestre,
           unnest(if({IS_NEW}, ['after'], ['before', 'after'])) AS stage
    FROM lines
),
products AS (
    SELECT stage, ano, trimestre, count(DISTINCT member) AS products
    FROM staged JOIN (
        SELECT DISTINCT stage, sk_produto, [produto, categoria, marca] AS member FROM staged
    ) USING (stage, sk_produto) GROUP BY ALL
),
places AS (
    SELECT stage, ano, trimestre, count(DISTINCT member) AS locations
    FROM staged LEFT JOIN (
        SELECT DISTINCT stage, sk_localidade, [pais, continente] AS member FROM staged
    ) USING (stage, sk_localidade) GROUP BY ALL
)
SELECT stage, ano, trimestre, count(*) AS line_count, {total("receita")} AS receita_total,
       {total("lucro")} AS lucro_total, count(DISTINCT sk_cliente) AS customers, products, locations
FROM staged NATURAL JOIN products NATURAL JOIN places GROUP BY ALL"""


def _refresh_dimension(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    warehouse = inputs.empty_warehouse(spark)
    refresh.refresh_dimension(warehouse, dimension, inputs.sale_lines(spark, data_dir))
    return warehouse.read(dimension.table)
