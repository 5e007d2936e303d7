"""Run ad hoc SQL against a warehouse environment's tables by name."""

from pyspark.sql import DataFrame

from starmart.sources.warehouse import Warehouse
from starmart.tables import BUSINESS_TABLES


def register_tables(warehouse: Warehouse) -> None:
    """Register each existing business table's current data under a name like `gold.fct_vendas`."""
    for table in BUSINESS_TABLES:
        if warehouse.exists(table):
            warehouse.register(table)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Register the tables and run a Spark SQL statement against them."""
    register_tables(warehouse)
    return warehouse.spark.sql(statement)
