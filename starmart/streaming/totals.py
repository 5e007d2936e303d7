"""Streaming aggregations over bronze rows.

Watermarks are not used: a sale can arrive over a year late and must still count on its sale date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.functions.money import total
from starmart.plans import quality
from starmart.plans.silver import to_silver
from starmart.plans.star import CUSTOMER, sale_lines, drop_anonymous_lines
from starmart.sources.merge import append_versions, upsert_batch
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import ensure_stream_table, process_available_batches
from starmart.tables import CUSTOMER_ACTIVITY, DAILY_REVENUE, LOAD_QUALITY, Table


def maintain_daily_revenue(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Update line count, quantity, revenue and profit by sale date and category."""
    daily_totals = (
        to_silver(bronze)
        .groupBy("data_venda", "categoria")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantidade").alias("quantidade_total"),
            total("receita").alias("receita_total"),
            total("lucro").alias("lucro_total"),
        )
    )
    _upsert_aggregates(
        warehouse, DAILY_REVENUE, daily_totals.withColumn("ano", F.year("data_venda"))
    )


def maintain_load_quality(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Update the received, filtered, rejected and valid row counts for each load."""
    load_year = F.year(utc_date(F.col("ingested_timestamp")))
    load_metrics = quality.load_quality(bronze).withColumn("load_year", load_year)
    _upsert_aggregates(warehouse, LOAD_QUALITY, load_metrics)


def maintain_customer_activity(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Update each customer's purchase count, revenue and exact count of distinct purchase dates.

    Customer state is unbounded and never expires, so it is stored in the target table instead of
    Spark's state store. Each row holds a customer's distinct purchase dates, at most 366 per year
    regardless of sales volume. A batch appends new versions only for the customers it contains.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        changes = (
            drop_anonymous_lines(sale_lines(rows))
            .groupBy("nome_completo")
            .agg(
                CUSTOMER.hashed_key(),
                F.count("*").alias("total_purchases"),
                total("receita").alias("total_revenue"),
                F.collect_set("data_id").alias("buying_days"),
            )
            .drop("nome_completo")
        )
        append_versions(
            warehouse, CUSTOMER_ACTIVITY, changes, batch_id, _merge_activity
        )

    ensure_stream_table(warehouse, CUSTOMER_ACTIVITY)
    process_available_batches(
        warehouse, CUSTOMER_ACTIVITY, to_silver(bronze), process_batch
    )


def _upsert_aggregates(
    warehouse: Warehouse, table: Table, aggregates: DataFrame
) -> None:
    """Upsert each batch's updated rows from a low-cardinality streaming aggregation."""

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, table, changes, batch_id)

    ensure_stream_table(warehouse, table)
    process_available_batches(
        warehouse, table, aggregates, process_batch, output_mode="update"
    )


def _merge_activity(rows: DataFrame) -> DataFrame:
    purchase_dates = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list("buying_days")))
    )
    # Each customer has at most two rows here: one from the table and one from the batch.
    return (
        rows.groupBy("sk_cliente")
        .agg(
            F.sum("total_purchases").alias("total_purchases"),
            total("total_revenue").alias("total_revenue"),
            purchase_dates.alias("buying_days"),
        )
        .select(
            "*",
            F.size("buying_days").cast("bigint").alias("dias_compra"),
            F.array_min("buying_days").alias("first_purchase_date"),
            F.array_max("buying_days").alias("last_purchase_date"),
        )
    )
