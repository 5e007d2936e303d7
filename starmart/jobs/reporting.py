"""Publish business reports from the gold star schema."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.money import GRAND_TOTAL_TYPE
from starmart.jobs.refresh import load_star
from starmart.operators.frames import union_all
from starmart.plans import reports
from starmart.plans.reports import REPORTS, Report
from starmart.plans.star import CUSTOMER, DATE, LOCATION, PRODUCT, Dimension, sale_lines
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.tables import SILVER, Table


def publish_reports(warehouse: Warehouse) -> DataFrame:
    """Overwrite each `reports/<name>` table and return its written row count and control total.

    The fact table is scanned three times: by product, by customer, and by date and location.
    """
    spark = warehouse.spark
    star = load_star(warehouse)

    def roll_up(dimension: Dimension) -> dict[Dimension, DataFrame]:
        return {dimension: materialize(reports.star_rollup(star, dimension))}

    def roll_up_date_and_location() -> dict[Dimension, DataFrame]:
        sales_df = materialize(reports.sales_by_day_and_place(star))
        location_df = reports.location_rollup(
            star, sales_df, sale_lines(warehouse.read(SILVER))
        )
        return {
            DATE: materialize(reports.date_rollup(star, sales_df)),
            LOCATION: materialize(location_df),
        }

    rollup_tasks = [
        partial(roll_up, PRODUCT),
        partial(roll_up, CUSTOMER),
        roll_up_date_and_location,
    ]
    rollups = ChainMap(*run_concurrently(spark, rollup_tasks))

    def publish(report: Report) -> DataFrame:
        report_df = report.build(rollups[report.dimension])
        table = Table("reports", report.name, dict(report_df.dtypes))
        warehouse.overwrite(table, report_df)
        return warehouse.read(table).agg(
            F.lit(report.name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(report.amount), F.lit(0))
            .cast(GRAND_TOTAL_TYPE)
            .alias("amount_total"),
        )

    return union_all(
        run_concurrently(spark, [partial(publish, report) for report in REPORTS])
    )
