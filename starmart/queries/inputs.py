"""Input DataFrames and warehouse setup shared by the queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import Result, run_concurrently
from starmart.jobs import refresh
from starmart.plans import bronze, star
from starmart.plans.silver import to_silver
from starmart.sources.dataset import Dataset
from starmart.sources.landing import write_landing_files
from starmart.sources.scratch import materialize, scratch_path
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import import_history, ingest
from starmart.tables import SILVER


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sale lines ingested so far."""
    return star.sale_lines(to_silver(Dataset(spark, data_dir).bronze()))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sale lines ingested so far, in the silver schema."""
    return to_silver(Dataset(spark, data_dir).bronze())


def pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sale lines from ERP exports that have not been ingested yet."""
    dataset = Dataset(spark, data_dir)
    records_df = bronze.records_from_tables(dataset.erp_files(), dataset.erp_records())
    # Checkpoint so that predicate pushdown does not re-parse the raw line for every quality rule.
    return star.sale_lines(to_silver(materialize(bronze.to_bronze(records_df))))


def landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the pending ERP exports to a new landing folder and return its path."""
    dataset = Dataset(spark, data_dir)
    landing_dir = scratch_path(spark, "landing")
    write_landing_files(dataset.erp_files(), dataset.erp_records(), landing_dir)
    return landing_dir


def run_with_landing_folder(
    spark: SparkSession, data_dir: str, job: Callable[[], Result]
) -> tuple[Result, str]:
    """Run `job` and `landing_folder` concurrently and return the job result and folder path.

    The job must not depend on the export files.
    """
    return tuple(
        run_concurrently(spark, [job, partial(landing_folder, spark, data_dir)])
    )


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def history_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose bronze table contains only the historical sales."""
    warehouse = empty_warehouse(spark)
    import_history(warehouse, Dataset(spark, data_dir).bronze())
    return warehouse


def ingested_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose bronze table contains only the pending exports."""
    warehouse = empty_warehouse(spark)
    ingest(warehouse, landing_folder(spark, data_dir))
    return warehouse


def gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with silver and the star schema built from the sales ingested so far."""
    warehouse = empty_warehouse(spark)
    refresh.refresh_silver(warehouse, Dataset(spark, data_dir).bronze())
    refresh.refresh_gold(warehouse, warehouse.read(SILVER))
    return warehouse


def refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and run one refresh over the historical sales and pending exports."""
    load_history = partial(history_warehouse, spark, data_dir)
    warehouse, landing_dir = run_with_landing_folder(spark, data_dir, load_history)
    refresh.run(warehouse, landing_dir)
    return warehouse
