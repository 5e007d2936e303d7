"""Audit a landing directory and report per-file ingestion statistics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.csv_fields import CsvFormat
from starmart.functions.money import total
from starmart.plans import export_audit, silver
from starmart.sources.landing import read_exports
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import ingest
from starmart.tables import FILE_AUDIT, RESCUED_VALUES, TRACED_BRONZE


def audit_folder(
    warehouse: Warehouse, landing_dir: str, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Overwrite the file audit and rescued values tables from a directory, without ingesting it."""
    files, lines = read_exports(warehouse.spark, landing_dir, csv)
    results_by_table = {
        FILE_AUDIT: export_audit.file_audit(files, lines, csv),
        RESCUED_VALUES: export_audit.rescued_values(files, lines, csv),
    }
    write_tasks = [
        partial(
            warehouse.overwrite, table, df.withColumnRenamed("file_id", "source_file")
        )
        for table, df in results_by_table.items()
    ]
    run_concurrently(warehouse.spark, write_tasks)
    return warehouse.read(FILE_AUDIT)


def audit_and_ingest(
    warehouse: Warehouse, landing_dir: str, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Audit and ingest a directory; return per-file findings and bronze and silver row counts."""
    audit_df = audit_folder(warehouse, landing_dir, csv)
    ingest(warehouse, landing_dir, csv=csv)

    rescued_counts_df = warehouse.read(RESCUED_VALUES).groupBy("source_file").count()
    is_valid = F.col("outcome") == "kept"
    ingest_stats_df = (
        warehouse.read(TRACED_BRONZE)
        .select(
            "source_file",
            silver.validation_outcome().alias("outcome"),
            *silver.cleaned_columns(),
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(is_valid).alias("silver_rows"),
            total("receita", where=is_valid).alias("receita_total"),
        )
    )
    return (
        audit_df.join(rescued_counts_df, "source_file", "left")
        .join(ingest_stats_df, "source_file", "left")
        .select(
            "source_file",
            "missing_headers",
            "extra_headers",
            "noise_values",
            (F.col("short_records") + F.col("long_records")).alias("ragged_records"),
            F.col("count").alias("rescued_values"),
            *ingest_stats_df.columns[1:],
        )
        .fillna(0)
    )
