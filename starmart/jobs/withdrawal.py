"""Delete the rows of ingested files from bronze and propagate the deletes to downstream tables."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import tables
from starmart.functions.money import GRAND_TOTAL_TYPE
from starmart.jobs import refresh, upserts
from starmart.operators.frames import union_all
from starmart.operators.narrowing import with_keys, exclude_keys
from starmart.plans.star import DIMENSIONS
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import has_checkpoint
from starmart.tables import BRONZE, FACT, SILVER, TRACED_BRONZE, Table

log = logging.getLogger(__name__)

_STREAMING_AGGREGATE_TABLES = (
    tables.DAILY_REVENUE,
    tables.LOAD_QUALITY,
    tables.CUSTOMER_ACTIVITY,
)


def withdraw_files(warehouse: Warehouse, source_files: DataFrame) -> None:
    """Delete the bronze rows with the given `source_file` values and update downstream tables.

    Only the affected bronze batches are rewritten, and the star schema and incremental tables
    reprocess only the data from those batches. Streaming sink tables are truncated, to be refilled
    by the stream's next run. Ingestion still tracks the files, so they are not ingested again.

    Both retained and deleted rows are journalled before any table is modified. Other jobs refuse
    to read bronze while a withdrawal is incomplete; any later call completes it first.
    """
    if pending_id := warehouse.unfinished_repair(BRONZE):
        _apply_withdrawal(warehouse, pending_id)

    source_files = materialize(source_files.select("source_file").distinct())
    batch_ids = _find_affected_batches(warehouse, source_files)
    if not batch_ids:
        log.info("Bronze holds no rows of these files")
        return
    withdrawal_id = (warehouse.last_mark(BRONZE, "WITHDRAWAL") or 0) + 1
    warehouse.mark(BRONZE, "WITHDRAWAL", withdrawal_id)
    for batch_id in batch_ids:
        batch_df = warehouse.read_batches(TRACED_BRONZE, [batch_id])
        warehouse.append_batch(
            _get_journal_table(withdrawal_id, "kept"),
            exclude_keys(batch_df, source_files),
            batch_id,
        )
        warehouse.append_batch(
            _get_journal_table(withdrawal_id, "removed"),
            with_keys(batch_df, source_files),
            batch_id,
        )
    _apply_withdrawal(warehouse, withdrawal_id)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Snapshot `rows` and `receita` for bronze, silver, the star schema and incremental tables."""

    def summarize_table(
        name: str, table: Table, revenue_col: str | None = None
    ) -> DataFrame:
        revenue: Column = (
            F.coalesce(F.sum(revenue_col), F.lit(0)) if revenue_col else F.lit(None)
        )
        return warehouse.read(table).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            revenue.cast(GRAND_TOTAL_TYPE).alias("receita"),
        )

    summaries = [
        summarize_table(BRONZE.layer, BRONZE),
        summarize_table(SILVER.layer, SILVER, "receita"),
        *(
            summarize_table(dimension.table.name, dimension.table)
            for dimension in DIMENSIONS
        ),
        summarize_table(FACT.name, FACT, "receita"),
        summarize_table("monthly_trend", tables.MONTHLY_TOTALS, "receita_total"),
        summarize_table("customer_features", tables.CUSTOMER_FEATURES, "total_revenue"),
    ]
    return materialize(union_all(summaries))


def _get_journal_table(withdrawal_id: int, subset: str) -> Table:
    return replace(TRACED_BRONZE, name=f"withdrawals/{withdrawal_id}/{subset}")


def _find_affected_batches(warehouse: Warehouse, source_files: DataFrame) -> list[int]:
    """Return the ids of bronze batches with rows from these files, scanning only `source_file`."""
    warehouse.settled_batch_ids(BRONZE)
    batch_id = F.regexp_extract(
        "_metadata.file_path", r"/batch_(-?\d+)/[^/]+$", 1
    ).cast("int")
    bronze_df = warehouse.read(TRACED_BRONZE).select(
        "source_file", batch_id.alias("batch")
    )
    affected_batches = with_keys(bronze_df, source_files).select("batch").distinct()
    return sorted(row.batch for row in affected_batches.collect())


def _apply_withdrawal(warehouse: Warehouse, withdrawal_id: int) -> None:
    """Apply a journalled withdrawal. Every step is idempotent."""
    retained_table = _get_journal_table(withdrawal_id, "kept")
    batch_ids = warehouse.batch_ids(retained_table)
    with warehouse.repairing(BRONZE, withdrawal_id):
        for batch_id in batch_ids:
            retained_df = warehouse.read_batches(retained_table, [batch_id])
            warehouse.append_batch(TRACED_BRONZE, retained_df, batch_id)

        # Reset streaming sinks, since a stream would treat the rewritten files as new rows.
        sink_tables = [
            table
            for table in _STREAMING_AGGREGATE_TABLES
            if has_checkpoint(warehouse, table)
        ]
        if has_checkpoint(warehouse, FACT):
            sink_tables += refresh.DERIVED_TABLES
        elif any(map(warehouse.exists, refresh.DERIVED_TABLES)):
            refresh.propagate_deletes(
                warehouse,
                batch_ids,
                warehouse.read(_get_journal_table(withdrawal_id, "removed")),
            )
        for table in sink_tables:
            warehouse.clear(table)
            log.warning("%s was emptied; run its stream to fill it again", table)

        for incremental in (
            upserts.INCREMENTAL_MONTHLY_TOTALS,
            upserts.INCREMENTAL_FEATURES,
        ):
            if warehouse.files.exists(warehouse.path(incremental.table)):
                incremental.correct_from(warehouse, batch_ids[0])
    log.info("Withdrawal %d rewrote the bronze batches %s", withdrawal_id, batch_ids)
