"""Run a streaming query into a table until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.sources.warehouse import Warehouse
from starmart.tables import Table

ApplyBatch = Callable[[DataFrame, int], None]

# The checkpoint is stored in the table directory, so the two are copied, dropped and overwritten
# together. Spark ignores directories with a leading underscore when reading data.
_CHECKPOINT = "_checkpoint"


class UntrackedRowsError(RuntimeError):
    """Raised when a table has rows but no checkpoint, so a new stream would duplicate them."""


def has_checkpoint(warehouse: Warehouse, table: Table) -> bool:
    return warehouse.files.exists(warehouse.path(table, _CHECKPOINT))


def ensure_stream_table(warehouse: Warehouse, table: Table) -> None:
    """Create the sink table if missing, or verify that it is empty or has a checkpoint."""
    if has_checkpoint(warehouse, table):
        return
    if not warehouse.exists(table):
        warehouse.create(table)
    elif not warehouse.read(table.versions).isEmpty():
        raise UntrackedRowsError(
            f"{table} in {warehouse.root} was not written by this stream"
        )


def process_available_batches(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    apply_batch: ApplyBatch,
    output_mode: str = "append",
) -> None:
    """Call `apply_batch(rows, batch_id)` on all input not yet processed for `table`, then return.

    After a failure Spark replays the last batch with the same rows and ID, so `apply_batch` must
    be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(table, _CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
