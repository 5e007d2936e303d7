"""Ingest ERP exports from the landing directory into the append-only bronze table."""

import logging

from pyspark.sql import DataFrame

from starmart.functions.csv_fields import CsvFormat
from starmart.plans import bronze
from starmart.sources.files import MAX_FILES_PER_BATCH, session_for_small_files
from starmart.sources.landing import stream_lines
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import (
    UntrackedRowsError,
    process_available_batches,
    has_checkpoint,
)
from starmart.tables import BRONZE, TRACED_BRONZE

log = logging.getLogger(__name__)

# Streaming batch IDs start at 0, so this cannot collide with them.
HISTORY_BATCH_ID = -1


def import_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Seed bronze with historical rows ingested elsewhere. This is idempotent."""
    committed_ids = warehouse.batch_ids(BRONZE)
    if HISTORY_BATCH_ID in committed_ids:
        log.info("%s already has its history", BRONZE)
    elif committed_ids:
        raise ValueError(
            f"History must be imported before the first ingestion into {BRONZE}"
        )
    else:
        warehouse.append_batch(BRONZE, history, HISTORY_BATCH_ID)


def ingest(
    warehouse: Warehouse,
    landing_dir: str,
    max_files: int = MAX_FILES_PER_BATCH,
    csv: CsvFormat = CsvFormat(),
) -> None:
    """Append all new landing files to bronze, then stop.

    Files are identified by path, which is recorded on every row, and must be immutable once they
    have their final name. Each file is ingested exactly once across reruns and failures. Files
    with missing or unknown headers are ingested with a warning.
    The stream runs in a separate session, so the caller's config is unchanged.
    """
    warehouse.require_repaired(BRONZE)
    committed_ids = set(warehouse.batch_ids(BRONZE))
    if committed_ids - {HISTORY_BATCH_ID} and not has_checkpoint(warehouse, BRONZE):
        raise UntrackedRowsError(
            f"{BRONZE} in {warehouse.root} has lost its checkpoint"
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        # Skip committed batches on replay, since downstream jobs may already have read them.
        if batch_id not in committed_ids:
            headers = materialize(bronze.extract_batch_headers(lines))
            _warn_unmatched_headers(headers, csv)
            rows = bronze.to_bronze(
                bronze.records_from_batch(lines, headers, csv), csv, "file_id"
            )
            rows_with_source = rows.withColumnRenamed("file_id", "source_file")
            warehouse.append_batch(TRACED_BRONZE, rows_with_source, batch_id)
            log.info("Appended batch %d to %s", batch_id, BRONZE)

    warehouse.create(BRONZE)
    spark = session_for_small_files(warehouse.spark)
    process_available_batches(
        warehouse,
        BRONZE,
        stream_lines(spark, landing_dir, max_files, csv),
        process_batch,
    )


def _warn_unmatched_headers(headers: DataFrame, csv: CsvFormat) -> None:
    """Warn about each file's missing and unknown headers. The batch file limit bounds the output."""
    unmatched = headers.select("file_id", *bronze.unmatched_headers(csv))
    for path, missing, extra in unmatched.filter(
        "missing_headers || extra_headers != ''"
    ).collect():
        if missing:
            log.warning("%s lacks the headers: %s", path, missing)
        if extra:
            log.warning("%s has unknown headers: %s", path, extra)
