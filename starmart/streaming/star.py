"""Incrementally update silver and the star schema from a bronze stream."""

from functools import partial

from pyspark.sql import DataFrame

from starmart.jobs.refresh import DERIVED_TABLES, extend_star
from starmart.sources.warehouse import Warehouse
from starmart.streaming.runner import (
    ensure_stream_table,
    process_available_batches,
    has_checkpoint,
)
from starmart.tables import FACT


def maintain_star(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Clean each batch, append it to the silver and fact tables, and insert new dimension rows.

    Use this when bronze is populated externally. It replaces `jobs.refresh` in an environment,
    and raises an error if the star schema was already built by that job.
    """
    if not has_checkpoint(warehouse, FACT):
        for table in DERIVED_TABLES:
            ensure_stream_table(warehouse, table)
    process_available_batches(warehouse, FACT, bronze, partial(extend_star, warehouse))
