"""Idempotent inserts and upserts on Parquet tables, safe to retry after a failure.

Each operation shuffles or rewrites only the part of the table that the batch affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.narrowing import likely_with_keys, with_keys
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.tables import Table


def find_new_rows(rows: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Anti-join `rows` with `existing` on all columns. `rows` must be materialized and null-free."""
    return rows.join(
        likely_with_keys(existing, rows.select(key)), rows.columns, "left_anti"
    )


def insert_unseen(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append rows not already in the table. A retry inserts only the rows still missing."""
    if warehouse.exists(table):
        rows = find_new_rows(materialize(rows), warehouse.read(table), list(table.key))
    warehouse.append(table, rows)


def upsert_batch(
    warehouse: Warehouse, table: Table, changes: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch exactly once into a table with small partitions.

    The affected partitions are fully staged before the table is modified. If a replayed batch is
    already staged, it is only republished, so a failure cannot lose data.
    """
    changes = materialize(changes)
    staging_dir = warehouse.path(table, "_staging", "rows")
    staged_marker = f"{staging_dir}/_BATCH_{batch_id}"

    if not warehouse.files.exists(staged_marker):
        partitions = [
            row[0] for row in changes.select(table.partition_by).distinct().collect()
        ]
        existing = warehouse.read(table).filter(
            F.col(table.partition_by).isin(partitions)
        )
        merged = existing.join(changes, list(table.key), "left_anti").unionByName(
            changes
        )
        table.conform(merged).write.mode("overwrite").parquet(staging_dir)
        warehouse.files.write_text(staged_marker)

    warehouse.overwrite_partitions(
        table, warehouse.spark.read.schema(table.ddl).parquet(staging_dir)
    )


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def rows_before(
    warehouse: Warehouse, table: Table, keys: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest row version written before `batch_id` for each of the given keys."""
    prior_versions = warehouse.read(table.versions).filter(F.col("batch_id") < batch_id)
    return table.newest(with_keys(prior_versions, keys))


def append_versions(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch into a versioned table, writing only the changed rows.

    `merge_fn` receives each key's change and its existing row, if any, both with the columns of
    `changes`, and returns one table row per key. Only earlier batches are read, so replaying a
    batch overwrites its previous output.
    """
    changes = materialize(changes)
    # Materialize first, because the write replaces files left by a previous attempt at this batch.
    existing = materialize(
        rows_before(warehouse, table, changes.select(*table.key), batch_id)
    )
    rows = merge_fn(existing.select(changes.columns).unionByName(changes))
    warehouse.append_batch(table.versions, with_batch_id(rows, batch_id), batch_id)


def compact(warehouse: Warehouse, table: Table) -> None:
    """Remove superseded rows from a versioned table. After a failure, rerun before any read.

    Versions superseded by the last batch are retained, because that batch may still be replayed.
    """
    versions = table.versions
    staging_dir = warehouse.path(table, "_staging", "rows")
    if warehouse.exists(versions):
        rows = warehouse.read(versions)
        is_last_batch = F.col("batch_id") == F.lit(
            rows.agg(F.max("batch_id")).first()[0]
        )
        compacted = table.newest(rows.filter(~is_last_batch)).union(
            rows.filter(is_last_batch)
        )
        compacted.write.mode("overwrite").parquet(staging_dir)
    warehouse.overwrite(
        versions, warehouse.spark.read.schema(versions.ddl).parquet(staging_dir)
    )
