"""Refresh the silver layer and the gold star schema from bronze."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.csv_fields import CsvFormat
from starmart.functions.money import total
from starmart.operators.expectations import failure_report
from starmart.operators.frames import union_all
from starmart.operators.narrowing import broadcast_if_small, likely_with_keys, with_keys
from starmart.plans import quality, silver
from starmart.plans.star import DIMENSIONS, Dimension, Star, sale_lines, to_fact
from starmart.sources.files import MAX_FILES_PER_BATCH
from starmart.sources.merge import insert_unseen
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import ingest
from starmart.tables import BRONZE, FACT, QUARANTINE, SILVER

log = logging.getLogger(__name__)

DERIVED_TABLES = (SILVER, *(dimension.table for dimension in DIMENSIONS), FACT)

# Each derived table records its last processed bronze batch as a high-water mark. The marker is
# stored in the table's directory, so any other overwrite removes it and the next run rebuilds.
_PROGRESS_MARKER = "INCLUDED"


def run(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    csv: CsvFormat = CsvFormat(),
    full: bool = False,
    count_failures: bool = False,
    max_files: int = MAX_FILES_PER_BATCH,
) -> None:
    """Ingest new files, then refresh silver and gold from bronze.

    Rerunning completes an interrupted run and is otherwise a no-op if there are no new files.
    """
    ingest(warehouse, landing_dir, max_files, csv)
    catch_up(warehouse, full=full, count_failures=count_failures)


def catch_up(
    warehouse: Warehouse, *, full: bool = False, count_failures: bool = False
) -> None:
    """Bring silver and gold up to date with bronze, incrementally where possible.

    Cleaning is row-level and dimensions are insert-only, so processing just the new bronze batches
    is equivalent to a full rebuild, and only their keys need validation. Set `full` after changing
    the cleaning rules. `count_failures` rescans the processed batches to log how many rows fail
    each rule.
    """
    batch_ids = warehouse.settled_batch_ids(BRONZE)
    high_water_mark = None if full else _last_included_batch(warehouse)

    if high_water_mark is None:
        bronze = warehouse.read(BRONZE)
        refresh_silver(warehouse, bronze)
        refresh_gold(warehouse, warehouse.read(SILVER))
        check_dimensions(warehouse, *DIMENSIONS)
    elif pending_ids := [
        batch_id for batch_id in batch_ids if batch_id > high_water_mark
    ]:
        bronze = warehouse.read_batches(BRONZE, pending_ids)
        # Write under the first pending batch ID, which is stable on retry even if more arrive.
        lines = extend_star(warehouse, bronze, pending_ids[0])
        check_dimensions(warehouse, *DIMENSIONS, on_lines=lines)
    else:
        log.info("No new bronze rows; the star is up to date")
        return

    if batch_ids:
        _mark_included(warehouse, batch_ids[-1])
    if count_failures:
        log_rule_failures(bronze)


def propagate_deletes(
    warehouse: Warehouse, changed_batch_ids: Sequence[int], deleted_df: DataFrame
) -> None:
    """Propagate row deletions from the changed bronze batches to silver and gold.

    Only the affected silver and fact partitions are rewritten, plus any dimension that loses a
    member. Falls back to a full rebuild if a previous one merged the changed batches with others.
    """
    high_water_mark = _last_included_batch(warehouse)
    partition_ids = warehouse.batch_ids(SILVER)
    is_complete = not any(map(warehouse.has_unfinished_batch, (SILVER, FACT)))
    if (
        high_water_mark is None
        or not is_complete
        or min(changed_batch_ids) < min([*partition_ids, high_water_mark + 1])
    ):
        catch_up(warehouse, full=True)
        return

    # A partition past the high-water mark is from an interrupted run; add all new batches to it.
    batch_ids = warehouse.batch_ids(BRONZE)
    last_id = (
        batch_ids[-1]
        if partition_ids and partition_ids[-1] > high_water_mark
        else high_water_mark
    )
    for start_id, end_id in pairwise([*partition_ids, last_id + 1]):
        source_batch_ids = [
            batch_id for batch_id in batch_ids if start_id <= batch_id < end_id
        ]
        if start_id > high_water_mark or set(source_batch_ids) & set(changed_batch_ids):
            extend_star(
                warehouse, warehouse.read_batches(BRONZE, source_batch_ids), start_id
            )
    _mark_included(warehouse, last_id)

    deleted_lines = sale_lines(silver.to_silver(deleted_df))
    remaining_lines = sale_lines(warehouse.read(SILVER))
    cleanup_tasks = [
        partial(
            _drop_orphaned_members, warehouse, dimension, deleted_lines, remaining_lines
        )
        for dimension in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, cleanup_tasks)
    _mark_included(warehouse, last_id)


def refresh_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Overwrite silver with the cleaned `bronze` rows that pass validation."""
    warehouse.overwrite(SILVER, silver.to_silver(bronze))


def log_rule_failures(bronze: DataFrame) -> None:
    """Log the failed and checked row counts for each silver rule that has failures."""
    report_df = failure_report(silver.checked_rows(bronze), silver.SILVER_RULES)
    for row in report_df.filter("failed_rows > 0").collect():
        log.info(
            "%d of %d rows fail %s", row.failed_rows, row.checked_rows, row.rule_name
        )


def refresh_quarantine(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Overwrite the quarantine table with rows rejected by silver, for correction at the source."""
    warehouse.overwrite(QUARANTINE, silver.rejected_rows(bronze))


def refresh_dimension(
    warehouse: Warehouse, dimension: Dimension, lines: DataFrame
) -> None:
    """Rebuild one dimension from the given sale lines and validate it."""
    warehouse.overwrite(dimension.table, dimension.members(lines))
    check_dimensions(warehouse, dimension)


def refresh_fact(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite the fact table with one row per sale line."""
    warehouse.overwrite(FACT, to_fact(lines))


def refresh_gold(warehouse: Warehouse, silver_df: DataFrame) -> None:
    """Rebuild all five gold tables from silver. They are independent, so writes run in parallel."""
    lines = sale_lines(silver_df)
    dimension_tasks = [
        partial(warehouse.overwrite, dimension.table, dimension.members(lines))
        for dimension in DIMENSIONS
    ]
    run_concurrently(
        warehouse.spark, [partial(refresh_fact, warehouse, lines), *dimension_tasks]
    )


def extend_star(warehouse: Warehouse, bronze: DataFrame, batch_id: int) -> DataFrame:
    """Idempotently append bronze rows to silver and gold, and return their sale lines."""
    warehouse.append_batch(SILVER, silver.to_silver(bronze), batch_id)
    lines = sale_lines(warehouse.read_batches(SILVER, [batch_id]))
    # Load dimensions before the fact table so readers never see an orphaned foreign key.
    insert_members(warehouse, lines)
    warehouse.append_batch(FACT, to_fact(lines), batch_id)
    return lines


def insert_members(
    warehouse: Warehouse, lines: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Insert new members from `lines` into each dimension."""
    insert_tasks = [
        partial(insert_unseen, warehouse, dimension.table, dimension.members(lines))
        for dimension in dimensions
    ]
    run_concurrently(warehouse.spark, insert_tasks)


def upsert_dimensions(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new members and return each key's state: `inserted`, `matched` or `untouched`."""
    existing_members = {
        dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }
    insert_members(warehouse, lines)

    def get_merge_states(dimension: Dimension) -> DataFrame:
        key = dimension.key
        incoming_df = materialize(dimension.members(lines).select(key).distinct())
        matched_df = with_keys(existing_members[dimension], incoming_df).selectExpr(
            key, "'matched' AS state"
        )
        states_df = incoming_df.join(matched_df.distinct(), key, "left").fillna(
            {"state": "inserted"}
        )
        key_counts_df = _count_members_per_key(
            dimension, warehouse.read(dimension.table)
        )
        return key_counts_df.join(
            broadcast_if_small(materialize(states_df)), key, "left"
        ).select(
            F.lit(dimension.table.name).alias("table_name"),
            F.col(key).alias("surrogate_key"),
            F.col("count").alias("member_rows"),
            F.coalesce("state", F.lit("untouched")).alias("merge_state"),
        )

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(get_merge_states, dim) for dim in DIMENSIONS]
        )
    )


def check_dimensions(
    warehouse: Warehouse, *dimensions: Dimension, on_lines: DataFrame | None = None
) -> list[Row]:
    """Log and return duplicate-key and null violations in the dimension tables, without raising.

    If `on_lines` is given, only keys from those sale lines that could collide are checked.
    """

    def get_members_to_check(dimension: Dimension) -> DataFrame:
        members_df = warehouse.read(dimension.table)
        if on_lines is None:
            return members_df
        keys_to_check_df = (
            on_lines.filter(dimension.can_collide()).select(dimension.key).distinct()
        )
        return with_keys(members_df.filter(dimension.can_collide()), keys_to_check_df)

    checks_df = union_all(
        quality.check_dimension_members(dim, get_members_to_check(dim))
        for dim in dimensions
    )
    violations = checks_df.filter("duplicate_keys > 0 OR rows_with_nulls > 0").collect()
    for row in violations:
        log.warning(
            "%s has %d keys held by several members and %d rows with a null",
            row.table_name,
            row.duplicate_keys,
            row.rows_with_nulls,
        )
    return violations


def load_star(warehouse: Warehouse) -> Star:
    """Load the star schema. Fact files are listed first so that every foreign key resolves."""
    fact_df = warehouse.read(FACT)
    return Star(
        fact_df,
        {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS},
    )


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Return control totals for the seven stored tables. Silver and fact totals must match."""

    def summarize(name: str, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), *agg_exprs
        )

    amount_totals = (
        total("receita").alias("receita_total"),
        total("lucro").alias("lucro_total"),
    )
    star = load_star(warehouse)
    summaries = [
        summarize(BRONZE.layer, warehouse.read(BRONZE)),
        summarize(SILVER.layer, warehouse.read(SILVER), *amount_totals),
        *(
            summarize(
                dim.table.name,
                members_df,
                F.count_distinct(dim.key).alias("distinct_keys"),
            )
            for dim, members_df in star.dimensions.items()
        ),
        summarize(FACT.name, star.fact, *amount_totals),
    ]
    return union_all(summaries).select(
        "table_name", "row_count", "distinct_keys", "receita_total", "lucro_total"
    )


def _count_members_per_key(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Count members per surrogate key, shuffling only the rows whose keys can collide."""
    unique_keys_df = members_df.filter(~dimension.can_collide()).select(
        dimension.key, F.lit(1).alias("count")
    )
    return (
        members_df.filter(dimension.can_collide())
        .groupBy(dimension.key)
        .count()
        .union(unique_keys_df)
    )


def _drop_orphaned_members(
    warehouse: Warehouse, dimension: Dimension, gone: DataFrame, left: DataFrame
) -> None:
    """Rebuild a dimension from the remaining lines (`left`) if deleting `gone` orphans a member."""
    candidates_df = materialize(dimension.members(gone))
    referenced_df = dimension.members(
        likely_with_keys(left, candidates_df.select(dimension.key))
    )
    if not candidates_df.join(
        referenced_df, candidates_df.columns, "left_anti"
    ).isEmpty():
        warehouse.overwrite(dimension.table, dimension.members(left))


def _mark_included(warehouse: Warehouse, batch_id: int) -> None:
    for table in DERIVED_TABLES:
        warehouse.mark(table, _PROGRESS_MARKER, batch_id)


def _last_included_batch(warehouse: Warehouse) -> int | None:
    high_water_marks = [
        warehouse.last_mark(table, _PROGRESS_MARKER) for table in DERIVED_TABLES
    ]
    return None if None in high_water_marks else min(high_water_marks)
