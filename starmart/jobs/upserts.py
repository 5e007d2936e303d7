"""Incremental upserts of newly ingested rows into the monthly totals and the feature table.

After a full build or an upsert, each table records the last bronze batch it includes as a
high-water mark, and only later batches are applied. An upsert writes only the changed rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.money import total
from starmart.operators.frames import global_aggregate
from starmart.plans import features, reports
from starmart.plans.silver import to_silver
from starmart.plans.star import CUSTOMER, sale_lines, drop_anonymous_lines
from starmart.sources import merge
from starmart.sources.scratch import materialize
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import HISTORY_BATCH_ID
from starmart.tables import (
    BRONZE,
    CUSTOMER_FEATURES,
    CUSTOMER_PRODUCTS,
    FEATURE_COLUMNS,
    LATEST_SALES,
    MONTHLY_TOTALS,
    Table,
)

BatchHandler = Callable[[Warehouse, DataFrame, int], None]

_BEFORE_ANY_BATCH = HISTORY_BATCH_ID - 1
# Markers for the last bronze batch a table includes, and the last without its own row versions.
_INCLUDED, _MERGED = "INCLUDED", "MERGED"
# Invalidates those markers from the start of a rebuild until its overwrite clears all markers.
_REBUILDING_MARKER = "REBUILDING"


@dataclass(frozen=True)
class IncrementalTable:
    """A versioned table with handlers to `build` it from sale lines and to `add` a single batch."""

    table: Table
    build: BatchHandler
    add: BatchHandler

    def rebuild(self, warehouse: Warehouse) -> None:
        """Recompute the table from all bronze data and overwrite it."""
        last_batch_id = max(
            warehouse.settled_batch_ids(BRONZE), default=_BEFORE_ANY_BATCH
        )
        warehouse.mark(self.table.versions, _REBUILDING_MARKER, last_batch_id)
        self.build(
            warehouse, sale_lines(to_silver(warehouse.read(BRONZE))), last_batch_id
        )
        self._mark_merged(warehouse, last_batch_id)

    def catch_up(self, warehouse: Warehouse) -> int:
        """Apply pending bronze batches and return the previous high-water mark.

        Falls back to a full rebuild if the table is missing or its last build did not finish.
        """
        high_water_mark = self._last_included(warehouse)
        if high_water_mark is None:
            self.rebuild(warehouse)
            return _BEFORE_ANY_BATCH
        self._add_after(warehouse, high_water_mark)
        return high_water_mark

    def correct_from(self, warehouse: Warehouse, batch_id: int) -> None:
        """Replay bronze batches from `batch_id` after a change, or rebuild if that is impossible."""
        high_water_mark = self._last_included(warehouse)
        if high_water_mark is None or batch_id <= warehouse.last_mark(
            self.table.versions, _MERGED
        ):
            self.rebuild(warehouse)
        else:
            self._add_after(warehouse, min(high_water_mark, batch_id - 1))

    def compact(self, warehouse: Warehouse) -> None:
        """Apply pending batches, then drop superseded row versions to speed up reads."""
        self.catch_up(warehouse)
        high_water_mark = warehouse.last_mark(self.table.versions, _INCLUDED)
        merge.compact(warehouse, self.table)
        self._mark_merged(warehouse, high_water_mark)

    def _last_included(self, warehouse: Warehouse) -> int | None:
        if warehouse.last_mark(self.table.versions, _REBUILDING_MARKER) is not None:
            return None
        return warehouse.last_mark(self.table.versions, _INCLUDED)

    def _add_after(self, warehouse: Warehouse, high_water_mark: int) -> None:
        for batch_id in warehouse.settled_batch_ids(BRONZE):
            if batch_id > high_water_mark:
                bronze_df = warehouse.read_batches(BRONZE, [batch_id])
                self.add(warehouse, sale_lines(to_silver(bronze_df)), batch_id)
                warehouse.mark(self.table.versions, _INCLUDED, batch_id)

    def _mark_merged(self, warehouse: Warehouse, batch_id: int) -> None:
        for marker in (_MERGED, _INCLUDED):
            warehouse.mark(self.table.versions, marker, batch_id)


def upsert_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Upsert new rows into the totals by sale month and return every month with its merge state."""
    previous_batch_id = INCREMENTAL_MONTHLY_TOTALS.catch_up(warehouse)
    previous_versions = warehouse.read(MONTHLY_TOTALS.versions).filter(
        F.col("batch_id") <= previous_batch_id
    )
    previous_totals = MONTHLY_TOTALS.newest(previous_versions).selectExpr(
        "ano", "mes", "receita_total AS receita_before", "line_count AS lines_before"
    )
    added_lines = F.col("line_count") - F.coalesce("lines_before", F.lit(0))
    merge_state = F.when(F.col("lines_before").isNull(), "inserted").when(
        added_lines > 0, "updated"
    )
    return (
        warehouse.read(MONTHLY_TOTALS)
        .join(previous_totals, ["ano", "mes"], "left")
        .select(
            "ano",
            "mes",
            "receita_before",
            added_lines.alias("added_lines"),
            "receita_total",
            "lucro_total",
            merge_state.otherwise("untouched").alias("merge_state"),
        )
    )


def upsert_feature_table(warehouse: Warehouse) -> DataFrame:
    """Upsert new rows into the feature table and return every customer with their merge state.

    Customers with no new sale lines are marked `aged`: their recency tracks the latest sale date.
    """
    previous_batch_id = INCREMENTAL_FEATURES.catch_up(warehouse)
    first_batch_id = F.min("batch_id").over(Window.partitionBy(*CUSTOMER_FEATURES.key))
    merge_state = F.when(first_batch_id > previous_batch_id, "inserted").when(
        F.col("batch_id") > previous_batch_id, "updated"
    )
    versions = warehouse.read(CUSTOMER_FEATURES.versions)
    latest_df = CUSTOMER_FEATURES.newest(
        versions.withColumn("merge_state", merge_state.otherwise("aged"))
    )
    return _with_recency(warehouse, latest_df).select(*FEATURE_COLUMNS, "merge_state")


def read_feature_table(warehouse: Warehouse) -> DataFrame:
    """Read the feature table. Recency is computed on read to avoid rewriting every row daily."""
    return _with_recency(warehouse, warehouse.read(CUSTOMER_FEATURES)).select(
        *FEATURE_COLUMNS
    )


def _with_recency(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    latest_sale_date = global_aggregate(warehouse.read(LATEST_SALES), F.max("data_id"))
    return customers.withColumn(
        "recency_days", F.datediff(latest_sale_date, "last_purchase_date")
    )


def _build_monthly_totals(
    warehouse: Warehouse, lines: DataFrame, batch_id: int
) -> None:
    monthly_totals = merge.with_batch_id(reports.monthly_totals(lines), batch_id)
    warehouse.overwrite(MONTHLY_TOTALS.versions, monthly_totals)


def _merge_monthly_totals(
    warehouse: Warehouse, lines: DataFrame, batch_id: int
) -> None:
    def combine_totals(totals: DataFrame) -> DataFrame:
        amount_sums = (
            total(column).alias(column) for column in ("receita_total", "lucro_total")
        )
        line_count = F.sum("line_count").alias("line_count")
        return totals.groupBy(*MONTHLY_TOTALS.key).agg(line_count, *amount_sums)

    batch_totals = reports.monthly_totals(lines)
    merge.append_versions(
        warehouse, MONTHLY_TOTALS, batch_totals, batch_id, combine_totals
    )


def _build_features(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    customer_products = merge.with_batch_id(
        _get_customer_product_pairs(lines), batch_id
    )
    writes = [
        partial(warehouse.overwrite, CUSTOMER_PRODUCTS, customer_products),
        partial(warehouse.overwrite, LATEST_SALES, _get_latest_sale_date(lines)),
    ]
    run_concurrently(warehouse.spark, writes)
    totals = _aggregate_customer_totals(lines, warehouse.read(CUSTOMER_PRODUCTS))
    warehouse.overwrite(
        CUSTOMER_FEATURES.versions,
        merge.with_batch_id(_build_feature_rows(totals), batch_id),
    )


def _merge_features(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    warehouse.append_batch(LATEST_SALES, _get_latest_sale_date(lines), batch_id)
    existing_pairs = warehouse.read(CUSTOMER_PRODUCTS).filter(
        F.col("batch_id") < batch_id
    )
    batch_pairs = materialize(_get_customer_product_pairs(lines))
    new_pairs = materialize(
        merge.find_new_rows(batch_pairs, existing_pairs, list(CUSTOMER_PRODUCTS.key))
    )
    warehouse.append_batch(
        CUSTOMER_PRODUCTS, merge.with_batch_id(new_pairs, batch_id), batch_id
    )

    def combine_totals(totals: DataFrame) -> DataFrame:
        by_customer = totals.groupBy("sk_cliente", "nome_completo")
        return _build_feature_rows(by_customer.agg(*features.combined_totals()))

    batch_totals = _aggregate_customer_totals(lines, new_pairs)
    merge.append_versions(
        warehouse, CUSTOMER_FEATURES, batch_totals, batch_id, combine_totals
    )


def _aggregate_customer_totals(lines: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Aggregate `lines` by customer, given the customer-product pairs first seen in them."""
    new_product_counts = new_pairs.groupBy("sk_cliente").agg(
        F.count("*").alias("unique_products")
    )
    return (
        drop_anonymous_lines(lines)
        .groupBy("nome_completo")
        .agg(CUSTOMER.hashed_key(), *features.line_totals())
        .join(new_product_counts, "sk_cliente", "left")
    )


def _get_customer_product_pairs(lines: DataFrame) -> DataFrame:
    """Return distinct customer-product pairs, clustered by customer for better compression."""
    product_sets = features.product_sets(drop_anonymous_lines(lines), "nome_completo")
    keyed_df = product_sets.select(CUSTOMER.hashed_key(), "products")
    pairs = keyed_df.select("sk_cliente", F.explode("products").alias("product"))
    return pairs.select("sk_cliente", F.lower(F.hex("product")).alias("sk_produto"))


def _get_latest_sale_date(lines: DataFrame) -> DataFrame:
    return lines.agg(F.max("data_id").alias("data_id"))


def _build_feature_rows(totals: DataFrame) -> DataFrame:
    return features.with_derived_features(totals).selectExpr(*CUSTOMER_FEATURES.columns)


INCREMENTAL_MONTHLY_TOTALS = IncrementalTable(
    MONTHLY_TOTALS, _build_monthly_totals, _merge_monthly_totals
)
INCREMENTAL_FEATURES = IncrementalTable(
    CUSTOMER_FEATURES, _build_features, _merge_features
)
