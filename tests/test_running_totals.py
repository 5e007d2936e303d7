"""Test that streams and upserts match their batch equivalents across batches, failures and reruns."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart import tables
from starmart.jobs import refresh, upserts
from starmart.plans import features, reports
from starmart.queries import incremental
from starmart.sources.dataset import Dataset
from starmart.sources.merge import compact
from starmart.streaming import totals
from starmart.streaming.ingest import import_history, ingest
from starmart.streaming.runner import UntrackedRowsError
from starmart.streaming.star import maintain_star
from tests import samples
from tests.compare import assert_rows_equal, assert_star_matches, run_sql
from tests.failures import stopped_at
from tests.samples import (
    write_export,
    create_df,
    create_sale_lines_df,
    make_csv_record,
    make_sale,
)

# Replace empty strings with nulls, since CSV cannot distinguish the two.
SALES = [
    make_sale(
        **{column: None if value == "" else value for column, value in row.items()}
    )
    for row in samples.generate_dirty_sales(240, date(2023, 12, 1), 60, seed=3)
]
SALES_BATCHES = [SALES[start::3] for start in range(3)]


@pytest.fixture
def data(spark, tmp_path):
    """Create input tables with an empty bronze directory for `write_bronze_file` to populate."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    samples.write_dataset(data_dir)
    (data_dir / "bronze_vendas.parquet").unlink()
    (data_dir / "bronze_vendas.parquet").mkdir()
    return Dataset(spark, str(data_dir))


def write_bronze_file(dataset, rows):
    bronze_dir = Path(dataset.folder, "bronze_vendas.parquet")
    file_name = f"{len(list(bronze_dir.iterdir()))}.parquet"
    pq.write_table(
        samples.create_arrow_table(tables.BRONZE, rows), bronze_dir / file_name
    )


def simulate_partition_loss(warehouse, table):
    """Delete the last partition to simulate a failure during a partition overwrite."""
    shutil.rmtree(
        sorted(Path(warehouse.path(table)).glob(f"{table.partition_by}=*"))[-1]
    )


@pytest.mark.parametrize(
    ("maintain", "table", "statement"),
    [
        (
            totals.maintain_daily_revenue,
            tables.DAILY_REVENUE,
            incremental.STREAM_DAILY_REVENUE_SQL,
        ),
        (
            totals.maintain_load_quality,
            tables.LOAD_QUALITY,
            incremental.STREAM_LOAD_QUALITY_SQL,
        ),
    ],
    ids=["daily_revenue", "load_quality"],
)
def test_totals_recover_from_failed_partition_overwrite(
    warehouse, data, maintain, table, statement
):
    write_bronze_file(data, SALES_BATCHES[0])
    write_bronze_file(data, SALES_BATCHES[0] + SALES_BATCHES[1])
    with stopped_at("overwrite_partitions", table, after=True, skip=1):
        maintain(warehouse, data.bronze_stream(max_files=1))
    simulate_partition_loss(warehouse, table)

    write_bronze_file(data, SALES_BATCHES[2])
    expected = run_sql(statement, data.folder)
    for _ in range(2):
        maintain(warehouse, data.bronze_stream())
        assert_rows_equal(warehouse.read(table).select(expected.column_names), expected)


@pytest.mark.parametrize("after", [False, True])
def test_customer_activity_is_correct_after_failures_and_compaction(
    warehouse, data, after
):
    table = tables.CUSTOMER_ACTIVITY
    write_bronze_file(data, SALES_BATCHES[0])
    write_bronze_file(data, SALES_BATCHES[0] + SALES_BATCHES[1])
    with stopped_at("append_batch", table.versions, after=after, skip=1):
        totals.maintain_customer_activity(warehouse, data.bronze_stream(max_files=1))
    compact(warehouse, table)

    write_bronze_file(data, SALES_BATCHES[2])
    expected = run_sql(incremental.STREAM_CUSTOMER_ACTIVITY_SQL, data.folder)
    for _ in range(2):
        totals.maintain_customer_activity(warehouse, data.bronze_stream())
        assert_rows_equal(warehouse.read(table).select(expected.column_names), expected)

    version_count = warehouse.read(table.versions).count()
    with stopped_at("overwrite", table.versions, after=False):
        compact(warehouse, table)
    shutil.rmtree(warehouse.path(table.versions))
    compact(warehouse, table)
    assert_rows_equal(warehouse.read(table).select(expected.column_names), expected)
    assert warehouse.read(table.versions).count() < version_count


def test_late_arriving_sale_rewrites_only_its_partition(warehouse, data):
    write_bronze_file(
        data,
        [
            make_sale(data_venda=date(2022, 5, 1)),
            make_sale(data_venda=date(2024, 5, 1)),
        ],
    )
    totals.maintain_daily_revenue(warehouse, data.bronze_stream())
    recent_partition = Path(warehouse.path(tables.DAILY_REVENUE, "ano=2024"))
    initial_files = set(recent_partition.iterdir())

    write_bronze_file(data, [make_sale(data_venda=date(2022, 5, 1))])
    totals.maintain_daily_revenue(warehouse, data.bronze_stream())
    counts_df = warehouse.read(tables.DAILY_REVENUE).select("ano", "line_count")
    assert sorted(counts_df.collect()) == [(2022, 2), (2024, 1)]
    assert set(recent_partition.iterdir()) == initial_files


@pytest.mark.parametrize("after", [False, True])
def test_streaming_star_schema_matches_batch(warehouse, data, after):
    write_bronze_file(data, SALES_BATCHES[0])
    write_bronze_file(data, SALES_BATCHES[1])
    with stopped_at("append_batch", tables.FACT, after=after, skip=1):
        maintain_star(warehouse, data.bronze_stream(max_files=1))
    write_bronze_file(data, SALES_BATCHES[2])
    maintain_star(warehouse, data.bronze_stream())
    assert_star_matches(warehouse, data.bronze())


def test_stream_rejects_star_schema_with_untracked_rows(spark, warehouse, data):
    refresh.refresh_fact(warehouse, create_sale_lines_df(spark, [make_sale()]))
    with pytest.raises(UntrackedRowsError):
        maintain_star(warehouse, data.bronze_stream())


def ingest_remaining_batches(warehouse, landing):
    """Ingest each sales batch after the first as a separate bronze batch."""
    for file_number, rows in enumerate(SALES_BATCHES[1:]):
        write_export(
            landing, f"{file_number}.csv", [make_csv_record(**row) for row in rows]
        )
    ingest(warehouse, str(landing), max_files=1)


def build(incremental_table, warehouse, sales):
    import_history(warehouse, create_df(warehouse.spark, tables.BRONZE, sales))
    incremental_table.rebuild(warehouse)


def test_monthly_totals_process_each_file_exactly_once(spark, warehouse, landing):
    build(upserts.INCREMENTAL_MONTHLY_TOTALS, warehouse, SALES_BATCHES[0])
    ingest_remaining_batches(warehouse, landing)
    with stopped_at("append_batch", tables.MONTHLY_TOTALS.versions, after=True):
        upserts.upsert_monthly_totals(warehouse)
    upserts.INCREMENTAL_MONTHLY_TOTALS.compact(warehouse)
    upserts.upsert_monthly_totals(warehouse)

    rerun_df = upserts.upsert_monthly_totals(warehouse)
    assert {(row.merge_state, row.added_lines) for row in rerun_df.collect()} == {
        ("untouched", 0)
    }
    rebuilt_df = reports.monthly_totals(create_sale_lines_df(spark, SALES))
    assert_rows_equal(warehouse.read(tables.MONTHLY_TOTALS), rebuilt_df)


@pytest.mark.parametrize(
    "table", [tables.CUSTOMER_PRODUCTS, tables.CUSTOMER_FEATURES.versions], ids=str
)
def test_upserted_features_match_full_rebuild(spark, warehouse, landing, table):
    build(upserts.INCREMENTAL_FEATURES, warehouse, SALES_BATCHES[0])
    ingest_remaining_batches(warehouse, landing)
    with stopped_at("append_batch", table, after=True):
        upserts.upsert_feature_table(warehouse)
    upserts.upsert_feature_table(warehouse)

    rerun_df = upserts.upsert_feature_table(warehouse)
    assert {row.merge_state for row in rerun_df.collect()} == {"aged"}
    assert_rows_equal(
        rerun_df.drop("merge_state"),
        features.features_from_lines(create_sale_lines_df(spark, SALES)),
    )


@pytest.mark.parametrize(
    ("running", "revenue"),
    [
        (upserts.INCREMENTAL_MONTHLY_TOTALS, "receita_total"),
        (upserts.INCREMENTAL_FEATURES, "total_revenue"),
    ],
    ids=["months", "features"],
)
def test_upsert_after_rebuild_does_not_double_count(
    warehouse, landing, running, revenue
):
    build(running, warehouse, [make_sale()])
    write_export(landing, "a.csv", [make_csv_record()])
    ingest(warehouse, str(landing))
    for step in (running.catch_up, running.rebuild, running.catch_up):
        step(warehouse)
    assert warehouse.read(running.table).select(revenue).collect() == [(20,)]


@pytest.mark.parametrize(
    "named", [[], [make_sale(cliente="Costa, Rui")]], ids=["nobody", "somebody"]
)
def test_upserted_recency_uses_latest_sale_even_if_anonymous(warehouse, landing, named):
    build(
        upserts.INCREMENTAL_FEATURES,
        warehouse,
        [make_sale(data_venda=date(2024, 3, 7), cliente=None), *named],
    )
    write_export(landing, "late.csv", [make_csv_record(data_venda=date(2024, 3, 1))])
    ingest(warehouse, str(landing))
    features_df = upserts.upsert_feature_table(warehouse)
    assert features_df.filter("merge_state = 'inserted'").select(
        "recency_days"
    ).collect() == [(6,)]


def test_feature_upsert_handles_missing_table(spark, warehouse):
    import_history(warehouse, create_df(spark, tables.BRONZE, SALES))
    rebuilt_df = features.features_from_lines(create_sale_lines_df(spark, SALES))
    features_df = upserts.upsert_feature_table(warehouse)
    assert_rows_equal(
        features_df, rebuilt_df.selectExpr("*", "'inserted' AS merge_state")
    )
