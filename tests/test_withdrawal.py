"""Test that every table matches a rebuild from the remaining rows after a file is withdrawn."""

from datetime import date
from pathlib import Path

import pytest

from starmart import tables
from starmart.jobs import refresh, upserts
from starmart.jobs.withdrawal import withdraw_files
from starmart.plans import features, reports
from starmart.plans.silver import to_silver
from starmart.plans.star import sale_lines
from starmart.sources.warehouse import TableNotReadyError
from starmart.streaming.ingest import import_history, ingest
from starmart.streaming.totals import maintain_daily_revenue
from tests.compare import assert_rows_equal, assert_star_matches
from tests.failures import stopped_at
from tests.samples import write_export, create_df, make_csv_record, make_sale

ONLY_IN_WRONG_FILE = make_csv_record(
    data_venda=date(2025, 5, 1),
    produto="Cabo",
    cliente="Lima, Eva",
    localidade="Peru - Sul",
)


def run_nightly_pipeline(warehouse, landing):
    refresh.run(warehouse, str(landing))
    upserts.INCREMENTAL_MONTHLY_TOTALS.catch_up(warehouse)
    upserts.INCREMENTAL_FEATURES.catch_up(warehouse)


def get_wrong_file_df(warehouse):
    wrong_rows_df = warehouse.read(tables.TRACED_BRONZE).filter(
        "source_file LIKE '%wrong.csv'"
    )
    return warehouse.spark.createDataFrame(
        wrong_rows_df.select("source_file").toArrow()
    )


def assert_tables_consistent_with_bronze(warehouse):
    bronze_df = warehouse.read(tables.BRONZE)
    lines_df = sale_lines(to_silver(bronze_df))
    assert_star_matches(warehouse, bronze_df)
    assert_rows_equal(
        warehouse.read(tables.MONTHLY_TOTALS), reports.monthly_totals(lines_df)
    )
    assert_rows_equal(
        upserts.read_feature_table(warehouse), features.features_from_lines(lines_df)
    )


def test_interrupted_withdrawal_resumes_and_persists_across_runs(
    spark, warehouse, landing
):
    import_history(warehouse, create_df(spark, tables.BRONZE, [make_sale()]))
    run_nightly_pipeline(warehouse, landing)
    history_files = set(Path(warehouse.path(tables.FACT)).glob("*.parquet"))
    write_export(
        landing, "right.csv", [make_csv_record(), make_csv_record(cliente="Costa, Rui")]
    )
    write_export(landing, "wrong.csv", [make_csv_record(), ONLY_IN_WRONG_FILE])
    run_nightly_pipeline(warehouse, landing)
    files_df = get_wrong_file_df(warehouse)
    traced_df = warehouse.read(tables.TRACED_BRONZE)
    remaining_rows = traced_df.filter(
        "(source_file LIKE '%wrong.csv') IS NOT TRUE"
    ).toArrow()

    with stopped_at("append_batch", tables.SILVER, after=True):
        withdraw_files(warehouse, files_df)
    with pytest.raises(TableNotReadyError, match="run it again"):
        run_nightly_pipeline(warehouse, landing)
    for _ in range(2):
        withdraw_files(warehouse, files_df)
    assert_rows_equal(warehouse.read(tables.TRACED_BRONZE), remaining_rows)
    assert set(Path(warehouse.path(tables.FACT)).glob("*.parquet")) == history_files

    write_export(landing, "later.csv", [make_csv_record(produto="Tela")])
    run_nightly_pipeline(warehouse, landing)
    assert warehouse.read(tables.BRONZE).count() == 4
    assert_tables_consistent_with_bronze(warehouse)


def test_withdraws_file_from_initial_load_and_streaming_totals(warehouse, landing):
    write_export(landing, "right.csv", [make_csv_record()])
    write_export(landing, "wrong.csv", [make_csv_record(), ONLY_IN_WRONG_FILE])
    run_nightly_pipeline(warehouse, landing)
    maintain_daily_revenue(warehouse, warehouse.stream(tables.BRONZE))

    withdraw_files(warehouse, get_wrong_file_df(warehouse))
    assert_tables_consistent_with_bronze(warehouse)
    maintain_daily_revenue(warehouse, warehouse.stream(tables.BRONZE))
    assert warehouse.read(tables.DAILY_REVENUE).select("line_count").collect() == [(1,)]


def test_file_withdrawn_before_refresh_is_excluded_from_star_schema(warehouse, landing):
    write_export(landing, "first.csv", [make_csv_record()])
    refresh.run(warehouse, str(landing))
    write_export(landing, "right.csv", [make_csv_record(cliente="Costa, Rui")])
    write_export(landing, "wrong.csv", [ONLY_IN_WRONG_FILE])
    ingest(warehouse, str(landing))

    withdraw_files(warehouse, get_wrong_file_df(warehouse))
    refresh.run(warehouse, str(landing))
    assert warehouse.read(tables.FACT).count() == 2
    assert_star_matches(warehouse, warehouse.read(tables.BRONZE))
