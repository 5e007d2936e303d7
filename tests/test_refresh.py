"""Test that the refreshed star schema matches a full rebuild regardless of batching or failures."""

from datetime import date
from pathlib import Path

import pytest

from starmart import Warehouse, tables
from starmart.jobs import analysis, refresh
from starmart.plans import quality, reports, star
from starmart.sources.warehouse import TableNotReadyError
from tests.compare import assert_rows_equal, assert_star_matches
from tests.failures import stopped_at
from tests.samples import (
    write_export,
    create_df,
    create_sale_lines_df,
    generate_dirty_sales,
    make_csv_record,
    make_sale,
)


def write_sales_export(landing, file_number):
    rows = generate_dirty_sales(40, date(2024, 1, 1), 90, seed=file_number)
    write_export(
        landing, f"{file_number}.csv", [make_csv_record(**row) for row in rows]
    )


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_incremental_runs_append_only_new_batches(warehouse, landing):
    write_sales_export(landing, 1)
    refresh.run(warehouse, str(landing))
    initial_files = list_data_files(warehouse)

    refresh.run(warehouse, str(landing))
    assert list_data_files(warehouse) == initial_files

    write_sales_export(landing, 2)
    write_sales_export(landing, 3)
    refresh.run(warehouse, str(landing), max_files=1)
    assert list_data_files(warehouse) > initial_files
    assert_star_matches(warehouse, warehouse.read(tables.BRONZE))

    refresh.run(warehouse, str(landing), full=True)
    assert_star_matches(warehouse, warehouse.read(tables.BRONZE))


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("append_batch", tables.SILVER),
        ("append", tables.DIM_CUSTOMER),
        ("append_batch", tables.FACT),
    ],
    ids=str,
)
def test_refresh_recovers_from_interrupted_run(warehouse, landing, method, table):
    write_sales_export(landing, 1)
    refresh.run(warehouse, str(landing))
    write_sales_export(landing, 2)
    with stopped_at(method, table, after=True):
        refresh.run(warehouse, str(landing))
    write_sales_export(landing, 3)
    refresh.run(warehouse, str(landing))
    assert_star_matches(warehouse, warehouse.read(tables.BRONZE))


def test_uncommitted_files_from_killed_insert_are_not_published(spark, warehouse):
    lines_df = create_sale_lines_df(spark, [make_sale()])
    refresh.insert_members(warehouse, lines_df, [star.CUSTOMER])
    # Move the files back to the staging directory that holds task output until the job commits.
    for path in list_data_files(warehouse):
        task_dir = path.parent / "_temporary" / "0" / "task_1_m_0"
        task_dir.mkdir(parents=True, exist_ok=True)
        path.rename(task_dir / path.name)

    refresh.insert_members(warehouse, lines_df, [star.CUSTOMER])
    assert warehouse.read(tables.DIM_CUSTOMER).count() == 1


def test_externally_overwritten_table_is_rebuilt(spark, warehouse, landing):
    write_sales_export(landing, 1)
    refresh.run(warehouse, str(landing))
    refresh.refresh_fact(warehouse, create_sale_lines_df(spark, [make_sale()]))
    refresh.run(warehouse, str(landing))
    assert_star_matches(warehouse, warehouse.read(tables.BRONZE))


@pytest.mark.parametrize("asked", [False, True])
def test_logs_rule_failure_counts_only_when_requested(spark, warehouse, caplog, asked):
    sales = [make_sale(), make_sale(marca=None), make_sale(data_venda=None, marca=None)]
    warehouse.append_batch(tables.BRONZE, create_df(spark, tables.BRONZE, sales), 0)
    with caplog.at_level("INFO", "starmart"):
        refresh.catch_up(warehouse, count_failures=asked)
    assert caplog.messages == ["1 of 2 rows fail valid_marca"] * asked


def test_reregistered_tables_show_new_rows(spark, warehouse, tmp_path):
    def count_fact_rows(target_warehouse):
        return analysis.run_sql(
            target_warehouse, "SELECT count(*) FROM gold.fct_vendas"
        ).first()[0]

    prod = Warehouse(spark, str(tmp_path), "prod")
    fact_df = star.to_fact(create_sale_lines_df(spark, [make_sale()]))
    prod.append_batch(tables.FACT, fact_df, 0)
    for batch_id in range(2):
        warehouse.append_batch(tables.FACT, fact_df, batch_id)
        assert count_fact_rows(warehouse) == batch_id + 1
    assert (count_fact_rows(prod), count_fact_rows(warehouse)) == (1, 2)


def test_key_collision_with_existing_member_is_reported(warehouse, landing, caplog):
    for file_number, (name, category) in enumerate([("A|B", "C"), ("A", "B|C")]):
        assert "dim_produto" not in caplog.text
        write_export(
            landing,
            f"{file_number}.csv",
            [make_csv_record(produto=name, categoria=category)],
        )
        refresh.run(warehouse, str(landing))
    assert "dim_produto has 1 keys held by several members" in caplog.text


def test_environments_are_isolated(spark, tmp_path):
    dev, prod = (Warehouse(spark, str(tmp_path), name) for name in ("dev", "prod"))
    refresh.refresh_fact(dev, create_sale_lines_df(spark, [make_sale()]))
    with pytest.raises(TableNotReadyError):
        prod.read(tables.FACT)


def test_key_collisions_are_reported_without_failing_or_double_counting(
    warehouse, landing, caplog
):
    colliding_records = [
        make_csv_record(produto="A|B", categoria="C"),
        make_csv_record(produto="A", categoria="B|C"),
    ]
    write_export(landing, "a.csv", colliding_records)
    refresh.run(warehouse, str(landing))

    assert "dim_produto has 1 keys held by several members" in caplog.text
    rollup_df = reports.star_rollup(refresh.load_star(warehouse), star.PRODUCT)
    assert reports.revenue_by_brand(rollup_df).collect() == [("Acme", 20)]


def test_key_constraints_find_orphans_and_nulls(spark):
    lines_df = create_sale_lines_df(
        spark, [make_sale(), make_sale(cliente="Costa, Rui"), make_sale(cliente=None)]
    )
    dimensions = {
        dimension: dimension.members(lines_df) for dimension in star.DIMENSIONS
    }
    dimensions[star.CUSTOMER] = (
        dimensions[star.CUSTOMER]
        .filter("nome_completo = 'Ana Silva'")
        .selectExpr("sk_cliente", "string(NULL) AS nome_completo")
    )
    report_df = quality.check_key_constraints(
        star.Star(star.to_fact(lines_df), dimensions)
    )
    assert ("dim_cliente", 1, 1, 0, 1, 1, 0) in report_df.collect()


def test_dimension_upsert_is_idempotent_and_resumable(spark, warehouse):
    old_df = create_sale_lines_df(spark, [make_sale(), make_sale(cliente="Costa, Rui")])
    new_df = create_sale_lines_df(
        spark, [make_sale(), make_sale(cliente="Lima, Eva", produto="Cabo")]
    )
    refresh.insert_members(warehouse, old_df)
    with stopped_at("append", tables.DIM_PRODUCT, after=False):
        refresh.upsert_dimensions(warehouse, new_df)

    inserted_df = refresh.upsert_dimensions(warehouse, new_df).filter(
        "merge_state = 'inserted'"
    )
    assert [row.table_name for row in inserted_df.collect()] == ["dim_produto"]
    assert (
        refresh.upsert_dimensions(warehouse, new_df)
        .filter("merge_state = 'inserted'")
        .isEmpty()
    )
    for dimension in star.DIMENSIONS:
        assert_rows_equal(
            warehouse.read(dimension.table),
            dimension.members(old_df.unionByName(new_df)),
        )
