"""End-to-end tests for the command-line interface."""

import pytest

from starmart import Warehouse, tables
from starmart.cli import main
from starmart.queries.catalog import QUERIES
from tests.samples import EDGE_CASE_RECORDS, write_export


def test_pipeline_from_ingestion_to_scoring(
    spark, tmp_path, landing, small_data, capsys
):
    def run_cli(*args):
        main([*args, "--root", str(tmp_path), "--env", "prod"])
        return capsys.readouterr().out

    write_export(landing, "vendas.csv", EDGE_CASE_RECORDS)
    history_path = f"{small_data}/bronze_vendas.parquet"
    assert "4012" in run_cli(
        "refresh", "--landing", str(landing), "--history", history_path, "--summary"
    )
    assert "mom_growth" in run_cli("reports")
    assert "quantidade_positiva" in run_cli("audit")
    assert "2024-12-31" in run_cli("snapshots")
    assert "treatment" in run_cli("recommend", "--since", "2024-07-01")
    run_cli("upsert", "monthly-totals")
    run_cli("compact")
    assert "missing_headers" in run_cli("audit", "--landing", str(landing))
    with pytest.raises(SystemExit, match="run the training job first"):
        run_cli("score")
    assert "random_forest" in run_cli("train")
    run_cli("score", "--threshold", "1")
    assert "is_current" in run_cli("monitor")

    scores_df = Warehouse(spark, str(tmp_path), "prod").read(tables.SCORES)
    assert scores_df.select("prediction").distinct().collect() == [(0.0,)]
    reconciliation_sql = """
        SELECT sum(receita) = (SELECT sum(receita_total) FROM gold.monthly_totals) AS agrees
        FROM gold.fct_vendas JOIN gold.dim_tempo USING (sk_data)"""
    for _ in range(2):
        assert "true" in run_cli("sql", reconciliation_sql)


def test_lists_and_runs_named_queries(spark, tmp_path, small_data, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        [
            "query",
            "top_products_by_revenue",
            small_data,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
