"""Run twelve CSV records end to end and check reports and features against hand-computed values."""

from decimal import Decimal

import pytest

from starmart import Warehouse, tables
from starmart.jobs import refresh
from starmart.jobs.reporting import publish_reports
from starmart.plans.features import activity_label, features_from_star
from tests.samples import EDGE_CASE_RECORDS, write_export


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    landing = tmp_path_factory.mktemp("landing")
    write_export(landing, "vendas.csv", EDGE_CASE_RECORDS)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh.run(warehouse, str(landing))
    publish_reports(warehouse)
    return warehouse


def format_rows(rows):
    return [" ".join(map(str, row)) for row in rows]


def test_row_counts_and_totals(example):
    assert format_rows(refresh.table_summary(example).collect()) == [
        "bronze 12 None None None",
        "silver 7 None 388.00 70.80",
        "dim_cliente 2 2 None None",
        "dim_produto 4 4 None None",
        "dim_localidade 2 2 None None",
        "dim_tempo 3 3 None None",
        "fct_vendas 7 None 388.00 70.80",
    ]


def test_fact_measures(example):
    fact_df = example.read(tables.FACT).select(
        "quantidade", "receita", "lucro", "margem_percentual"
    )
    assert sorted(format_rows(fact_df.collect())) == [
        "1 0.00 -5.00 0.00",
        "1 1.00 -19.00 None",
        "1 100.00 -20.00 -20.00",
        "2 200.00 80.00 40.00",
        "2 27.00 10.80 40.00",
        "3 30.00 12.00 40.00",
        "3 30.00 12.00 40.00",
    ]


def test_surrogate_keys(example):
    assert example.read(tables.FACT).filter("receita = 30").first()[:4] == (
        "ac51ffdefda746fcf8adfe3323a14c5c",
        "411f78b1e3a892a23ad4d7f00974b90b",
        "1380f960a1dd9b41e4d2dab2d28f527d",
        "7907ccee0a17090448422788870f716b",
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    {
        "top_products_by_revenue": [
            "Monitor 300.00",
            "Mouse 87.00",
            "Cabo 1.00",
            "Teclado 0.00",
        ],
        "top_products_by_margin": [
            "Mouse 87.00 34.80 40.00",
            "Monitor 300.00 60.00 20.00",
            "Cabo 1.00 -19.00 -1900.00",
        ],
        "customer_revenue_share": ["Rui Costa 200.00 51.55", "Ana Silva 88.00 22.68"],
        "repeat_customers": ["Ana Silva 3 88.00", "Rui Costa 2 200.00"],
        "customer_avg_ticket": ["Rui Costa 200.00 2 100.00", "Ana Silva 88.00 4 22.00"],
        "revenue_by_country": ["Portugal 100.00", "Brasil 88.00"],
        "monthly_seasonality": [
            "1 Janeiro 361.00 72.200000",
            "3 Março 27.00 13.500000",
        ],
        "mom_growth": [
            "2024 1 Janeiro 60.00 None None",
            "2024 3 Março 27.00 60.00 -55.00",
            "2025 1 Janeiro 301.00 27.00 1014.81",
        ],
    }.items(),
)
def test_published_reports(spark, example, report, expected):
    assert (
        format_rows(spark.read.parquet(f"{example.root}/reports/{report}").collect())
        == expected
    )


def test_features(example):
    features_df = features_from_star(refresh.load_star(example)).select(
        "*", activity_label()
    )
    ana, rui = features_df.orderBy("nome_completo").collect()

    assert (ana.total_purchases, ana.recency_days, ana.customer_lifetime_days) == (
        4,
        0,
        369,
    )
    assert (ana.category_diversity, ana.avg_purchases_per_month, ana.label) == (
        0.5,
        2.0,
        1,
    )
    assert ana.std_purchases_per_month == pytest.approx(2**0.5)
    assert ana.avg_margin == Decimal(40)
    assert (rui.total_purchases, rui.recency_days, rui.customer_lifetime_days) == (
        2,
        0,
        301,
    )
    assert (rui.category_diversity, rui.std_purchases_per_month, rui.label) == (
        1.0,
        0.0,
        1,
    )
