"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest

from starmart.jobs import analysis
from starmart.ml.evaluation import deduplicate_predictions
from starmart.operators.ranking import top_per_group
from starmart.plans import bronze, features, star
from starmart.queries import audits, business, dashboards, inputs, medallion
from starmart.sources.dataset import Dataset
from tests.compare import get_query_plan


def nodes(df, node_pattern):
    return len(
        re.findall(rf"^\(\d+\) {node_pattern}\b", get_query_plan(df), re.MULTILINE)
    )


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(business.revenue_by_brand(spark, small_data))
    assert (
        "GreaterThanOrEqual(quantidade,1.0)" in re.search("PushedFilters: .*", plan)[0]
    )
    assert not re.search("ReadSchema: .*(cliente|localidade|ingested_timestamp)", plan)
    assert "md5" not in plan


def test_fact_table_plan_has_no_shuffle_or_join(spark, small_data):
    plan = get_query_plan(star.to_fact(inputs.sale_lines(spark, small_data)))
    assert "Exchange" not in plan and "Join" not in plan


def test_top_ten_reports_avoid_global_sort(spark, small_data):
    report_df = business.top_customers_by_revenue(spark, small_data)
    assert (
        nodes(report_df, "TakeOrderedAndProject") == nodes(report_df, "Exchange") == 1
    )


def test_group_limits_apply_before_shuffle(spark, small_data):
    predictions_df = deduplicate_predictions(
        Dataset(spark, small_data).holdout_predictions()
    )
    top_n_df = top_per_group(predictions_df, ["run_id"], ["purchase_probability"], 10)
    assert "row_number(), 10, Partial" in get_query_plan(top_n_df)


def test_customer_product_shuffle_includes_only_key_columns(spark, small_data):
    plan = get_query_plan(
        features.customer_totals(inputs.sale_lines(spark, small_data))
    )
    shuffle_pattern = (
        r"Input \[(\d+)\].*\nArguments: hashpartitioning\(nome_completo#\d+, sk_produto"
    )
    assert re.findall(shuffle_pattern, plan) == ["2"]


def test_quarterly_totals_and_locations_share_fact_table_scan(spark, small_data):
    warehouse = inputs.gold_warehouse(spark, small_data)
    quarterly_df = analysis.run_sql(warehouse, medallion._SALES_BY_QUARTER)
    assert nodes(quarterly_df, r"Scan parquet \S*fct_vendas") == 3


def test_csv_line_is_split_only_once(spark, small_data):
    dataset = Dataset(spark, small_data)
    bronze_df = bronze.to_bronze(
        bronze.records_from_tables(dataset.erp_files(), dataset.erp_records())
    )
    for df in (bronze_df, audits.csv_rescued_values(spark, small_data)):
        assert get_query_plan(df).count("regexp_extract_all(concat(,, record_text") == 1


@pytest.mark.parametrize(
    "query",
    [
        business.customer_revenue_share,
        dashboards.star_cube,
        dashboards.customer_revenue_concentration,
        audits.bronze_column_profile,
        audits.csv_file_audit,
    ],
)
def test_no_python_udfs_or_cartesian_joins(spark, small_data, query):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_query_plan(query(spark, small_data))
    )
