"""Compare every query that has reference SQL with the result of that SQL in DuckDB."""

import pytest

from starmart.plans.reports import REPORTS
from starmart.queries import medallion
from starmart.queries.catalog import QUERIES
from tests.compare import assert_rows_equal, run_sql
from tests.parallel import run_for_selected_tests

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
ORDERED_QUERIES = {report.name for report in REPORTS}

# Results must not depend on these settings. Disabling auto-broadcast exercises the join
# strategies used on large data.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.fixture(scope="module")
def odd_results(request, spark, settings, odd_data):
    with settings(NON_DEFAULT_SESSION_CONF):
        return run_for_selected_tests(
            request, lambda name: QUERIES[name].run(spark, odd_data).toArrow()
        )


@pytest.fixture(scope="module")
def sample_results(request, spark, settings, small_data):
    with settings({"spark.sql.ansi.enabled": False}):
        return run_for_selected_tests(
            request, lambda name: QUERIES[name].run(spark, small_data).toArrow()
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_non_default_conf(odd_results, odd_data, name):
    expected = run_sql(QUERIES[name].sql, odd_data)
    assert_rows_equal(odd_results[name].result(), expected, name in ORDERED_QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables_without_ansi_mode(
    sample_results, small_data, name
):
    expected = run_sql(QUERIES[name].sql, small_data)
    assert_rows_equal(sample_results[name].result(), expected, name in ORDERED_QUERIES)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_ingested_values_match_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    bronze_df = medallion.bronze_csv_ingest(spark, data_dir)
    assert bronze_df.filter("ingested_timestamp IS NULL").isEmpty()
    assert_rows_equal(
        bronze_df.drop("ingested_timestamp"),
        run_sql(medallion.INGESTED_VALUES_SQL, data_dir),
    )
