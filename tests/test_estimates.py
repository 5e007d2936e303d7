"""Check that approximate aggregations stay within their stated error bounds."""

import numpy as np
import pytest

from starmart.plans import estimates
from starmart.queries.inputs import sale_lines
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module", params=["odd_data", "medium_data", "long_tail"])
def lines(spark, request):
    if request.param != "long_tail":
        return sale_lines(spark, request.getfixturevalue(request.param))
    # Product and customer cardinality far exceeds the sketch capacity, with one product just on
    # each side of the frequency thresholds.
    return spark.range(200_000).selectExpr(
        "2024 AS ano",
        "int(id % 2 + 1) AS mes",
        "'Sul' AS continente",
        "'Casa' AS categoria",
        "string(id div 3) AS nome_completo",
        "CAST(pmod(hash(id), 1000000) / 100 AS decimal(10,2)) AS receita",
        """CASE WHEN id < 1000 THEN 'just in' WHEN id < 1799 THEN 'just out'
                WHEN id % 3 = 0 THEN '' ELSE string(id) END AS produto""",
    )


def test_distinct_customers(lines):
    sales_pdf = lines.selectExpr(
        "continente", "nome_completo", "ano * 12 + mes AS month"
    ).toPandas()
    sales_pdf = sales_pdf.dropna()
    rows = estimates.distinct_customers(lines).collect()
    sales_by_continent = dict(list(sales_pdf.groupby("continente")))

    assert len(rows) == sales_pdf.groupby(["continente", "month"]).ngroups
    for row in rows:
        continent_pdf = sales_by_continent[row.continente]
        month = row.ano * 12 + row.mes
        assert row.line_count == (continent_pdf.month == month).sum()
        for estimate, lookback in ((row.customers_month, 0), (row.customers_12m, 11)):
            exact = continent_pdf[
                continent_pdf.month.between(month - lookback, month)
            ].nome_completo.nunique()
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_distinct_customers_ignores_duplicates_and_row_order(lines):
    duplicated_df = lines.union(lines).repartition(7)
    assert_rows_equal(
        estimates.distinct_customers(duplicated_df).drop("line_count"),
        estimates.distinct_customers(lines.coalesce(1)).drop("line_count"),
    )


def test_ticket_quantiles(lines):
    groups = lines.selectExpr(
        "categoria", "ano", "double(receita) AS receita"
    ).toPandas()
    groups = groups.groupby(["categoria", "ano"]).receita
    rows = estimates.ticket_quantiles(lines).collect()

    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.categoria, row.ano)).to_numpy()
        assert row.line_count == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.TICKET_QUANTILES.items():
            estimate = float(row[name])
            assert estimate in values
            assert np.sum(values < estimate) <= (quantile + 0.001) * len(values) + 1
            assert np.sum(values <= estimate) >= (quantile - 0.001) * len(values) - 1


def test_frequent_products(lines):
    sales_pdf = lines.select("ano", "produto").toPandas()
    counts_by_year = sales_pdf.ano.value_counts().to_dict()
    frequent_rows = {
        (row.ano, row.produto): row
        for row in estimates.frequent_products(lines).collect()
    }

    for (year, product), exact in sales_pdf.value_counts().items():
        total, row = counts_by_year[year], frequent_rows.pop((year, product), None)
        if row is None:
            assert exact < 0.005 * total
        else:
            assert row.year_lines == total and exact >= 0.004 * total
            assert abs(row.estimated_lines - exact) <= 0.001 * total
    assert not frequent_rows
