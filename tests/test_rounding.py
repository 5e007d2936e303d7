"""Test that rounding from a double approximation matches exact decimal arithmetic."""

from pyspark.sql import functions as F

from starmart import tables
from starmart.functions.money import MONEY_TYPE, SMALL_PERCENT_TYPE, percent, to_money
from starmart.plans.silver import to_silver
from starmart.plans.star import sale_lines
from tests.samples import create_df, make_sale


def test_to_money_matches_decimal_cast_near_ties_and_overflow(spark):
    base_values = "0D, 1234567D, 99999990D, -99999990D, 1e300D, double('nan'), double('inf'), NULL"
    amounts_df = (
        spark.range(-20_000, 20_000)
        .selectExpr("id", f"explode(array({base_values})) AS start")
        .selectExpr(
            "explode(array(start + id / 1000, start + id / 1000 * 2.7D)) AS amount"
        )
    )
    actual = to_money(F.col("amount"))
    expected = F.col("amount").try_cast(MONEY_TYPE)
    assert amounts_df.select(actual).dtypes[0][1] == MONEY_TYPE
    assert amounts_df.filter(~actual.eqNullSafe(expected)).collect() == []


def test_margins_match_decimal_division_near_ties_and_overflow(spark):
    revenue_expr = "explode(array(0.01, 0.07, 1.60, 8.00, 200.00, 1234.56, 99999999.99)) AS receita"
    amounts_df = spark.range(-20_000, 20_000).selectExpr(
        f"(id * 0.01)::{MONEY_TYPE} AS lucro", revenue_expr
    )
    silver_df = to_silver(create_df(spark, tables.BRONZE, [make_sale()])).drop(
        "receita", "lucro"
    )
    expected = percent(F.col("lucro"), F.col("receita"), SMALL_PERCENT_TYPE)
    lines_df = sale_lines(amounts_df.crossJoin(silver_df))
    assert (
        lines_df.filter(~expected.eqNullSafe(F.col("margem_percentual"))).collect()
        == []
    )
