"""Exact decimal arithmetic. All rounding is HALF_UP (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
GRAND_TOTAL_TYPE = "decimal(30,2)"
AVERAGE_TYPE = "decimal(14,6)"
PERCENT_TYPE = "decimal(27,2)"
SMALL_PERCENT_TYPE = "decimal(5,2)"
GROWTH_TYPE = "decimal(28,2)"


def to_money(amount: Column) -> Column:
    """Round a double's decimal representation to cents (1.005 gives 1.01); null on overflow."""
    return round_to_hundredths(amount, amount.try_cast(MONEY_TYPE), MONEY_TYPE)


def round_to_hundredths(estimate: Column, exact: Column, result_type: str) -> Column:
    """Return the two-decimal value of `exact`, using the double `estimate` as a fast path.

    Double-to-string conversion and decimal division are slow, so `exact` is only evaluated for very
    large values or those near a rounding tie, where floating-point error could change the result.
    """
    hundredths = F.rint(estimate * 100)
    use_fast_path = (F.abs(estimate * 100 - hundredths) < 0.499) & (
        F.abs(hundredths) < 1e10
    )
    rounded = hundredths.try_cast("bigint").try_cast("decimal(10,0)") * F.lit(
        Decimal("0.01")
    )
    return F.when(use_fast_path, rounded.try_cast(result_type)).otherwise(exact)


def total(amount_col: str, where: Column | None = None) -> Column:
    """Sum a money column, optionally filtered by `where`. An empty sum is 0."""
    values = F.col(amount_col) if where is None else F.when(where, F.col(amount_col))
    return F.coalesce(F.sum(values), F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column, result_type: str) -> Column:
    """Divide a decimal and round to `result_type`; return null on division by zero or overflow.

    Keep the numerator's precision close to `TOTAL_TYPE`: at higher precision, Spark reduces the
    quotient's scale and rounds it early. Use this for averages too, because Spark computes `avg` of
    a low-precision decimal via a double, which can round ties incorrectly.
    """
    return F.try_divide(numerator, denominator).try_cast(result_type)


def percent(part: Column, whole: Column, result_type: str = PERCENT_TYPE) -> Column:
    """Return `part` as a percentage of `whole` (amounts or counts), or null if `whole` is 0."""
    return safe_divide(part * F.lit(Decimal(100)), whole, result_type)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return percent(current - previous, previous, GROWTH_TYPE)
