"""Date functions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names in calendar order.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

_MICROS_PER_DAY = 86_400_000_000


def month_name(date: Column) -> Column:
    """Return the Portuguese month name for a date."""
    return F.element_at(F.lit(list(MONTH_NAMES)), F.month(date))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    midnight_micros = epoch_micros - F.pmod(epoch_micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index for computing differences in months."""
    return year * 12 + month - 1


def quarter_index(date: Column) -> Column:
    """Return a sequential quarter index, where Q1 1970 is 0."""
    return (F.year(date) - 1970) * 4 + F.quarter(date) - 1


def quarter_end(index: Column) -> Column:
    """Return the last day of the quarter for a `quarter_index` value."""
    return F.last_day(F.add_months(F.date_from_unix_date(F.lit(0)), index * 3 + 2))
