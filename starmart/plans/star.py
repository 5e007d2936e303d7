"""The gold star schema: a sales fact table with date, product, customer and location dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import tables
from starmart.functions.dates import month_name
from starmart.functions.money import SMALL_PERCENT_TYPE, percent, round_to_hundredths
from starmart.functions.text import KEY_SEPARATOR, surrogate_key
from starmart.operators import expectations
from starmart.operators.lookup import lookup_join

FACT_RULES = {
    "valid_quantidade": "quantidade IS NOT NULL",
    "quantidade_positiva": "quantidade > 0",
    "valid_preco": "preco_unitario >= 0",
    "valid_custo": "custo_unitario >= 0",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the natural key that its surrogate key is hashed from."""

    table: tables.Table
    natural_key: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.table.key[0]

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.table.columns if column != self.key]

    def hashed_key(self) -> Column:
        return surrogate_key(*self.natural_key).alias(self.key)

    def can_collide(self) -> Column:
        """Flag possible key collisions, which require a composite key containing `KEY_SEPARATOR`."""
        if len(self.natural_key) == 1:
            return F.lit(False)
        return F.concat_ws("", *self.natural_key).contains(KEY_SEPARATOR)

    def members(self, lines: DataFrame) -> DataFrame:
        """Return the distinct members in `lines`. Deduplicates first to avoid hashing every line."""
        not_null_filter = " AND ".join(
            f"{column} IS NOT NULL" for column in self.natural_key
        )
        distinct_members = (
            lines.filter(not_null_filter).select(self.attributes).distinct()
        )
        return distinct_members.select(self.hashed_key(), *self.attributes)


CUSTOMER = Dimension(tables.DIM_CUSTOMER, ("nome_completo",))
PRODUCT = Dimension(tables.DIM_PRODUCT, ("produto", "categoria", "marca"))
LOCATION = Dimension(tables.DIM_LOCATION, ("pais", "continente"))
DATE = Dimension(tables.DIM_DATE, ("data_id",))
DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, DATE)


@dataclass(frozen=True)
class Star:
    """A snapshot of the stored fact table and its dimensions."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    def by_key(self, dimension: Dimension) -> DataFrame:
        """Return one member per surrogate key to prevent join fan-out.

        Keys hashed from several attributes can collide; the lexicographically first member is kept.
        """
        members = self.dimensions[dimension]
        if len(dimension.natural_key) == 1:
            return members
        first_member = F.min(F.struct(*dimension.attributes)).alias("member")
        return (
            members.groupBy(dimension.key)
            .agg(first_member)
            .select(dimension.key, "member.*")
        )

    def fact_with(self, *attributes: str) -> DataFrame:
        """Add the given dimension attributes to every fact row; null keys get null attributes."""
        enriched_fact = self.fact
        for dimension in reversed(DIMENSIONS):
            selected_attributes = [
                name for name in attributes if name in dimension.attributes
            ]
            if selected_attributes:
                members = self.by_key(dimension).select(
                    dimension.key, *selected_attributes
                )
                enriched_fact = lookup_join(enriched_fact, members, dimension.key)
        return enriched_fact.select(*tables.FACT.columns, *attributes)


def sale_lines(silver: DataFrame) -> DataFrame:
    """Return silver with all fact and dimension columns, and a `line_count` of 1.

    This is equivalent to joining the fact table to all four dimensions, but needs no join: keys are
    hashes of the line's own values. Spark prunes the columns that a query does not use.
    """
    enriched_lines = silver.withColumns(_line_attributes())
    return enriched_lines.select(
        "*", *(dimension.hashed_key() for dimension in DIMENSIONS)
    )


def drop_anonymous_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null customer name."""
    return lines.filter("nome_completo IS NOT NULL")


def to_fact(lines: DataFrame) -> DataFrame:
    """Return one fact row per sale line that passes `FACT_RULES`."""
    return expectations.drop_invalid_rows(
        lines.selectExpr(*tables.FACT.columns), FACT_RULES
    )


def resolve_dimension_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Set foreign keys missing from the given dimensions to null. No row is dropped or duplicated."""
    for dimension, members in dimensions.items():
        keys = (
            members.select(dimension.key)
            .distinct()
            .withColumn("is_member", F.lit(True))
        )
        shared_columns = [
            column
            for column in dimension.table.columns
            if column in tables.FACT.columns
        ]
        fact = (
            lookup_join(fact, keys, dimension.key)
            .withColumns(
                {
                    column: F.when(F.col("is_member"), F.col(column))
                    for column in shared_columns
                }
            )
            .drop("is_member")
        )
    return tables.FACT.conform(fact)


@cache
def _line_attributes() -> dict[str, Column]:
    sale_date = F.col("data_venda")
    revenue = F.col("receita")
    profit = F.col("lucro")
    approx_margin = F.try_divide(profit.cast("double") * 100, revenue.cast("double"))
    margin = round_to_hundredths(
        approx_margin, percent(profit, revenue, SMALL_PERCENT_TYPE), SMALL_PERCENT_TYPE
    )
    return {
        "data_id": sale_date,
        "dia": F.dayofmonth(sale_date),
        "mes": F.month(sale_date),
        "ano": F.year(sale_date),
        "trimestre": F.quarter(sale_date),
        "nome_mes": month_name(sale_date),
        "nome_completo": F.trim("nome_completo"),
        # A location requires both a country and a continent.
        "pais": F.when(F.col("continente").isNotNull(), F.trim("pais")),
        "continente": F.trim("continente"),
        "margem_percentual": F.when(revenue > 0, margin)
        .otherwise(0)
        .cast(SMALL_PERCENT_TYPE),
        "line_count": F.lit(1),
    }
