"""Bronze-to-silver cleaning: validate rows, cast measures, and parse names and locations."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import to_money
from starmart.functions.text import split_first_part, split_second_part
from starmart.operators import expectations

NAME_SEPARATOR = ","
LOCATION_SEPARATOR = " - "

# Amounts come from the raw doubles and are rounded once: a quantity of 2.7 is stored as 2 but
# billed as 2.7. Factoring the quantity out of the profit would change some rounded results.
_REVENUE = "preco_unitario * quantidade"
_PROFIT = "preco_unitario * quantidade - custo_unitario * quantidade"

# The smallest positive doubles that overflow when truncated to int or rounded to decimal(10,2).
_INT_LIMIT = "2147483648D"
_MONEY_LIMIT = "99999999.995D"

REQUIRED_FIELDS_FILTER = "data_venda IS NOT NULL AND quantidade IS NOT NULL"

# The rules apply to cleaned values but are written as equivalent ranges of raw values: a price
# rounds to at least 0.00 exactly when it is above -0.005. This allows predicate pushdown to the
# Parquet scan, and a query evaluates only the decimal casts it uses. NaN fails every upper bound.
_VALUE_RULES = {
    "valid_data_venda": "data_venda IS NOT NULL",
    "valid_produto": "produto IS NOT NULL",
    "valid_categoria": "categoria IS NOT NULL",
    "valid_marca": "marca IS NOT NULL",
    "valid_quantidade": f"quantidade > -{_INT_LIMIT} - 1 AND quantidade < {_INT_LIMIT}",
    "quantidade_positiva": f"quantidade >= 1 AND quantidade < {_INT_LIMIT}",
    "preco_valido": f"preco_unitario > -0.005D AND preco_unitario < {_MONEY_LIMIT}",
    "custo_valido": f"custo_unitario > -0.005D AND custo_unitario < {_MONEY_LIMIT}",
}

SILVER_RULES = {
    **_VALUE_RULES,
    # Only flags rows that pass all other rules.
    "amounts_fit": (
        f"(abs({_REVENUE}) < {_MONEY_LIMIT} AND abs({_PROFIT}) < {_MONEY_LIMIT})"
        f" OR ({expectations.combine_rules(_VALUE_RULES)}) IS NOT TRUE"
    ),
}


def checked_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows subject to validation: those with a non-null date and quantity."""
    return bronze.filter(REQUIRED_FIELDS_FILTER)


def validation_outcome() -> Column:
    """Classify a bronze row as `filtered` before validation, `rejected` by a rule, or `kept`."""
    return (
        F.when(expectations.is_violated(REQUIRED_FIELDS_FILTER), "filtered")
        .when(
            expectations.is_violated(expectations.combine_rules(SILVER_RULES)),
            "rejected",
        )
        .otherwise("kept")
    )


@cache
def cleaned_columns() -> tuple[Column | str, ...]:
    """Return the silver columns for a bronze row, valid or not. Names and locations stay untrimmed."""
    customer = F.col("cliente")
    location = F.col("localidade")
    first_name = split_second_part(customer, NAME_SEPARATOR)
    last_name = split_first_part(customer, NAME_SEPARATOR)
    return (
        "data_venda",
        F.trim("produto").alias("produto"),
        F.trim("categoria").alias("categoria"),
        F.trim("marca").alias("marca"),
        F.col("quantidade").try_cast("int").alias("quantidade"),
        to_money(F.col("preco_unitario")).alias("preco_unitario"),
        to_money(F.col("custo_unitario")).alias("custo_unitario"),
        to_money(F.expr(_REVENUE)).alias("receita"),
        to_money(F.expr(_PROFIT)).alias("lucro"),
        F.concat(first_name, F.lit(" "), last_name).alias("nome_completo"),
        split_first_part(location, LOCATION_SEPARATOR).alias("pais"),
        split_second_part(location, LOCATION_SEPARATOR).alias("continente"),
        "ingested_timestamp",
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Return cleaned valid rows without deduplicating. Needs no shuffle and supports streaming."""
    return expectations.drop_invalid_rows(checked_rows(bronze), SILVER_RULES).select(
        *cleaned_columns()
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that `to_silver` drops, unchanged, with an added `reasons` column."""
    reasons = F.when(
        expectations.is_violated(REQUIRED_FIELDS_FILTER), "required_missing"
    ).otherwise(expectations.failed_rule_names(SILVER_RULES))
    return bronze.filter(validation_outcome() != "kept").withColumn("reasons", reasons)
