"""Dimension members for data steward review: spelling variants and surrogate key collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.functions.text import normalize_text
from starmart.operators.frames import union_all
from starmart.operators.lookup import lookup_join
from starmart.operators.ranking import most_frequent
from starmart.plans.star import LOCATION, PRODUCT
from starmart.sources.scratch import materialize

SPELLING_CHECK_COLUMNS = (
    "produto",
    "categoria",
    "marca",
    "pais",
    "continente",
    "nome_completo",
)


def spelling_variants(lines: DataFrame) -> DataFrame:
    """Find values that differ from a more frequent value only in case, accents or whitespace.

    Reports treat each spelling as a separate product, location or customer, so a variant's
    `receita` is missing from the row for its `usual_spelling`.
    """
    spellings = materialize(
        lines.unpivot("receita", SPELLING_CHECK_COLUMNS, "attribute", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("attribute", "spelling")
        .agg(F.count("*").alias("line_count"), total("receita").alias("receita"))
        .withColumn(
            "family", F.concat_ws(":", "attribute", normalize_text(F.col("spelling")))
        )
    )
    canonical_spellings = materialize(
        spellings.groupBy("family")
        .agg(
            most_frequent(F.col("spelling"), F.col("line_count")).alias(
                "usual_spelling"
            ),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") > 1)
    )
    return (
        lookup_join(spellings, canonical_spellings, "family", "inner")
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select("attribute", "spelling", "usual_spelling", "line_count", "receita")
    )


def key_collisions(lines: DataFrame) -> DataFrame:
    """Find members that share a surrogate key, with the sales that are ambiguous in the fact table.

    Only members with a pipe delimiter in a value can collide, so no other lines are shuffled.
    """
    members = materialize(
        union_all(
            lines.filter(dimension.can_collide())
            .groupBy(
                F.lit(dimension.table.name).alias("table_name"),
                F.col(dimension.key).alias("surrogate_key"),
                F.to_json(F.struct(*dimension.natural_key)).alias("member"),
            )
            .agg(F.count("*").alias("line_count"), total("receita").alias("receita"))
            for dimension in (PRODUCT, LOCATION)
        )
    )
    key_cols = ["table_name", "surrogate_key"]
    return members.join(
        members.groupBy(key_cols).count().filter("count > 1"), key_cols, "left_semi"
    )
