"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery for use in row expressions."""
    return df.agg(agg_expr).scalar()


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame, such as model metrics, in the JVM without Python workers."""

    def to_struct(row: Mapping[str, object]) -> Column:
        return F.struct(
            *(
                F.lit(row.get(name)).cast(dtype).alias(name)
                for name, dtype in schema.items()
            )
        )

    structs = [to_struct(row) for row in rows or [{}]]
    return spark.range(1 if rows else 0, numPartitions=1).select(
        F.inline(F.array(*structs))
    )
