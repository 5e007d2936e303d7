"""A many-to-one lookup join that handles skewed join keys."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

HOT_KEY_SHARE = 0.001
# Sampling the key column is sufficient: hot keys affect only the query plan, never the result.
_SAMPLE_FRACTION = 0.02


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    The lookup table is measured first and broadcast if it fits the session's broadcast threshold.
    Otherwise only its hot-key rows are broadcast (at most 1 / HOT_KEY_SHARE). The remaining rows
    use a shuffle join in which no key accounts for much more than HOT_KEY_SHARE of the input.
    `how` is "left" or "inner".
    """
    if _size_in_bytes(lookup_df) <= _broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), join_key, how)

    has_key = F.col(join_key).isNotNull()
    is_hot = has_hot_key(df, join_key)
    broadcast_joined = df.filter(is_hot | ~has_key).join(
        F.broadcast(lookup_df.filter(is_hot)), join_key, how
    )
    shuffle_joined = df.filter(has_key & ~is_hot).join(lookup_df, join_key, how)
    return broadcast_joined.unionByName(shuffle_joined)


def has_hot_key(df: DataFrame, key_col: str) -> Column:
    """Return a predicate for keys above roughly HOT_KEY_SHARE of `df`, with some false positives."""
    sample = (
        df.select(key_col)
        .filter(F.col(key_col).isNotNull())
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    return F.col(key_col).isin(sample.freqItems([key_col], HOT_KEY_SHARE).first()[0])


def _size_in_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(_value_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's row format: one word plus any variable-length data."""
    word_size = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        array_bytes = F.aggregate(
            value, word_size, lambda acc, x: acc + _value_bytes(x, element_type)
        )
        return F.coalesce(array_bytes, word_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    return word_size


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
