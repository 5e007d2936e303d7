"""Ranks and running totals over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize


def top_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in `posicao`.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    This requires the rank to be the only function in its window: add other window columns elsewhere.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("posicao", rank).filter(F.col("posicao") <= limit)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the lowest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (`name`) and a group total (`name_overall`) for each named amount.

    A plain window would sort each group in one task. Instead, rows are split into range partitions
    of similar size, and each partition is summed independently, offset by the total of the
    preceding ones. `order` must be unique within each group. Summing 1 gives the rank.
    """
    # Range boundaries are sampled, so checkpoint to keep them identical across both reads.
    ranged = df.repartitionByRange(*within, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = materialize(ranged).withColumns(dict(amounts))

    # This window has one row per partition: at most the number of shuffle partitions per group.
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        partitioned.groupBy("_slice", *within)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns(
            {f"{name}_overall": F.sum(name).over(group_window) for name in amounts}
        )
        .withColumns({name: F.sum(name).over(preceding_window) for name in amounts})
        .withColumn("_opening", F.lit(True))
    )

    # Insert each partition's offset as its first row to avoid a join.
    running_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(F.asc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {name: F.sum(name).over(running_window) for name in amounts}
    totals |= {
        f"{name}_overall": F.first(f"{name}_overall").over(running_window)
        for name in amounts
    }
    return (
        partitioned.unionByName(partition_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter(F.col("_opening").isNull())
        .drop("_slice", "_opening")
    )
