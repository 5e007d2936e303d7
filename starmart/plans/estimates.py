"""Approximate aggregations of sale lines that shuffle fixed-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.plans.star import drop_anonymous_lines

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LG_CONFIG_K = 14

# Bounds the relative rank error of each quantile at 1/10,000.
QUANTILE_ACCURACY = 10_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many products bounds the count error at 0.03% of all lines. A 0.45% threshold then
# returns every product above 0.5% and none below 0.4%.
MAX_TRACKED_PRODUCTS = 10_000
MIN_FREQUENT_SHARE = 0.0045
MAX_FREQUENT_PRODUCTS = 250


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per continent.

    The trailing count is the union of the monthly sketches, so lines are scanned only once.
    """
    trailing_12m_window = (
        Window.partitionBy("continente")
        .orderBy(month_index(F.col("ano"), F.col("mes")))
        .rangeBetween(-11, 0)
    )
    # Hash the name first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("nome_completo"), HLL_LG_CONFIG_K)
    return (
        drop_anonymous_lines(lines)
        .filter(F.col("continente").isNotNull())
        .groupBy("continente", "ano", "mes")
        .agg(F.count("*").alias("line_count"), sketch.alias("sketch"))
        .withColumn("customers_month", _estimate_cardinality(F.col("sketch")))
        .withColumn("trailing", F.hll_union_agg("sketch").over(trailing_12m_window))
        .withColumn("customers_12m", _estimate_cardinality(F.col("trailing")))
        .drop("sketch", "trailing")
    )


def ticket_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of line revenue per category and year."""
    quantiles = F.percentile_approx(
        "receita", list(TICKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lines.groupBy("categoria", "ano")
        .agg(F.count("*").alias("line_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", i) for i, name in enumerate(TICKET_QUANTILES)}
        )
        .drop("quantiles")
    )


def frequent_products(lines: DataFrame) -> DataFrame:
    """Return products that appear on about 0.5% or more of a year's lines, with estimated counts."""
    top_k = F.expr(
        f"approx_top_k(produto, {MAX_FREQUENT_PRODUCTS}, {MAX_TRACKED_PRODUCTS})"
    )
    return (
        lines.groupBy("ano")
        .agg(F.count("*").alias("year_lines"), top_k.alias("frequent"))
        .select(
            "ano",
            "year_lines",
            F.inline("frequent").alias("produto", "estimated_lines"),
        )
        .filter(F.col("estimated_lines") >= MIN_FREQUENT_SHARE * F.col("year_lines"))
        .select("ano", "produto", "year_lines", "estimated_lines")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union forces it to use only
    # its registers, which makes the result independent of row order and partitioning.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
